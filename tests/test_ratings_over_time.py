"""Queries over time against plain versions: close pairs, shifts, the cube, line changes and the monthly stream."""

import datetime as dt
import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from fixtures import REVIEW_SCHEMA
from tastemap.operators.close_pairs import close_rating_pairs
from tastemap.operators.cube import rating_cube
from tastemap.operators.line_changes import line_changes
from tastemap.operators.shifts import rating_shifts
from tastemap.streaming import monthly

START = dt.datetime(2015, 1, 1)


def reviews(seed, n, days):
    choose = random.Random(seed)
    rows = []
    for i in range(n):
        at = START + dt.timedelta(hours=choose.randint(0, 24 * days), microseconds=choose.choice([0, 0, 1]))
        at = None if choose.random() < 0.03 else at
        business = "popular" if choose.random() < 0.5 else choose.choice("xyz")
        rows.append((f"r{i}", choose.choice("abcdef"), business, choose.choice([1.0, 2.0, 4.5, 5.0]), at))
    return rows


def test_close_pairs_equal_a_list_of_all_pairs(spark):
    rows = reviews(1, 250, 12)
    expected = Counter()
    for (_, u, b, _, t), (_, v, c, _, s) in combinations([r for r in rows if r[4]], 2):
        if b == c and u != v and abs(t - s) <= dt.timedelta(hours=24):
            expected[b, min(t, s).date()] += 1
    # Copies of a row change nothing.
    got = close_rating_pairs(spark.createDataFrame(rows + rows[:50], REVIEW_SCHEMA).repartition(4)).collect()
    assert {(r[0], r[1]): r[2] for r in got} == expected


def test_planted_shift_is_found_and_ties_go_to_the_first_month(spark):
    month = lambda m: dt.datetime(2015 + m // 12, m % 12 + 1, 5)
    rows = [("", "u", "shift", 4.0 if m < 7 else 2.0, month(m)) for m in range(20)]
    rows += [("", "u", "tie", r, month(m)) for m, r in enumerate([1.0, 3.0, 1.0])]
    rows += [("", "u", "even", 3.0, month(m)) for m in range(4)] + [("", "u", "once", 3.0, month(1)), ("", "u", "once", 3.0, None)]
    got = {r[0]: tuple(r)[1:] for r in rating_shifts(spark.createDataFrame(rows, REVIEW_SCHEMA)).collect()}
    assert got == {
        "shift": (month(7).date().replace(day=1), 7, 13, 4.0, 2.0),
        "tie": (month(1).date().replace(day=1), 1, 2, 1.0, 2.0),
        "even": (month(1).date().replace(day=1), 1, 3, 3.0, 3.0),
    }


def test_cube_counts_are_exact_and_medians_close(spark):
    choose = random.Random(2)
    rows = [(*r[:3], round(choose.gauss(3, 2), 3), r[4]) for r in reviews(2, 6000, 700)]
    groups = defaultdict(list)
    for _, _, b, rating, t in rows:
        if t:
            for key in (("all", None, None, None), ("year", t.year, None, None), ("month", t.year, t.month, None), ("business", None, None, b), ("business_month", t.year, t.month, b)):
                groups[key].append(rating)
    got = {tuple(r)[:4]: r for r in rating_cube(spark.createDataFrame(rows, REVIEW_SCHEMA).repartition(5)).collect()}
    assert got.keys() == groups.keys()
    for key, ratings in groups.items():
        row = got[key]
        assert row["n_ratings"] == len(ratings)
        assert row["mean_rating"] == pytest.approx(sum(ratings) / len(ratings))
        for side in (sum(r < row["median_rating"] for r in ratings), sum(r > row["median_rating"] for r in ratings)):
            assert side <= 0.51 * len(ratings)


def test_line_changes_respect_repeats(spark):
    old, new = ["a", "a", "b", "", "", "c ", "d"], ["a", "b", "b", "", "", "c", "d"]
    lines = lambda texts: spark.createDataFrame([(t,) for t in texts], "line string")
    got = {r[0]: tuple(r)[1:] for r in line_changes(lines(old), lines(new)).collect()}
    assert got == {"a": (2, 1, "repeated"), "b": (1, 2, "repeated"), "c ": (1, 0, "removed"), "c": (0, 1, "added")}
    assert line_changes(lines(old), lines(old)).collect() == []


def stream_rows(spark, source, part, rows):
    spark.createDataFrame(rows, REVIEW_SCHEMA).coalesce(1).write.parquet(os.path.join(source, f"part={part}"))
