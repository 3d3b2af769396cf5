"""Earlier totals equal a count by hand, also where one key's history is cut into slices."""

import datetime as dt
import random
from collections import Counter

import pytest

from fixtures import REVIEW_SCHEMA
from tastemap.operators.as_of import _time_slices, totals_before

START = dt.datetime(2015, 1, 1)


def random_reviews(seed, n):
    choose = random.Random(seed)
    rows = []
    for i in range(n):
        user = "heavy" if choose.random() < 0.5 else choose.choice(["a", "b", "a ", None])
        at = None if choose.random() < 0.05 else START + dt.timedelta(minutes=choose.randint(0, 3000), microseconds=choose.randint(0, 1))
        rows.append((f"r{i}", user, choose.choice("xyz"), choose.choice([1.0, 2.0, 4.5, None, 50.0]), at))
    return rows + rows[:5]


def expected(row, history):
    _, user, _, _, at = row
    earlier = [r for _, u, _, r, t in history if None not in (u, r, t, user, at) and u == user and t < at]
    return len(earlier), sum(earlier) / len(earlier) if earlier else None


@pytest.mark.parametrize("slice_rows", [7, 100_000])
def test_totals_equal_a_count_by_hand(spark, slice_rows):
    history, asked = random_reviews(1, 300), random_reviews(2, 120)
    known = spark.createDataFrame(history, REVIEW_SCHEMA).repartition(3)
    # Columns named like working columns stay as they are.
    questions = spark.createDataFrame([(*r, "mine", 3) for r in asked], f"{REVIEW_SCHEMA}, slice string, n int").repartition(2)
    got = totals_before(questions, known, "user_id", "reviewed_at", "rating", "user", slice_rows)
    assert got.columns == [*questions.columns, "user_n", "user_mean"]
    found = [(tuple(r)[:5], r["user_n"], r["user_mean"]) for r in got.collect()]
    by_text = lambda r: repr(r[0])
    wanted = sorted([(r, *expected(r, history)) for r in asked], key=by_text)
    for (row, n, mean), (row2, n2, mean2) in zip(sorted(found, key=by_text), wanted, strict=True):
        assert (row, n) == (row2, n2)
        assert mean == (None if mean2 is None else pytest.approx(mean2, abs=1e-12))


def test_a_heavy_key_is_cut_into_slices(spark):
    rows = [("heavy", START + dt.timedelta(minutes=10 * i), 1, 3.0) for i in range(600)] + [("light", START, 1, 3.0)]
    events = spark.createDataFrame(rows, "key string, at timestamp, n long, total double")
    hours = _time_slices(events, 60).orderBy("hour").collect()
    assert {r["key"] for r in hours} == {"heavy"} and len(hours) == 100
    sizes = Counter(r["slice"] for r in hours)
    assert len(sizes) == 10 and set(sizes.values()) == {10}
    assert [r["n_before"] for r in hours if r["slice"] == 3] == [180] * 10


def test_empty_tables(spark):
    rows = spark.createDataFrame(random_reviews(3, 10), REVIEW_SCHEMA)
    args = ("user_id", "reviewed_at", "rating", "user")
    assert totals_before(rows.limit(0), rows, *args).collect() == []
    assert {(r["user_n"], r["user_mean"]) for r in totals_before(rows, rows.limit(0), *args).collect()} == {(0, None)}
