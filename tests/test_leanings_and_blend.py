"""Leanings against a direct solution, and the mix of three models against plain least squares."""

import datetime as dt
import os
import random

import numpy as np
import pytest

from fixtures import heldout_df, train_df
from tastemap.operators import leanings
from tastemap.operators.leanings import fit_leanings
from tastemap.plans.pipelines import bias_based_cf_job


def solve_directly(rows, penalty):
    """All leanings at once from the normal equations."""
    mean = sum(r for *_, r in rows) / len(rows)
    names = sorted({("user", u) for u, _, _ in rows} | {("business", b) for _, b, _ in rows})
    at = {name: k for k, name in enumerate(names)}
    left, right = penalty * np.eye(len(names)), np.zeros(len(names))
    for user, business, rating in rows:
        both = [at["user", user], at["business", business]]
        left[np.ix_(both, both)] += 1
        right[both] += rating - mean
    return mean, dict(zip(names, np.linalg.solve(left, right)))


@pytest.mark.parametrize("penalty", [5.0, 0.1])
def test_predictions_equal_a_direct_solution(spark, scratch, penalty):
    choose = random.Random(3)
    businesses = [f"b{i}" for i in range(15)]
    rows = [("heavy", b, choose.choice([1.0, 2.0])) for b in businesses] + [("alone", "only", 50.0)]
    rows += [(f"u{choose.randrange(12)}", choose.choice(businesses), choose.choice([1.0, 3.0, 4.5, 5.0])) for _ in range(120)]
    rows += rows[:5]
    asked = [("u1", "b2", 1.0), ("u1", "b2", 2.0), ("heavy", "new", 1.0), ("new", "b3", 4.0), ("new", "new", 1.0), ("alone", "only", 5.0)]
    result = bias_based_cf_job(spark, train_df(spark, rows), heldout_df(spark, asked), os.path.join(scratch, "job"), penalty, emit=lambda line: None)
    mean, leaning = solve_directly(rows, penalty)
    for kind in ("user", "business"):
        written = dict(map(tuple, spark.read.parquet(os.path.join(scratch, "job", f"{kind}_leanings")).collect()))
        assert written == pytest.approx({name: value for (of, name), value in leaning.items() if of == kind}, abs=1e-8)
    expected = {(u, b): min(5.0, max(0.0, mean + leaning.get(("user", u), 0) + leaning.get(("business", b), 0))) for u, b, _ in asked}
    got = result.predictions.collect()
    assert len(got) == len(expected)
    assert {(r[0], r[1]): r[2] for r in got} == pytest.approx(expected, abs=1e-8)
    assert result.report["n"] == len(asked)


def test_a_step_does_not_shuffle_the_rated_pairs(spark):
    coded = spark.range(3000).selectExpr("cast(id % 70 as int) user_idx", "cast(id % 90 as int) business_idx", "1L n")
    by_user, by_business = (leanings._in_buckets(coded, key) for key in ("user_idx", "business_idx"))
    users = spark.range(70).selectExpr("cast(id as int) user_idx", "2.0D weight")
    values = spark.range(90).selectExpr("cast(id as int) business_idx", "1.0D value")
    kept = {name: spark.conf.get(name) for name in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.shuffle.partitions")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        for partitions in ("8", "200"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            plan = leanings._through_users(by_user, by_business, users, values)._jdf.queryExecution().executedPlan().toString()
            # Both sums, the values, the users' weights: what is joined with them stays where it is.
            assert plan.count("Bucketed: true") == 2 and plan.count("Exchange hashpartitioning") <= 5
    finally:
        for name, value in kept.items():
            spark.conf.set(name, value)


def test_leanings_of_no_ratings(spark):
    mean, users, businesses = fit_leanings(spark.createDataFrame([], "user_idx int, business_idx int, rating double"))
    assert (mean, users.collect(), businesses.collect()) == (None, [], [])
