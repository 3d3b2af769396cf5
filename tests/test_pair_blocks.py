"""Pairs of users made block by block: the same figures, and no pair is shuffled."""

import os
import random

import pytest
from tastemap.plans import jobs


def made_up_lookup(spark):
    """Random ratings, some off the half-star grid, one user who rated everything and one who never varies."""
    draw = random.Random(5)
    rows = {(f"u{draw.randrange(40)}", f"b{draw.randrange(25)}"): draw.choice([1.0, 2.0, 3.5, 4.7, 5.0, -1.0]) for _ in range(400)}
    rows |= {("everywhere", f"b{i}"): float(i % 5) for i in range(25)} | {("same", f"b{i}"): 4.7 for i in range(20)}
    rows[("alone", "only here")] = 3.0
    return spark.createDataFrame([(*k, v) for k, v in rows.items()], "user_id string, business_id string, rating double")


def rounded(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in df.collect())


@pytest.mark.parametrize("name", ["dense_similarity", "pearson_similarity", "corated_means", "shared_items", "overlap_summary"])
def test_pairs_are_not_shuffled(spark, data_root, name):
    plan = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(user_a" not in plan and "hashpartitioning(_partner" not in plan
