"""Spark predictions equal a plain-Python version on random tables with odd rows."""

import os
import random

import pytest

from brute_force import predict
from fixtures import heldout_df, train_df
from tastemap.operators.neighbourhood import predictions
from tastemap.sources import reviews


def random_tables(seed: int):
    rng = random.Random(seed)
    users = ["u1", "u2", "u10", "U1", "u1 ", "a", "b", "é"]
    items = ["x", "y", "z", "w", "v", "x "]
    stars = [1.0, 2.0, 3.0, 4.0, 5.0, 4.5, 0.0, -1.0, 6.0, 50.0]
    train = [(rng.choice(users), rng.choice(items), rng.choice(stars[:5]) if rng.random() < 0.9 else rng.choice(stars))
             for _ in range(rng.randint(5, 60))]
    train += train[: rng.randint(0, 4)]  # exact repeats
    test = [(rng.choice(users + ["new"]), rng.choice(items + ["gone"]), rng.choice(stars)) for _ in range(rng.randint(1, 15))]
    test += test[: rng.randint(0, 3)]
    return train, test


@pytest.mark.parametrize("seed", range(6))
@pytest.mark.parametrize("mode", ["upper", "symmetric"])
def test_predictions_match_brute_force(spark, seed, mode):
    train, test = random_tables(seed)
    got = {(r[0], r[1]): r[2] for r in predictions(train_df(spark, train), heldout_df(spark, test), mode).collect()}
    expected = predict(train, test, mode)
    assert got.keys() == expected.keys()
    for key in got:
        assert got[key] == pytest.approx(expected[key], abs=1e-9), key


@pytest.mark.parametrize("mode", ["upper", "symmetric"])
def test_partitioning_changes_no_prediction(spark, data_root, mode):
    data_dir = os.path.join(data_root, "sf0.001")
    train, test = reviews.train_ratings(spark, data_dir), reviews.test_ratings(spark, data_dir)
    one = {(r[0], r[1]): r[2] for r in predictions(train.coalesce(1), test.coalesce(1), mode).collect()}
    many = predictions(train.repartition(7, "business_id"), test.repartition(5), mode).collect()
    many = {(r[0], r[1]): r[2] for r in many}
    assert one.keys() == many.keys()
    # Weighted sums over neighbours may add in another order: equal up to rounding.
    for key in one:
        assert one[key] == pytest.approx(many[key], abs=1e-12), key
