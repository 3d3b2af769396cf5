"""Factorisation invariants: warm keys, factor shape, dot products, fit quality."""

import numpy as np
from pyspark.sql import functions as F

from fixtures import heldout_df, train_df
from tastemap.operators import als as als_ops
from tastemap.operators.ids import encode_ratings


def fitted(spark, train, test):
    users, businesses = als_ops.dictionaries(train, test)
    encoded = encode_ratings(train.select("user_id", "business_id", "rating"), users, businesses)
    return users, businesses, encoded, als_ops.als_fit(encoded)


def test_small_fixture_scores_only_warm_pairs(spark):
    train, test = train_df(spark), heldout_df(spark)
    users, businesses, _, model = fitted(spark, train, test)
    preds = als_ops.als_predict(model, test, users, businesses)
    keys = sorted((r[0], r[1]) for r in preds.collect())
    assert keys == [("u1", "b4"), ("u1", "b5"), ("u3", "b3"), ("u5", "b1")]


def test_factors_have_rank_and_predictions_are_dot_products(spark):
    train, test = train_df(spark), heldout_df(spark)
    users, businesses, _, model = fitted(spark, train, test)
    factors = als_ops.factor_table(model, users, businesses).collect()
    assert len(factors) == 5 + 6
    vectors = {(r["kind"], r["id"]): np.array(r["features"], dtype=np.float64) for r in factors}
    assert all(len(v) == als_ops.RANK and np.isfinite(v).all() for v in vectors.values())
    for r in als_ops.als_predict(model, test, users, businesses).collect():
        dot = float(vectors[("user", r["user_id"])] @ vectors[("business", r["business_id"])])
        assert abs(dot - r["prediction"]) < 1e-4


def test_planted_low_rank_matrix_beats_the_mean(spark):
    rng = np.random.default_rng(3)
    u = rng.normal(size=(40, 3))
    v = rng.normal(size=(30, 3))
    rows = [(f"u{i}", f"b{j}", float(np.clip(np.round(3 + u[i] @ v[j]), 1, 5)))
            for i in range(40) for j in range(30) if rng.random() < 0.6]
    train = train_df(spark, rows)
    _, _, encoded, model = fitted(spark, train, heldout_df(spark, rows[:5]))
    check = als_ops.train_rmse_check(model, encoded).collect()[0]
    assert check["rmse_model"] < check["rmse_mean"]


def test_predictions_are_doubles(spark):
    train, test = train_df(spark), heldout_df(spark)
    users, businesses, _, model = fitted(spark, train, test)
    preds = als_ops.als_predict(model, test, users, businesses)
    assert dict(preds.dtypes)["prediction"] == "double"
    assert preds.filter(F.col("prediction").isNull()).count() == 0
