"""Prediction files round trip; ID dictionaries are dense, unique and invertible."""

import os

import pytest

from fixtures import heldout_df, train_df
from tastemap.operators import profiles as prof
from tastemap.operators.ids import decode_pairs, dense_index, encode_ratings, id_dictionary
from tastemap.operators.ordering import ranked

PRED_SCHEMA = "user_id string, business_id string, prediction double"


def test_dense_index_is_dense_and_in_byte_order(spark):
    values = spark.createDataFrame([(v,) for v in ["b", "a", "u10", "u2", "a", "é", "A", None]], "v string")
    got = dense_index(values, "v").orderBy("idx").collect()
    assert [r["idx"] for r in got] == list(range(6))
    assert [r["v"] for r in got] == sorted({"b", "a", "u10", "u2", "é", "A"}, key=lambda s: s.encode())


def test_ranked_positions_cover_every_row(spark):
    df = spark.range(0, 1000).selectExpr("cast(id % 37 as string) as k", "id").repartition(7)
    got = ranked(df, ["k", "id"]).collect()
    assert sorted(r["position"] for r in got) == list(range(1, 1001))
    ordered = sorted(got, key=lambda r: r["position"])
    keys = [(r["k"].encode(), r["id"]) for r in ordered]
    assert keys == sorted(keys)


def test_encode_then_decode_restores_every_row(spark):
    train, test = train_df(spark), heldout_df(spark)
    users = id_dictionary(train, test, "user_id")
    businesses = id_dictionary(train, test, "business_id")
    assert users.count() == users.select("idx").distinct().count() == 6
    both = prof.union_ratings(train, test)
    coded = encode_ratings(both, users, businesses).select("review_id", "source", "user_idx", "business_idx", "rating")
    back = decode_pairs(coded, users, businesses).select("review_id", "source", "user_id", "business_id", "rating")
    assert sorted(back.collect()) == sorted(both.select("review_id", "source", "user_id", "business_id", "rating").collect())
