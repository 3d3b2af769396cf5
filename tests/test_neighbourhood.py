"""Neighbourhood CF on the small hand-made tables and on edge cases."""

import os

import pytest
from pyspark.sql import functions as F

from fixtures import HISTOGRAM, PREDICTIONS, RMSE_SYMMETRIC, RMSE_UPPER, heldout_df, reviews, train_df
from tastemap.operators import evaluation as ev
from tastemap.operators import profiles as prof
from tastemap.operators.neighbourhood import predictions, raw_predictions, score_requests
from tastemap.plans import jobs


def rounded(rows, digits=6):
    return sorted(tuple(round(v, digits) if isinstance(v, float) else v for v in row) for row in rows)


@pytest.mark.parametrize("mode,column", [("upper", 2), ("symmetric", 3)])
def test_predictions_match_hand_computed(spark, mode, column):
    got = predictions(train_df(spark), heldout_df(spark), mode).collect()
    expected = [(u, b, row[column]) for row in PREDICTIONS for (u, b) in [row[:2]]]
    assert rounded(got) == rounded(expected)


@pytest.mark.parametrize("mode,expected_rmse", [("upper", RMSE_UPPER), ("symmetric", RMSE_SYMMETRIC)])
def test_histogram_and_rmse(spark, mode, expected_rmse):
    test = heldout_df(spark)
    scored = ev.absolute_errors(ev.join_actuals(test, predictions(train_df(spark), test, mode)))
    report = ev.report(scored).collect()[0]
    assert [report[f"b{k}"] for k in range(5)] == HISTOGRAM
    assert report["over5"] == 1
    assert report["n"] == 6
    assert round(report["rmse"], 6) == expected_rmse
    hist = ev.error_histogram(scored).orderBy("bucket").collect()
    assert [r["label"] for r in hist] == [">=0 and <1", ">=1 and <2", ">=2 and <3", ">=3 and <4", ">=4 and <5"]
    assert [r["n"] for r in hist] == HISTOGRAM


def test_paths(spark):
    scored = score_requests(train_df(spark), heldout_df(spark), "upper")
    paths = {(r["user_id"], r["business_id"]): r["path"] for r in scored.collect()}
    assert paths[("u9", "b1")] == "unknown_user"
    assert paths[("u2", "b9")] == "unknown_business"
    assert paths[("u1", "b5")] == "no_neighbour"
    assert paths[("u5", "b1")] == "no_neighbour"
    assert paths[("u1", "b4")] == "neighbours"
    assert paths[("u3", "b3")] == "no_neighbour"


def test_raw_prediction_above_scale_is_visible_before_clipping(spark):
    raw = {(r[0], r[1]): r[2] for r in raw_predictions(train_df(spark), heldout_df(spark), "upper").collect()}
    assert round(raw[("u1", "b4")], 6) == 5.083333


def test_test_pair_twice_one_prediction_two_scored_rows(spark):
    train = train_df(spark)
    test = heldout_df(spark, [("u1", "b4", 5.0), ("u1", "b4", 3.0)])
    preds = predictions(train, test, "upper")
    assert preds.count() == 1
    assert ev.join_actuals(test, preds).count() == 2


def test_test_pair_in_train_is_predicted_not_looked_up(spark):
    train = train_df(spark)
    test = heldout_df(spark, [("u3", "b1", 1.0)])
    value = predictions(train, test, "upper").collect()[0]["prediction"]
    assert round(value, 6) == 2.666667


def test_raw_prediction_below_zero_is_clipped(spark):
    # a (mean 1.5) and b agree on x and y (weight 1); b rated z two stars under b's mean.
    rows = [("a", "x", 1.0), ("a", "y", 2.0), ("b", "x", 1.0), ("b", "y", 2.0), ("b", "z", 0.0), ("b", "q", 5.0)]
    train = train_df(spark, rows)
    test = heldout_df(spark, [("a", "z", 1.0)])
    raw = raw_predictions(train, test, "upper").collect()[0]["prediction"]
    clipped = predictions(train, test, "upper").collect()[0]["prediction"]
    assert raw == pytest.approx(-0.5)
    assert clipped == 0.0


def test_empty_test_set(spark):
    train = train_df(spark)
    test = heldout_df(spark, []).filter(F.lit(False))
    preds = predictions(train, test, "upper")
    assert preds.count() == 0
    scored = ev.absolute_errors(ev.join_actuals(test, preds))
    report = ev.report(scored).collect()[0]
    assert report["n"] == 0
    assert [report[f"b{k}"] for k in range(5)] == [0] * 5
    assert report["rmse"] is None
    assert [r["n"] for r in ev.error_histogram(scored).collect()] == [0] * 5


def test_unknown_user_and_business_counts(spark):
    train, test = train_df(spark), heldout_df(spark)
    assert {r[0]: r[1] for r in prof.cold_test_users(train, test).collect()} == {"u9": 1}
    assert {r[0]: r[1] for r in prof.cold_test_businesses(train, test).collect()} == {"b9": 1}


def test_blank_padded_ids_are_distinct(spark):
    rows = [("u1", "b1", 4.0), ("u1 ", "b1", 2.0), ("U1", "b1", 3.0)]
    assert prof.user_count(train_df(spark, rows)).collect()[0][0] == 3
    reviews(spark, rows, "x")


@pytest.mark.parametrize("name", ["symmetric_scored_rows", "user_cf_raw_symmetric", "evaluation_report", "neighbour_contributions"])
def test_neighbours_are_not_shuffled(spark, data_root, name):
    plan = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(user_a" not in plan and "neighbour_id#" not in "".join(line for line in plan.splitlines() if "hashpartitioning" in line)
