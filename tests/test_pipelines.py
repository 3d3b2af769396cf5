"""End-to-end jobs: outputs written, report lines, coded and string paths agree."""

import os

import pytest

from fixtures import heldout_df, train_df
from tastemap.operators.neighbourhood import score_pairs
from tastemap.operators.profiles import pair_table, request_pairs, user_means_from_pairs
from tastemap.plans import pipelines


@pytest.mark.parametrize("mode", ["upper", "symmetric"])
def test_codes_do_not_change_predictions(spark, scratch, mode):
    train, test = train_df(spark), heldout_df(spark)
    pairs = pair_table(train)
    plain = score_pairs(pairs, user_means_from_pairs(pairs), request_pairs(test), mode)
    coded = pipelines.user_based_cf_job(spark, train, test, os.path.join(scratch, "b"), mode)
    a = {(r["user_id"], r["business_id"]): round(r["prediction"], 9) for r in plain.collect()}
    b = {(r[0], r[1]): round(r[2], 9) for r in coded.predictions.collect()}
    assert a == b


def test_factorisation_job_report(spark, scratch):
    result = pipelines.model_based_cf_job(spark, train_df(spark), heldout_df(spark), os.path.join(scratch, "als"))
    assert [line.split(":")[0] for line in result.lines[:5]] == [
        ">=0 and <1", ">=1 and <2", ">=2 and <3", ">=3 and <4", ">=4 and <5"
    ]
    assert sum(int(line.split(": ")[1]) for line in result.lines[:5]) <= 4
    assert result.lines[5].startswith("Mean Squared Error = ")
    assert len(result.lines[5].split("= ")[1].split(".")[1]) == 3
    assert result.predictions.count() == 4


def test_round_half_up():
    assert pipelines.round_half_up(1.2345) == "1.235"
    assert pipelines.round_half_up(2.0) == "2.000"
    assert pipelines.round_half_up(0.0005) == "0.001"
