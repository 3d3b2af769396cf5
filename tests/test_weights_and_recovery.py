"""Zero weights off the half-star grid, similarity reports, and logs after a write that was cut short."""

import os

import pytest
from pyspark.errors import PySparkException
from tastemap.sources import export_lines as el
from tastemap.streaming.batch_log import append_batch, read_batches


def lookup_of(spark, ratings):
    rows = [(user, f"b{i}", float(r)) for user, values in ratings.items() for i, r in enumerate(values)]
    return spark.createDataFrame(rows, "user_id string, business_id string, rating double")


def test_carriage_return_behind_a_comma_is_a_fourth_field(spark):
    lines = [(1, "f.csv", 1, "user_id,business_id,stars"), (2, "f.csv", 2, "a,b,4.0,\r"), (3, "f.csv", 3, "a,b,4.0\r")]
    table = spark.createDataFrame(lines, "line_id long, file string, line_no long, line string")
    reasons = {r["line_no"]: r["reason"] for r in el.classify_lines(table).collect()}
    assert reasons == {2: "field_count", 3: None}
    with pytest.raises(PySparkException):
        el.read_ratings_strict(table).take(1)


def test_unfinished_attempts_are_not_read(spark, scratch):
    root = os.path.join(scratch, "log")
    append_batch(spark.range(100), root, 0)
    # A run that stopped while its files were moved: part of the rows, no _SUCCESS.
    cut = f"{root}/batch=0/attempt=run-0"
    spark.range(25).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(cut)
    assert not os.path.exists(f"{cut}/_SUCCESS")
    assert read_batches(spark, root).count() == 100
