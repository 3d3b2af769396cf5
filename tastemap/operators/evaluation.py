"""Hold-out evaluation: absolute errors, whole-star histogram, MSE and RMSE.

All figures of a report come from one aggregate over the scored rows (five
conditional counts, an overflow count, a row count and a mean of squares),
so the scored rows are read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.functions import N_ERROR_BUCKETS, bucket_label, error_bucket


def join_actuals(test: DataFrame, predictions: DataFrame) -> DataFrame:
    """Each test row with the prediction for its pair (inner join on the pair)."""
    return test.select("review_id", "user_id", "business_id", F.col("rating").cast("double").alias("rating")).join(
        predictions.select("user_id", "business_id", "prediction"), ["user_id", "business_id"], "inner"
    ).select("review_id", "user_id", "business_id", "rating", "prediction")


def absolute_errors(scored: DataFrame) -> DataFrame:
    """``error = |rating - prediction|`` added to scored rows."""
    return scored.withColumn("error", F.abs(F.col("rating") - F.col("prediction")))


def report(scored: DataFrame, error: str = "error") -> DataFrame:
    """One row: ``n, b0..b4, over5, mse, rmse`` over rows with an ``error`` column."""
    e = F.col(error)
    bucket = error_bucket(e)
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.count_if(bucket == F.lit(k)).alias(f"b{k}") for k in range(N_ERROR_BUCKETS)]
    aggs += [F.count_if(bucket.isNull()).alias("over5"), F.avg(e * e).alias("mse")]
    return scored.agg(*aggs).withColumn("rmse", F.sqrt(F.col("mse")))


def histogram_from_report(one_row: DataFrame) -> DataFrame:
    """``bucket, label, n`` rows 0..4 from a report row, empty buckets included."""
    pairs = ", ".join(f"{k}, b{k}" for k in range(N_ERROR_BUCKETS))
    rows = one_row.selectExpr(f"stack({N_ERROR_BUCKETS}, {pairs}) as (bucket, n)")
    return rows.select(
        F.col("bucket").cast("int").alias("bucket"),
        bucket_label(F.col("bucket").cast("int")).alias("label"),
        F.col("n").cast("bigint").alias("n"),
    )


def error_histogram(scored: DataFrame, error: str = "error") -> DataFrame:
    return histogram_from_report(report(scored, error))


def rmse(scored: DataFrame, error: str = "error") -> DataFrame:
    return report(scored, error).select("n", "mse", "rmse")


def histogram_lines(one_row: DataFrame) -> DataFrame:
    """``line_no, line`` for the five bucket lines: '>=k and <k+1: n'."""
    hist = histogram_from_report(one_row)
    return hist.select(
        (F.col("bucket") + 1).cast("bigint").alias("line_no"),
        F.concat(F.col("label"), F.lit(": "), F.col("n").cast("string")).alias("line"),
    )
