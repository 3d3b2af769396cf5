"""Data-quality summary of review tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.functions import usable


def table_summary(reviews: DataFrame, source: str) -> DataFrame:
    """One row of counts for one review table (all rows, not only usable ones).

    ``n_exact_repeats`` is usable rows minus distinct usable rows,
    ``n_out_of_range`` counts usable ratings below 1 or above 5, and
    ``n_half`` usable ratings within 1..5 that are not whole stars.
    """
    ok, r = usable(), F.col("rating").cast("double")
    # Equal rows are counted together first, then those of a pair, so no row is copied for a distinct count.
    distinct = reviews.groupBy(*reviews.columns).agg(F.count("*").alias("_n"))
    rows_where = lambda wanted: F.sum(F.when(wanted, F.col("_n")).otherwise(0))
    pairs = distinct.groupBy("user_id", "business_id").agg(
        F.sum("_n").alias("n_rows"),
        rows_where(ok).alias("n_usable"),
        F.count_if(ok).alias("n_distinct"),
        rows_where(ok & ((r < 1) | (r > 5))).alias("n_out_of_range"),
        rows_where(ok & (r >= 1) & (r <= 5) & (r != F.floor(r))).alias("n_half"),
    )
    has_usable = F.col("n_usable") > 0
    total = lambda column: F.coalesce(F.sum(column), F.lit(0))
    return pairs.agg(
        total("n_rows").alias("n_rows"),
        total("n_usable").alias("n_usable"),
        F.count_distinct(F.when(has_usable, F.col("user_id"))).alias("n_users"),
        F.count_distinct(F.when(has_usable, F.col("business_id"))).alias("n_businesses"),
        F.count_if(has_usable).alias("n_pairs"),
        (total("n_usable") - total("n_distinct")).alias("n_exact_repeats"),
        total("n_out_of_range").alias("n_out_of_range"),
        total("n_half").alias("n_half"),
    ).select(F.lit(source).alias("source"), "*")


def dataset_summary(train: DataFrame, test: DataFrame) -> DataFrame:
    return table_summary(train, "train").unionByName(table_summary(test, "test"))
