"""A stored table of all ratings in buckets by user, extended delivery by delivery.

Joins, windows and groupings by user that read the table need no shuffle. Each
delivery has folders of its own, so adding one rewrites nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 64
# Tasks that write the rows of one bucket, so that none holds a heavy account alone.
WRITERS = 8


@dataclass(frozen=True)
class RatingStore:
    """The table's name in the catalog, the shared folder of its files, and its number of buckets."""

    table: str
    path: str
    buckets: int = BUCKETS


def add_delivery(store: RatingStore, ratings: DataFrame, delivery: str) -> None:
    """Adds all rows, repeats included. A delivery that the store already has is refused."""
    spark = ratings.sparkSession
    if spark.catalog.tableExists(store.table) and not stored_ratings(spark, store).where(F.col("delivery") == delivery).isEmpty():
        raise ValueError(f"{store.table} already has the delivery {delivery}")
    rows = ratings.select("user_id", "business_id", F.col("rating").cast("double").alias("rating"), F.lit(delivery).alias("delivery"))
    bucket = F.pmod(F.hash("user_id"), F.lit(store.buckets))
    dealt = rows.repartition(bucket, F.pmod(F.xxhash64("business_id"), F.lit(WRITERS)))
    writer = dealt.write.format("parquet").mode("append").option("path", store.path)
    writer.partitionBy("delivery").bucketBy(store.buckets, "user_id").sortBy("user_id").saveAsTable(store.table)


def stored_ratings(spark: SparkSession, store: RatingStore) -> DataFrame:
    """The ratings with their ``delivery``, in buckets by user."""
    return spark.table(store.table)


def compare_deliveries(spark: SparkSession, store: RatingStore, first: str, second: str) -> DataFrame:
    """Each user's number of ratings and mean rating in two deliveries.

    Totals need no whole buckets. The files are read in even splits and summed
    there, so that a heavy account's bucket is not the work of one task.
    """
    rows = spark.read.schema(stored_ratings(spark, store).schema).parquet(store.path).where(F.col("delivery").isin(first, second))
    of = lambda delivery: F.col("delivery") == delivery
    return rows.groupBy("user_id").agg(
        F.count_if(of(first)).alias("n_first"), F.avg(F.when(of(first), F.col("rating"))).alias("mean_first"),
        F.count_if(of(second)).alias("n_second"), F.avg(F.when(of(second), F.col("rating"))).alias("mean_second"),
    )
