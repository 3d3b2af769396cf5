"""Monthly rating figures per business from a stream, with late rows kept apart.

A month closes when a rating arrives that was written more than ``CLOSE_AFTER``
days after its end. Spark's own watermark would drop rows that come later without
a trace, so each micro-batch applies the rule itself: rows of closed months go to a
table of late rows, the others are added to the open months' figures, and months
that the batch closes move to the table of closed months. Each batch reads only
the open months that the batch before it left, so a month's working state ends
with it. Everything depends on the logs of earlier batches alone; a batch that
runs again after a failure writes the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.functions import usable
from tastemap.streaming.batch_log import append_batch, read_batch, read_batches
from tastemap.streaming.jobs import StreamPaths, run_until_done, stream_table

CLOSE_AFTER = 60
FIGURES = "business_id string, month date, n long, total double"
LATE_ROWS = "review_id string, user_id string, business_id string, rating double, reviewed_at timestamp, month date"


def _closed(month: Column, newest: Column) -> Column:
    """Whether a rating written at ``newest`` closes a month."""
    end = F.add_months(month, 1).cast("timestamp")
    return F.coalesce(newest > end + F.make_dt_interval(F.lit(CLOSE_AFTER)), F.lit(False))


def _sum_months(rows: DataFrame) -> DataFrame:
    return rows.groupBy("business_id", "month").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))


def _add_batch(batch: DataFrame, root: str, batch_id: int) -> None:
    spark = batch.sparkSession
    rows = batch.where(usable() & F.col("reviewed_at").isNotNull())
    rows = rows.select("review_id", "user_id", "business_id", F.col("rating").cast("double").alias("rating"), "reviewed_at", F.trunc("reviewed_at", "month").alias("month"))
    before = read_batch(spark, f"{root}/newest", batch_id - 1, "newest timestamp").first()
    seen = before["newest"] if before else None
    append_batch(rows.agg(F.greatest(F.max("reviewed_at"), F.lit(seen).cast("timestamp")).alias("newest")), f"{root}/newest", batch_id)
    newest = read_batch(spark, f"{root}/newest", batch_id, "newest timestamp").first()["newest"]

    late = _closed(F.col("month"), F.lit(seen).cast("timestamp"))
    append_batch(rows.where(late), f"{root}/late", batch_id)
    added = rows.where(~late).select("business_id", "month", F.lit(1).cast("bigint").alias("n"), F.col("rating").alias("total"))
    open_months = _sum_months(added.unionByName(read_batch(spark, f"{root}/open", batch_id - 1, FIGURES)))
    append_batch(open_months, f"{root}/figures", batch_id)
    figures = read_batch(spark, f"{root}/figures", batch_id, FIGURES)
    closing = _closed(F.col("month"), F.lit(newest).cast("timestamp"))
    append_batch(figures.where(closing), f"{root}/closed", batch_id)
    append_batch(figures.where(~closing), f"{root}/open", batch_id)


def maintain_monthly_ratings(spark: SparkSession, train_path: str, paths: StreamPaths, max_files_per_trigger: int | None = None) -> None:
    """Adds all rating rows that have arrived since the last run."""
    query = (
        stream_table(spark, train_path, max_files_per_trigger)
        .writeStream.option("checkpointLocation", f"{paths.checkpoint}/monthly")
        .foreachBatch(lambda df, batch_id: _add_batch(df, f"{paths.output}/monthly", batch_id))
        .trigger(availableNow=True)
        .start()
    )
    run_until_done(query)


def late_ratings(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The rating rows that found their month closed."""
    return read_batches(spark, f"{paths.output}/monthly/late", LATE_ROWS).drop("batch")


def monthly_ratings(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """``business_id, month, n_ratings, mean_rating, n_late`` of closed and open months, late rows added back in."""
    root = f"{paths.output}/monthly"
    closed = read_batches(spark, f"{root}/closed", FIGURES).drop("batch")
    open_months = read_batches(spark, f"{root}/open", FIGURES, newest_only=True).drop("batch")
    in_time = closed.unionByName(open_months).withColumn("late", F.lit(0))
    late = late_ratings(spark, paths).select("business_id", "month", F.lit(1).alias("n"), F.col("rating").alias("total"), F.lit(1).alias("late"))
    both = in_time.unionByName(late).groupBy("business_id", "month")
    both = both.agg(F.sum("n").alias("n_ratings"), F.sum("total").alias("total"), F.sum("late").alias("n_late"))
    return both.select("business_id", "month", "n_ratings", (F.col("total") / F.col("n_ratings")).alias("mean_rating"), "n_late")
