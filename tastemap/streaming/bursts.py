"""Users who rate many businesses in quick succession, found while their ratings arrive.

A burst is a longest run of one user's ratings in which each comes at most
``gap`` after the one before. Time is cut into cells as long as the gap: ratings of
one user in one cell always belong to the same burst, so a cell's first and last
time stand for all of it. The state is one row for each user, cell and business.
Rows from any batch merge into it, however late they come, and a very active user
spreads over many rows.

Each micro-batch logs its rows of that state, works out the bursts of the users it
has news of, and logs only what differs from the bursts reported before: new and
corrected ones, and without an end those that no longer stand. Both logs are folded
into one table every ``FOLD_EVERY`` batches, so a batch reads a bounded number of
them. A batch that runs again after a failure reads only what came before it and
writes the same rows.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastemap.functions import usable
from tastemap.streaming.batch_log import append_batch, finished_folders, read_batch, read_batches
from tastemap.streaming.jobs import StreamPaths, run_until_done, stream_table

GAP = timedelta(hours=24)
MIN_BUSINESSES = 5
FOLD_EVERY = 20

# Times are microseconds since 1970, so that a gap has the same length in every time zone.
VISITS = "user_id string, cell long, business_id string, first long, last long"
REPORTS = "user_id string, started long, ended long, n_businesses long, batch long"


def visits_of(ratings: DataFrame, gap: timedelta = GAP) -> DataFrame:
    """``user_id, cell, business_id, first, last`` of usable ratings with a time."""
    rows = ratings.where(usable() & F.col("reviewed_at").isNotNull()).withColumn("at", F.unix_micros("reviewed_at"))
    cell = F.col("at") - F.pmod("at", F.lit(gap // timedelta(microseconds=1)))
    return rows.groupBy("user_id", cell.alias("cell"), "business_id").agg(F.min("at").alias("first"), F.max("at").alias("last"))


def _merge_visits(visits: DataFrame) -> DataFrame:
    return visits.groupBy("user_id", "cell", "business_id").agg(F.min("first").alias("first"), F.max("last").alias("last"))


def bursts_of(visits: DataFrame, gap: timedelta = GAP, min_businesses: int = MIN_BUSINESSES) -> DataFrame:
    """``user_id, started, ended, n_businesses`` of each burst with enough different businesses."""
    cells = visits.groupBy("user_id", "cell").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("user_id").orderBy("cell")
    follows = F.col("first") - F.lag("last").over(in_order) <= gap // timedelta(microseconds=1)
    cells = cells.withColumn("opens", F.when(follows, 0).otherwise(1)).withColumn("run", F.sum("opens").over(in_order))
    in_runs = visits.select("user_id", "cell", "business_id").join(cells.drop("opens"), ["user_id", "cell"])
    runs = in_runs.groupBy("user_id", "run").agg(
        F.min("first").alias("started"), F.max("last").alias("ended"), F.count_distinct("business_id").alias("n_businesses")
    )
    return runs.where(F.col("n_businesses") >= min_businesses).drop("run")


def _standing(reports: DataFrame) -> DataFrame:
    """The latest word on each burst, without those taken back."""
    latest = reports.groupBy("user_id", "started").agg(F.max_by(F.struct("ended", "n_businesses", "batch"), "batch").alias("latest"))
    return latest.select("user_id", "started", "latest.*").where("ended is not null")


def _logged(spark: SparkSession, root: str, schema: str, upto: int) -> DataFrame:
    """Rows of all batches up to ``upto``: the newest folded table and the batches after it."""
    folders = finished_folders(spark, f"{root}_folded/batch=*/attempt=*")
    folded = max((n for n in (int(f.rsplit("/", 2)[1].removeprefix("batch=")) for f in folders) if n <= upto), default=-1)
    later = read_batches(spark, root, schema).where(F.col("batch").between(folded + 1, upto))
    columns = spark.createDataFrame([], schema).columns
    return read_batch(spark, f"{root}_folded", folded, schema).unionByName(later.select(columns))


def _fold(spark: SparkSession, root: str, schema: str, batch_id: int, merge: Callable[[DataFrame], DataFrame]) -> None:
    append_batch(merge(_logged(spark, root, schema, batch_id)), f"{root}_folded", batch_id)


def _add_batch(batch: DataFrame, root: str, batch_id: int, gap: timedelta, min_businesses: int) -> None:
    spark = batch.sparkSession
    visits, reports = f"{root}/visits", f"{root}/reports"
    append_batch(visits_of(batch, gap), visits, batch_id)
    users = read_batch(spark, visits, batch_id, VISITS).select("user_id").distinct()
    known = _merge_visits(_logged(spark, visits, VISITS, batch_id).join(users, "user_id", "left_semi"))
    now = bursts_of(known, gap, min_businesses)
    before = _standing(_logged(spark, reports, REPORTS, batch_id - 1).join(users, "user_id", "left_semi"))
    before = before.select("user_id", "started", F.col("ended").alias("old_ended"), F.col("n_businesses").alias("old_n"))
    both = now.join(before, ["user_id", "started"], "full")
    same = F.col("ended").eqNullSafe(F.col("old_ended")) & F.col("n_businesses").eqNullSafe(F.col("old_n"))
    append_batch(both.where(~same).select("user_id", "started", "ended", "n_businesses"), reports, batch_id)
    if batch_id % FOLD_EVERY == FOLD_EVERY - 1:
        _fold(spark, visits, VISITS, batch_id, _merge_visits)
        _fold(spark, reports, REPORTS, batch_id, _standing)


def maintain_rating_bursts(
    spark: SparkSession,
    train_path: str,
    paths: StreamPaths,
    max_files_per_trigger: int | None = None,
    gap: timedelta = GAP,
    min_businesses: int = MIN_BUSINESSES,
) -> None:
    """Adds all rating rows that have arrived since the last run and reports what they change.

    A stream must keep the ``gap`` it was started with.
    """
    query = (
        stream_table(spark, train_path, max_files_per_trigger)
        .writeStream.option("checkpointLocation", f"{paths.checkpoint}/bursts")
        .foreachBatch(lambda df, batch_id: _add_batch(df, f"{paths.output}/bursts", batch_id, gap, min_businesses))
        .trigger(availableNow=True)
        .start()
    )
    run_until_done(query)


def burst_reports(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Everything reported so far with its batch; a row without an end takes a burst back."""
    return read_batches(spark, f"{paths.output}/bursts/reports", REPORTS.removesuffix(", batch long"))


def rating_bursts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """``user_id, started_at, ended_at, n_businesses`` of the bursts that stand now."""
    standing = _standing(burst_reports(spark, paths))
    return standing.select(
        "user_id", F.timestamp_micros("started").alias("started_at"), F.timestamp_micros("ended").alias("ended_at"), "n_businesses"
    )
