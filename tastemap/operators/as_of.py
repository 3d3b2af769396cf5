"""What was known before: totals of one table as of the times of another.

``totals_before`` answers, for every row of ``asked``, how many rows of
``history`` with the same key are strictly earlier, and their mean. Both tables
go into one ordered sequence for each key, where a running sum passes the
totals on.

One key may hold a large share of all rows, so its sequence is cut into time
slices of about equally many rows. Each slice is summed by a task of its own and
starts from the totals of the slices before it, which come from sums by hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemap.session import stage_table

# Rows of one key that are put in order by one task, about; an hour is never cut.
SLICE_ROWS = 100_000


def _hour(at: Column) -> Column:
    return F.floor(F.unix_micros(at) / 3_600_000_000)


def _time_slices(events: DataFrame, slice_rows: int) -> DataFrame:
    """``key, hour, slice, n_before, sum_before`` for the keys with more than ``slice_rows`` events.

    ``n_before`` and ``sum_before`` are the totals of all earlier slices.
    """
    hot = events.groupBy("key").agg(F.count("*").alias("size")).where(F.col("size") > slice_rows).select("key")
    hours = events.join(hot, "key", "left_semi").groupBy("key", _hour(F.col("at")).alias("hour"))
    hours = hours.agg(F.count("*").alias("size"), F.sum("n").alias("n"), F.sum("total").alias("total"))
    in_order = Window.partitionBy("key").orderBy("hour")
    hours = hours.withColumn("slice", F.floor((F.sum("size").over(in_order) - F.col("size")) / slice_rows))
    earlier = Window.partitionBy("key").orderBy("slice").rangeBetween(Window.unboundedPreceding, -1)
    totals = [F.sum("n").over(earlier).alias("n_before"), F.sum("total").over(earlier).alias("sum_before")]
    return hours.select("key", "hour", "slice", *totals)


def totals_before(
    asked: DataFrame, history: DataFrame, key: str, at: str, value: str, prefix: str, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """``asked`` with ``<prefix>_n`` and ``<prefix>_mean`` over the rows of ``history`` with its key and an earlier time.

    Times must be strictly earlier. Rows of ``history`` without a key, time or
    value count nowhere; a row of ``asked`` without a key or time has nothing
    before it. The count is 0 and the mean null where nothing is earlier.
    Repeated rows of ``history`` count each time, those of ``asked`` stay apart.
    """
    kept = [c for c in asked.columns if c not in (f"{prefix}_n", f"{prefix}_mean")]
    questions = asked.select(
        F.col(key).alias("key"), F.col(at).alias("at"), F.lit(0).cast("bigint").alias("n"), F.lit(0.0).alias("total"), F.struct(*kept).alias("row")
    )
    known = history.where(F.col(key).isNotNull() & F.col(at).isNotNull() & F.col(value).isNotNull())
    known = known.groupBy(F.col(key).alias("key"), F.col(at).alias("at"))
    known = known.agg(F.count("*").alias("n"), F.sum(F.col(value).cast("double")).alias("total"))
    events = questions.where("key is not null and at is not null").unionByName(known, allowMissingColumns=True)

    slices = stage_table(_time_slices(events.drop("row"), slice_rows), "time-slices")
    dealt = events.withColumn("hour", _hour(F.col("at"))).join(slices, ["key", "hour"], "left")
    # At equal times the questions come first, so that only earlier rows count.
    before = Window.partitionBy("key", "slice").orderBy("at", F.col("row").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    n = F.sum("n").over(before) + F.coalesce("n_before", F.lit(0))
    total = F.sum("total").over(before) + F.coalesce("sum_before", F.lit(0.0))
    answered = dealt.select("row", n.alias("n"), total.alias("total")).where("row is not null")
    untimed = questions.where("key is null or at is null").select("row", "n", "total")
    mean = F.when(F.col("n") > 0, F.col("total") / F.col("n"))
    return answered.unionByName(untimed).select("row.*", F.col("n").alias(f"{prefix}_n"), mean.alias(f"{prefix}_mean"))
