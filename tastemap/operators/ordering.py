"""Global positions in sort order without a single-task window.

``ranked`` sorts with a range partitioning (many tasks, each one sorted
slice), writes the sorted rows once to the checkpoint folder so that later
passes see exactly the same partitions, counts the rows of every partition,
and gives each row its partition's offset plus its place inside the
partition. Only one count per partition reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.session import checkpoint_root

# monotonically_increasing_id puts the partition index above this bit.
_ROW_BITS = 33


def ranked(df: DataFrame, order: list[str], name: str = "position", start: int = 1) -> DataFrame:
    """``name`` (``start``, ``start``+1, ...) followed by ``df``'s columns, in ``order``.

    Ties in ``order`` get distinct, arbitrary consecutive positions.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = df.columns
    stable = (
        df.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftrightunsigned(F.col("_mid"), _ROW_BITS)
    counts = stable.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n")).collect()
    offsets = []
    running = start
    for row in sorted(counts, key=lambda r: r["_part"]):
        offsets.append((int(row["_part"]), running))
        running += int(row["_n"])
    offset_df = spark.createDataFrame(offsets or [(0, start)], "_part long, _offset long")
    row_in_part = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    # One row per partition: a size fixed by the partition count, safe to broadcast.
    return stable.join(F.broadcast(offset_df), part == F.col("_part")).select(
        (F.col("_offset") + row_in_part).cast("bigint").alias(name), *cols
    )
