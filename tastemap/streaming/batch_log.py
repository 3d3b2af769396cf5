"""Exactly-once tables written from ``foreachBatch``.

``foreachBatch`` may run a micro-batch again after a failure (the sink is
at-least-once). Each run of a batch therefore writes into its own folder,
``<root>/batch=<id>/attempt=<unique>``, with Spark's atomic job commit, and
readers keep exactly one finished attempt per batch id, known by its
``_SUCCESS`` file. A batch that ran
twice is then counted once, and a batch whose write failed half-way left
nothing visible. Nothing is ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def append_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows as a new attempt of ``batch_id``."""
    append_attempt(df, f"{root}/batch={int(batch_id)}")


def append_attempt(df: DataFrame, folder: str) -> None:
    df.write.mode("errorifexists").parquet(f"{folder}/attempt=run-{uuid.uuid4().hex}")


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching a path pattern whose write has finished, in name order."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().getParent().toString() for status in found or [])


def read_batch(spark: SparkSession, root: str, batch_id: int, schema: str) -> DataFrame:
    """The logged rows of one batch; none if it logged nothing."""
    attempts = finished_folders(spark, f"{root}/batch={int(batch_id)}/attempt=*")
    return spark.read.schema(schema).parquet(attempts[-1]) if attempts else spark.createDataFrame([], schema)


def read_batches(spark: SparkSession, root: str, schema: str | None = None, newest_only: bool = False) -> DataFrame:
    """All logged rows, or those of the newest batch, one finished attempt per batch, with a ``batch`` column."""
    attempts = {int(path.rsplit("/", 2)[1].removeprefix("batch=")): path for path in finished_folders(spark, f"{root}/batch=*/attempt=*")}
    if not attempts:
        if schema is None:
            raise FileNotFoundError(root)
        return spark.createDataFrame([], schema).withColumn("batch", F.lit(None).cast("long"))
    chosen = [attempts[max(attempts)]] if newest_only else attempts.values()
    return spark.read.option("basePath", root).parquet(*chosen).drop("attempt")
