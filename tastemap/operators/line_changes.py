"""Difference of two exports that respects how often a line is repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def line_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """``line, n_old, n_new, change`` for each line text that one export has more often than the other.

    ``change`` is ``added``, ``removed`` or ``repeated`` (in both, but not
    equally often). Texts are compared byte for byte; file and order don't matter.
    """
    both = old.select("line", F.lit(1).alias("old"), F.lit(0).alias("new"))
    both = both.unionAll(new.select("line", F.lit(0).alias("old"), F.lit(1).alias("new")))
    counts = both.groupBy("line").agg(F.sum("old").alias("n_old"), F.sum("new").alias("n_new")).where("n_old <> n_new")
    change = F.when(F.col("n_old") == 0, "added").when(F.col("n_new") == 0, "removed").otherwise("repeated")
    return counts.withColumn("change", change)
