"""The month in which a business's mean rating shifted most."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STRENGTH_DECIMALS = 9


def rating_shifts(reviews: DataFrame) -> DataFrame:
    """``business_id, month, n_before, n_after, mean_before, mean_after``: each business's strongest split by month.

    A split at a month parts the ratings before it from those in it and later.
    Its strength is the drop in squared error when each part has a mean of its
    own: ``n_before * n_after / n * (mean_after - mean_before) ** 2``. The first
    month wins ties. Businesses with ratings in a single month have no split.
    Rows are summed by month first, so a popular business is a few rows.
    """
    month = F.trunc("reviewed_at", "month").alias("month")
    months = reviews.where("reviewed_at is not null").groupBy("business_id", month)
    months = months.agg(F.count("*").alias("n"), F.sum(F.col("rating").cast("double")).alias("total"))
    every = Window.partitionBy("business_id")
    before = every.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    splits = months.select(
        "business_id", "month", *[F.sum(c).over(before).alias(f"{c}_before") for c in ("n", "total")], *[F.sum(c).over(every).alias(c) for c in ("n", "total")]
    ).where("n_before > 0")
    n_after = F.col("n") - F.col("n_before")
    means = [(F.col("total_before") / F.col("n_before")).alias("mean_before"), ((F.col("total") - F.col("total_before")) / n_after).alias("mean_after")]
    splits = splits.select("business_id", "month", "n_before", n_after.alias("n_after"), *means)
    gap = F.col("mean_after") - F.col("mean_before")
    strength = F.col("n_before") * F.col("n_after") / (F.col("n_before") + F.col("n_after")) * gap * gap
    strongest = Window.partitionBy("business_id").orderBy(F.desc(F.round(strength, STRENGTH_DECIMALS)), "month")
    return splits.withColumn("place", F.row_number().over(strongest)).where("place = 1").drop("place")
