"""How many pairs of ratings of a business lie close together in time, counted without listing the pairs.

For each rating, the ratings of its business in the time span after it are
counted by a window over time, and those of the same user by another. Ratings
are dealt into buckets as long as the span; each also visits the bucket before
its own, so that every bucket holds all that its ratings look ahead to. A popular
business is thereby spread over as many tasks as it has buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_MICROS = 24 * 3_600_000_000


def _later(keys: list[str], span: int) -> Column:
    """Ratings up to ``span`` later, with half of those at the same time, which are counted from both sides."""
    by_time = Window.partitionBy(*keys).orderBy("at")
    within, same_time = F.count("*").over(by_time.rangeBetween(0, span)), F.count("*").over(by_time.rangeBetween(0, 0))
    return within - 1 - (same_time - 1) / 2


def close_rating_pairs(reviews: DataFrame, span_micros: int = DAY_MICROS) -> DataFrame:
    """``business_id, day, n_pairs``: pairs of ratings by different users at most ``span_micros`` apart.

    A pair belongs to the UTC day of its earlier rating. Rows with the same
    ``review_id`` are one rating; rows without a time take no part. Days without a
    pair are left out.
    """
    timed = reviews.where("reviewed_at is not null").dropDuplicates(["review_id"])
    at = F.unix_micros("reviewed_at")
    rated = timed.select("business_id", "user_id", at.alias("at"), F.floor(at / span_micros).alias("own"))
    rated = rated.withColumn("bucket", F.explode(F.array("own", F.col("own") - 1)))
    others = _later(["business_id", "bucket"], span_micros) - _later(["business_id", "bucket", "user_id"], span_micros)
    counted = rated.withColumn("n", others).where("bucket = own")
    day = F.date_from_unix_date(F.floor(F.col("at") / DAY_MICROS).cast("int"))
    return counted.groupBy("business_id", day.alias("day")).agg(F.sum("n").cast("bigint").alias("n_pairs")).where("n_pairs > 0")
