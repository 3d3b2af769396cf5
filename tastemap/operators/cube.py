"""Rating figures at several levels of detail at once.

Rows are summed once, by month and business, with a quantile sketch beside count
and sum. All coarser levels merge these few rows; the ratings are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Size of a sketch. Ranks are then off by less than half a percent, and groups below this size are exact.
SKETCH_SIZE = 800

LEVELS = {
    "all": [],
    "year": ["year"],
    "month": ["year", "month"],
    "business": ["business_id"],
    "business_month": ["year", "month", "business_id"],
}


def rating_cube(reviews: DataFrame) -> DataFrame:
    """``level, year, month, business_id, n_ratings, mean_rating, median_rating`` for each group of each level.

    Columns that a level does not group by are null. Rows without a time are left out.
    """
    timed = reviews.where("reviewed_at is not null").withColumn("rating", F.col("rating").cast("double"))
    finest = timed.groupBy(F.year("reviewed_at").alias("year"), F.month("reviewed_at").alias("month"), "business_id").agg(
        F.count("*").alias("n"), F.sum("rating").alias("total"), F.kll_sketch_agg_double("rating", F.lit(SKETCH_SIZE)).alias("sketch")
    )
    columns = ["year", "month", "business_id"]
    sets = finest.groupingSets([[F.col(c) for c in keys] for keys in LEVELS.values()], *columns)
    merged = F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE))
    groups = sets.agg(
        F.grouping_id(*columns).alias("absent"),
        F.sum("n").alias("n_ratings"),
        (F.sum("total") / F.sum("n")).alias("mean_rating"),
        F.kll_sketch_get_quantile_double(merged, F.lit(0.5)).alias("median_rating"),
    )
    # grouping_id has one bit for each column, set where the level does not group by it.
    absent = {sum(4 >> i for i, c in enumerate(columns) if c not in keys): level for level, keys in LEVELS.items()}
    level = F.coalesce(*[F.when(F.col("absent") == bits, F.lit(name)) for bits, name in absent.items()])
    return groups.select(level.alias("level"), *columns, "n_ratings", "mean_rating", "median_rating")
