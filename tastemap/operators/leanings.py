"""How far each user and each business leans from the overall mean rating.

The leanings a(u) and b(i) minimise

    sum over ratings of (rating - mean - a(u) - b(i))^2 + penalty * (sum of a(u)^2 + sum of b(i)^2)

For given b the best a is a plain average, so only b is searched for, by conjugate
gradients. A step is two joins and two aggregates over the table of rated pairs. That
table is stored twice, in buckets by user and by business, so that a step joins it
where it lies and shuffles only vectors and sums. The vectors stay tables; five sums
for each step reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.functions import clamp
from tastemap.session import stage_table, work_path

PENALTY = 5.0

# The search ends when all remaining residuals together are below this many stars.
TOLERANCE = 1e-9
MAX_STEPS = 500

# Buckets of each copy of the rated pairs.
BUCKETS = 32


def _in_buckets(pairs: DataFrame, key: str) -> DataFrame:
    """``pairs`` written once in buckets by ``key``: joins on it don't shuffle them."""
    path = work_path(pairs.sparkSession, f"pairs-by-{key}")
    table = path.rsplit("/", 1)[1].replace("-", "_")
    writer = pairs.repartition(BUCKETS, key).write.format("parquet").option("path", path)
    writer.bucketBy(BUCKETS, key).sortBy(key).saveAsTable(table)
    return pairs.sparkSession.table(table)


def _sum_by(pairs: DataFrame, values: DataFrame, key: str, other: str) -> DataFrame:
    """``other, total``: for each ``other`` the sum of ``value`` over its ratings, looked up by ``key``."""
    # Dealt like the buckets, or Spark may move the pairs to where the values are.
    dealt = values.select(key, "value").repartition(BUCKETS, key)
    return pairs.join(dealt, key).groupBy(other).agg(F.sum(F.col("n") * F.col("value")).alias("total"))


def _through_users(by_user: DataFrame, by_business: DataFrame, users: DataFrame, values: DataFrame) -> DataFrame:
    """What the users' averages of ``values`` add up to at each business."""
    sums = _sum_by(by_business, values, "business_idx", "user_idx").join(users.select("user_idx", "weight"), "user_idx")
    averages = sums.select("user_idx", (F.col("total") / F.col("weight")).alias("value"))
    return _sum_by(by_user, averages, "user_idx", "business_idx")


def _totals(pairs: DataFrame, key: str, penalty: float) -> DataFrame:
    """``key, weight, offset``: ratings plus penalty, and the summed distance from the mean."""
    return pairs.groupBy(key).agg((F.sum("n") + F.lit(float(penalty))).alias("weight"), F.sum("offset").alias("offset"))


def _search(by_user: DataFrame, by_business: DataFrame, users: DataFrame, penalty: float, tolerance: float) -> DataFrame:
    """``business_idx, leaning`` of the minimum."""
    user_part = users.select("user_idx", (F.col("offset") / F.col("weight")).alias("value"))
    start = _totals(by_business, "business_idx", penalty).join(_sum_by(by_user, user_part, "user_idx", "business_idx"), "business_idx")
    residual = F.col("offset") - F.col("total")
    state = start.select("business_idx", "weight", F.lit(0.0).alias("leaning"), residual.alias("residual"), (residual / F.col("weight")).alias("direction"))
    scaled = lambda left, right: F.sum(F.col(left) * F.col(right) / F.col("weight"))
    for _ in range(MAX_STEPS):
        moved = _through_users(by_user, by_business, users, state.select("business_idx", F.col("direction").alias("value")))
        change = F.col("weight") * F.col("direction") - F.col("total")
        state = stage_table(state.join(moved, "business_idx").withColumn("change", change).drop("total"), "leanings")
        size, slope, curvature, mixed, changed = state.agg(
            scaled("residual", "residual"),
            F.sum(F.col("direction") * F.col("residual")),
            F.sum(F.col("direction") * F.col("change")),
            scaled("residual", "change"),
            scaled("change", "change"),
        ).first()
        if not size or size <= tolerance**2:
            return state.select("business_idx", "leaning")
        step = slope / curvature
        turn = (step * changed - mixed) / curvature
        residual = F.col("residual") - F.lit(step) * F.col("change")
        state = state.select(
            "business_idx",
            "weight",
            (F.col("leaning") + F.lit(step) * F.col("direction")).alias("leaning"),
            residual.alias("residual"),
            (residual / F.col("weight") + F.lit(turn) * F.col("direction")).alias("direction"),
        )
    raise RuntimeError(f"the leanings did not settle within {MAX_STEPS} steps")


def fit_leanings(coded: DataFrame, penalty: float = PENALTY, tolerance: float = TOLERANCE) -> tuple[float | None, DataFrame, DataFrame]:
    """The mean rating, ``user_idx, leaning`` and ``business_idx, leaning`` of coded ratings.

    Repeated ratings count each time. Without ratings the mean is None and both tables are empty.
    """
    if penalty <= 0:
        raise ValueError("the penalty must be above 0, or many leanings fit equally well")
    mean = coded.agg(F.avg(F.col("rating").cast("double"))).first()[0]
    offset = F.sum(F.col("rating").cast("double") - F.lit(mean))
    by_user = _in_buckets(coded.groupBy("user_idx", "business_idx").agg(F.count("*").alias("n"), offset.alias("offset")), "user_idx")
    by_business = _in_buckets(by_user, "business_idx")
    users = stage_table(_totals(by_user, "user_idx", penalty), "user-totals")
    of_businesses = _search(by_user, by_business, users, penalty, tolerance)
    explained = _sum_by(by_business, of_businesses.withColumnRenamed("leaning", "value"), "business_idx", "user_idx")
    of_users = users.join(explained, "user_idx").select("user_idx", ((F.col("offset") - F.col("total")) / F.col("weight")).alias("leaning"))
    return mean, stage_table(of_users, "user-leanings"), of_businesses


def predict_from_leanings(
    asked: DataFrame, mean: float | None, users: DataFrame, businesses: DataFrame, user: str = "user_idx", business: str = "business_idx"
) -> DataFrame:
    """``asked`` with ``prediction``: the mean plus both leanings, clipped to the rating scale.

    A user or business without ratings leans nowhere. ``user`` and ``business`` name the keys of all three tables.
    """
    of_user = users.select(user, F.col("leaning").alias("_user_leaning"))
    of_business = businesses.select(business, F.col("leaning").alias("_business_leaning"))
    rows = asked.join(of_user, user, "left").join(of_business, business, "left")
    value = F.lit(mean).cast("double") + F.coalesce("_user_leaning", F.lit(0.0)) + F.coalesce("_business_leaning", F.lit(0.0))
    return rows.withColumn("prediction", clamp(value)).drop("_user_leaning", "_business_leaning")
