"""Per-user, per-business and per-pair aggregates of rating tables.

Every function takes DataFrames of usable rating rows and returns a
DataFrame. Aggregations are hash aggregates with a map-side partial step, so
a heavy user or a popular business is pre-combined on every executor before
the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def user_profiles(train: DataFrame) -> DataFrame:
    """Each user's (business, rating) list, repeats kept, ordered by business then rating."""
    return train.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("business_id", F.col("rating").cast("double").alias("rating")))).alias(
            "ratings"
        ),
        F.count(F.lit(1)).alias("n_ratings"),
    )


def user_business_sets(train: DataFrame) -> DataFrame:
    """The distinct businesses each user rated, in byte order."""
    return train.groupBy("user_id").agg(F.sort_array(F.collect_set("business_id")).alias("businesses")).withColumn(
        "n_businesses", F.size("businesses").cast("bigint")
    )


def business_user_sets(train: DataFrame) -> DataFrame:
    """The distinct users who rated each business: the inverted index."""
    return train.groupBy("business_id").agg(F.sort_array(F.collect_set("user_id")).alias("users")).withColumn(
        "n_users", F.size("users").cast("bigint")
    )


def pair_table(train: DataFrame) -> DataFrame:
    """One row per (user, business): largest rating, row count and rating sum.

    Everything the neighbourhood job needs from the train rows derives from
    this table (the lookup, the user means, the business degrees), so a job
    can compute it once, write it, and never read the raw rows again.
    """
    r = F.col("rating").cast("double")
    return train.groupBy("user_id", "business_id").agg(
        F.max(r).alias("rating"),
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(r).alias("rating_sum"),
    )


def rating_lookup(train: DataFrame) -> DataFrame:
    """One rating per (user, business): the largest, with the pair's row count."""
    return train.groupBy("user_id", "business_id").agg(
        F.max(F.col("rating").cast("double")).alias("rating"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def user_means(train: DataFrame) -> DataFrame:
    """Mean of all of a user's rows (repeats and out-of-range values counted)."""
    return train.groupBy("user_id").agg(
        F.avg(F.col("rating").cast("double")).alias("mean_rating"),
        F.count(F.lit(1)).alias("n_ratings"),
    )


def user_means_from_pairs(pairs: DataFrame) -> DataFrame:
    """:func:`user_means` from a :func:`pair_table` (sums of per-pair sums and counts)."""
    return pairs.groupBy("user_id").agg(
        (F.sum("rating_sum") / F.sum("n_rows")).alias("mean_rating"),
        F.sum("n_rows").cast("bigint").alias("n_ratings"),
    )


def business_degrees(lookup: DataFrame) -> DataFrame:
    """``business_id, n_raters``: distinct raters per business, from a lookup."""
    return lookup.groupBy("business_id").agg(F.count(F.lit(1)).alias("n_raters"))


def user_count(train: DataFrame) -> DataFrame:
    """Number of distinct users, as one row."""
    return train.agg(F.count_distinct("user_id").alias("n_users"))


def user_pair_count(train: DataFrame) -> DataFrame:
    """Unordered user pairs n(n-1)/2, computed from the user count without a join."""
    return user_count(train).select("n_users", F.expr("n_users * (n_users - 1) div 2").alias("n_pairs"))


def request_pairs(test: DataFrame) -> DataFrame:
    """Distinct (user, business) pairs to predict, with how often each is asked."""
    return test.groupBy("user_id", "business_id").agg(F.count(F.lit(1)).alias("n_rows"))


def union_ratings(train: DataFrame, test: DataFrame) -> DataFrame:
    """Bag union of train and test rows tagged with their source."""
    cols = ["review_id", "user_id", "business_id", "rating", "reviewed_at"]
    return (
        train.select(F.lit("train").alias("source"), *cols)
        .unionByName(test.select(F.lit("test").alias("source"), *cols))
        .withColumn("rating", F.col("rating").cast("double"))
    )


def cold_test_users(train: DataFrame, test: DataFrame) -> DataFrame:
    """Test users with no train row, with their test row counts.

    Test rows are counted per user first (combined map-side), so the
    anti-join sees one row per user however many rows a heavy user has.
    """
    known = train.select("user_id").distinct()
    counted = test.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_test_rows"))
    return counted.join(known, "user_id", "left_anti")


def cold_test_businesses(train: DataFrame, test: DataFrame) -> DataFrame:
    """Test businesses with no train row, with their test row counts (counted before the anti-join)."""
    known = train.select("business_id").distinct()
    counted = test.groupBy("business_id").agg(F.count(F.lit(1)).alias("n_test_rows"))
    return counted.join(known, "business_id", "left_anti")


def test_train_overlap(train: DataFrame, test: DataFrame) -> DataFrame:
    """Pairs rated in both train and test, with the train rating and both counts."""
    lookup = rating_lookup(train).withColumnRenamed("rating", "train_rating").withColumnRenamed("n_rows", "n_train_rows")
    asked = request_pairs(test).withColumnRenamed("n_rows", "n_test_rows")
    return lookup.join(asked, ["user_id", "business_id"], "inner").select(
        "user_id", "business_id", "train_rating", "n_train_rows", "n_test_rows"
    )


def duplicate_pairs(train: DataFrame) -> DataFrame:
    """Train pairs given more than once, with how their repeats differ."""
    return (
        train.groupBy("user_id", "business_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("review_id").alias("n_reviews"),
            F.count_distinct("rating").alias("n_ratings"),
            F.min(F.col("rating").cast("double")).alias("min_rating"),
            F.max(F.col("rating").cast("double")).alias("max_rating"),
        )
        .filter(F.col("n_rows") >= 2)
    )


def approx_distinct(df: DataFrame, column: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct values of a column, as a double.

    With a relative standard deviation of 1%, a 5% relative error is a
    five-sigma event. The sketch is merged map-side, so the cost is one scan.
    """
    return df.agg(F.approx_count_distinct(column, rsd).cast("double").alias("estimate"))
