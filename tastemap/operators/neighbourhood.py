"""User-neighbourhood rating prediction.

For a requested pair (u, i)::

    p(u, i) = mean(u) + sum_v w(u, v) * (r(v, i) - mean(v)) / sum_v |w(u, v)|

where mean() is over all of a user's train rows, r(v, i) is the lookup
rating, w is the Pearson weight over co-rated businesses, and v ranges over
the raters of i that carry a non-zero weight with u. Two neighbour rules:

``upper``
    only raters whose ID sorts after u's (byte order); the similarity table
    stores each pair once under its smaller ID, and this rule reads only
    that entry.
``symmetric``
    raters on both sides of u.

Without neighbours the prediction is mean(u), and 0 for a user with no train
row. The raw value is then clipped to the rating scale.

Everything is distributed: users are dealt into blocks, and where two blocks
meet, the weights of the scored users and the raters of the requested businesses
are at hand together (:mod:`~tastemap.operators.pair_blocks`). Only ratings,
requests and each request's partial sums are shuffled, never pairs of users.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.functions import RATING_HIGH, RATING_LOW, clamp
from tastemap.operators.pair_blocks import contribution_sums, contributions
from tastemap.operators.profiles import pair_table, request_pairs, user_means_from_pairs
from tastemap.session import stage_table

MODES = ("upper", "symmetric")

PATHS = ("unknown_user", "unknown_business", "no_neighbour", "neighbours")


def _above_only(mode: str) -> bool:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    return mode == "upper"


def neighbour_contributions(
    lookup: DataFrame,
    means: DataFrame,
    requests: DataFrame,
    mode: str = "upper",
) -> DataFrame:
    """``user_id, business_id, neighbour_id, weight, deviation`` per request and usable neighbour."""
    return contributions(lookup, means, requests, _above_only(mode))


def score_requests(train: DataFrame, test: DataFrame, mode: str = "upper", unknown_user_mean: float = 0.0) -> DataFrame:
    """One row per distinct test pair with everything the prediction used.

    Columns: ``user_id, business_id, n_rows`` (test rows asking for the pair),
    ``known_user, known_business, n_neighbours, raw, prediction, path``.
    ``raw`` is unclipped, ``prediction`` is clipped to the rating scale, and
    ``path`` says how the pair was predicted (one of :data:`PATHS`).

    The train pair table is written once to the checkpoint folder (a job
    runs when this is called); everything else stays lazy.
    """
    pairs = stage_table(pair_table(train), "train_pairs")
    return score_pairs(pairs, user_means_from_pairs(pairs), request_pairs(test), mode, unknown_user_mean)


def score_pairs(
    lookup: DataFrame,
    means: DataFrame,
    requests: DataFrame,
    mode: str = "upper",
    unknown_user_mean: float = 0.0,
) -> DataFrame:
    """:func:`score_requests` from a prepared rating lookup, user means and request pairs.

    ``lookup`` needs ``user_id, business_id, rating`` (a :func:`pair_table`
    will do); ``means`` needs ``user_id, mean_rating``.
    """
    sums = contribution_sums(lookup, means, requests, _above_only(mode)).groupBy("user_id", "business_id").agg(
        F.sum("n_neighbours").alias("n_neighbours"), F.sum("shift").alias("_num"), F.sum("weight").alias("_den")
    )
    businesses = lookup.select("business_id").distinct().withColumn("known_business", F.lit(True))
    scored = (
        requests.join(means.select("user_id", "mean_rating"), "user_id", "left")
        .join(businesses, "business_id", "left")
        .join(sums, ["user_id", "business_id"], "left")
    )
    known_user = F.col("mean_rating").isNotNull()
    known_business = F.coalesce(F.col("known_business"), F.lit(False))
    n_neighbours = F.coalesce(F.col("n_neighbours"), F.lit(0)).cast("bigint")
    base = F.coalesce(F.col("mean_rating"), F.lit(float(unknown_user_mean)))
    raw = F.when(F.col("_den") > 0, base + F.col("_num") / F.col("_den")).otherwise(base)
    path = (
        F.when(~known_user, F.lit("unknown_user"))
        .when(~known_business, F.lit("unknown_business"))
        .when(n_neighbours == 0, F.lit("no_neighbour"))
        .otherwise(F.lit("neighbours"))
    )
    return scored.select(
        "user_id",
        "business_id",
        "n_rows",
        known_user.alias("known_user"),
        known_business.alias("known_business"),
        n_neighbours.alias("n_neighbours"),
        raw.alias("raw"),
        clamp(raw, RATING_LOW, RATING_HIGH).alias("prediction"),
        path.alias("path"),
    )


def score_both_rules(lookup: DataFrame, means: DataFrame, requests: DataFrame) -> DataFrame:
    """``user_id, business_id, upper, symmetric``: clipped predictions of both rules in one pass.

    The neighbours of the ``upper`` rule are those of the other that sort after the user.
    """

    def shift(counts: Column) -> Column:
        return F.sum(F.when(counts, F.col("shift"))) / F.sum(F.when(counts, F.col("weight")))

    shifts = contribution_sums(lookup, means, requests, above_only=False).groupBy("user_id", "business_id").agg(
        shift(F.col("above")).alias("upper"), shift(F.lit(True)).alias("symmetric")
    )
    scored = requests.join(means.select("user_id", "mean_rating"), "user_id", "left").join(shifts, ["user_id", "business_id"], "left")
    predicted = lambda rule: clamp(F.coalesce("mean_rating", F.lit(0.0)) + F.coalesce(rule, F.lit(0.0)), RATING_LOW, RATING_HIGH)
    return scored.select("user_id", "business_id", *(predicted(rule).alias(rule) for rule in MODES))


def predictions(train: DataFrame, test: DataFrame, mode: str = "upper") -> DataFrame:
    """Clipped ``user_id, business_id, prediction`` for every distinct test pair."""
    return score_requests(train, test, mode).select("user_id", "business_id", "prediction")


def raw_predictions(train: DataFrame, test: DataFrame, mode: str = "upper") -> DataFrame:
    """Unclipped ``user_id, business_id, prediction`` for every distinct test pair."""
    return score_requests(train, test, mode).select("user_id", "business_id", F.col("raw").alias("prediction"))


def clamp_predictions(raw: DataFrame, low: float = RATING_LOW, high: float = RATING_HIGH) -> DataFrame:
    """``raw, prediction, clipped`` from a table of unclipped predictions."""
    value = clamp(F.col("prediction"), low, high)
    return raw.select(
        "user_id",
        "business_id",
        F.col("prediction").alias("raw"),
        value.alias("prediction"),
        (value != F.col("prediction")).alias("clipped"),
    )


def cold_start_fallback(scored: DataFrame) -> DataFrame:
    """Requested pairs without a usable neighbour, with the reason and the fallback value."""
    return scored.filter(F.col("path") != "neighbours").select(
        "user_id", "business_id", F.col("path").alias("reason"), F.col("raw").alias("prediction")
    )


def prediction_paths(scored: DataFrame) -> DataFrame:
    """Pairs and test rows per prediction path, all four paths listed."""
    counts = scored.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.sum("n_rows").cast("bigint").alias("n_rows")
    )
    spark = scored.sparkSession
    all_paths = spark.createDataFrame([(p,) for p in PATHS], "path string")
    return all_paths.join(counts, "path", "left").select(
        "path",
        F.coalesce(F.col("n_pairs"), F.lit(0)).cast("bigint").alias("n_pairs"),
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
    )
