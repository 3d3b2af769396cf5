"""Matrix factorisation by alternating least squares (Spark ML).

Explicit-feedback ALS with the regularisation scaled by each user's and
business's rating count, on integer codes from the ID dictionaries. Every
train row is one observation, repeats included. Spark ML partitions users
and items into blocks and exchanges factor blocks between iterations; with
a checkpoint folder set it cuts the lineage every few iterations.

Predictions are the dot product of the factors, as a double, not clipped.
Pairs whose user or business was not in the train rows are dropped.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.operators.ids import encode_ratings, id_dictionary
from tastemap.session import checkpoint_root

# Hyperparameters of the factorisation job: rank, iterations, regularisation.
RANK = 3
ITERATIONS = 20
REGULARISATION = 0.3
SEED = 7


def als_estimator(rank: int = RANK, iterations: int = ITERATIONS, reg: float = REGULARISATION, seed: int = SEED) -> ALS:
    return ALS(
        rank=rank,
        maxIter=iterations,
        regParam=reg,
        implicitPrefs=False,
        nonnegative=False,
        userCol="user_idx",
        itemCol="business_idx",
        ratingCol="rating",
        coldStartStrategy="drop",
        checkpointInterval=10,
        seed=seed,
    )


def dictionaries(train: DataFrame, test: DataFrame) -> tuple[DataFrame, DataFrame]:
    """User and business code tables over train and test."""
    users = id_dictionary(train, test, "user_id")
    businesses = id_dictionary(train, test, "business_id")
    return users, businesses


def als_fit(encoded_train: DataFrame, rank: int = RANK, iterations: int = ITERATIONS, reg: float = REGULARISATION, seed: int = SEED) -> ALSModel:
    """Fit ALS on ``user_idx, business_idx, rating`` rows."""
    checkpoint_root(encoded_train.sparkSession)
    data = encoded_train.select("user_idx", "business_idx", F.col("rating").cast("float").alias("rating"))
    return als_estimator(rank, iterations, reg, seed).fit(data)


def factor_table(model: ALSModel, users: DataFrame, businesses: DataFrame) -> DataFrame:
    """``kind, id, features`` for every trained user and business, with string IDs."""
    u = model.userFactors.join(users.withColumnRenamed("idx", "id_code"), F.col("id") == F.col("id_code")).select(
        F.lit("user").alias("kind"), F.col("user_id").alias("id"), "features"
    )
    b = model.itemFactors.join(businesses.withColumnRenamed("idx", "id_code"), F.col("id") == F.col("id_code")).select(
        F.lit("business").alias("kind"), F.col("business_id").alias("id"), "features"
    )
    return u.unionByName(b)


def als_predict(model: ALSModel, pairs: DataFrame, users: DataFrame, businesses: DataFrame) -> DataFrame:
    """``user_id, business_id, prediction`` for the distinct warm pairs of ``pairs``."""
    coded = encode_ratings(pairs.select("user_id", "business_id").distinct(), users, businesses)
    scored = model.transform(coded.select("user_id", "business_id", "user_idx", "business_idx"))
    return scored.select("user_id", "business_id", F.col("prediction").cast("double").alias("prediction"))


def train_rmse_check(model: ALSModel, encoded_train: DataFrame) -> DataFrame:
    """One row: RMSE of the fit on its train rows, and of predicting their mean."""
    fitted = model.transform(encoded_train.select("user_idx", "business_idx", F.col("rating").cast("double").alias("rating")))
    mean = encoded_train.agg(F.avg(F.col("rating").cast("double")).alias("m")).collect()[0]["m"]
    return fitted.agg(
        F.sqrt(F.avg((F.col("rating") - F.col("prediction").cast("double")) ** 2)).alias("rmse_model"),
        F.sqrt(F.avg((F.col("rating") - F.lit(mean)) ** 2)).alias("rmse_mean"),
    )
