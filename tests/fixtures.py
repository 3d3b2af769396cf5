"""Small hand-made rating tables with known answers.

Five users rate six businesses; u5 shares nothing with anyone. The expected
weights and predictions below were worked out by hand from the formulas.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

REVIEW_SCHEMA = "review_id string, user_id string, business_id string, rating double, reviewed_at timestamp"

TRAIN = [
    ("u1", "b1", 5.0), ("u1", "b2", 3.0), ("u1", "b3", 4.0),
    ("u2", "b1", 4.0), ("u2", "b2", 2.0), ("u2", "b3", 3.0), ("u2", "b4", 5.0),
    ("u3", "b1", 1.0), ("u3", "b2", 5.0), ("u3", "b4", 2.0),
    ("u4", "b1", 3.0), ("u4", "b2", 3.0), ("u4", "b5", 4.0),
    ("u5", "b6", 2.0),
]

TEST = [
    ("u1", "b4", 5.0),
    ("u1", "b5", 4.0),
    ("u2", "b9", 1.0),
    ("u3", "b3", 2.0),
    ("u5", "b1", 4.0),
    ("u9", "b1", 5.0),
]

# user_a, user_b, shared, co-rated mean a, co-rated mean b, weight
SIMILARITY = [
    ("u1", "u2", 3, 4.0, 3.0, 1.0),
    ("u1", "u3", 2, 4.0, 3.0, -1.0),
    ("u1", "u4", 2, 4.0, 3.0, 0.0),
    ("u2", "u3", 3, 3.666667, 2.666667, -0.838628),
    ("u2", "u4", 2, 3.0, 3.0, 0.0),
    ("u3", "u4", 2, 3.0, 3.0, 0.0),
]

# user, business, clipped prediction with the 'upper' rule, with 'symmetric'
PREDICTIONS = [
    ("u1", "b4", 5.0, 5.0),
    ("u1", "b5", 4.0, 4.0),
    ("u2", "b9", 3.5, 3.5),
    ("u3", "b3", 2.666667, 2.894725),
    ("u5", "b1", 2.0, 2.0),
    ("u9", "b1", 0.0, 0.0),
]

HISTOGRAM = [3, 0, 2, 0, 0]
RMSE_UPPER = 2.439072
RMSE_SYMMETRIC = 2.451208


def reviews(spark: SparkSession, rows, prefix: str) -> DataFrame:
    stamp = dt.datetime(2015, 1, 1)
    data = [(f"{prefix}{i}", u, b, r, stamp) for i, (u, b, r) in enumerate(rows)]
    return spark.createDataFrame(data, REVIEW_SCHEMA)


def train_df(spark: SparkSession, rows=TRAIN) -> DataFrame:
    return reviews(spark, rows, "tr")


def heldout_df(spark: SparkSession, rows=TEST) -> DataFrame:
    return reviews(spark, rows, "te")
