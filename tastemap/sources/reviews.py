"""Review tables: star ratings that users give to businesses.

A review table has ``review_id, user_id, business_id, rating, reviewed_at``.
IDs are compared byte for byte, never trimmed or case-folded, and ratings are
used as given (no range check). A row is *usable* when user, business and
rating are all present; every job works on usable rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.functions import usable

TRAIN_TABLE = "train_reviews"
TEST_TABLE = "test_reviews"
LINES_TABLE = "review_lines"
CLEAN_LINES_TABLE = "clean_lines"

REVIEW_COLUMNS = ["review_id", "user_id", "business_id", "rating", "reviewed_at"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def usable_ratings(reviews: DataFrame) -> DataFrame:
    """Keep the rows whose user, business and rating are all present."""
    return reviews.filter(usable())


def read_reviews(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Usable rows of one review table (all columns kept)."""
    return usable_ratings(read_table(spark, data_dir, name))


def train_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_reviews(spark, data_dir, TRAIN_TABLE)


def test_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_reviews(spark, data_dir, TEST_TABLE)


def triples(ratings: DataFrame) -> DataFrame:
    """Project a rating table to ``user_id, business_id, rating``."""
    return ratings.select("user_id", "business_id", F.col("rating").cast("double").alias("rating"))
