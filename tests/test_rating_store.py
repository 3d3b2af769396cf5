"""The rating store keeps every row, grows by appending and joins by user without a shuffle."""

import os
import uuid

import pytest
from pyspark.sql import functions as F
from tastemap.plans import jobs
from tastemap.sources.rating_store import RatingStore, add_delivery, compare_deliveries, stored_ratings

FIELDS = "user_id string, business_id string, rating double"


@pytest.fixture()
def store(spark, scratch):
    return RatingStore(f"ratings_{uuid.uuid4().hex}", f"{scratch}/ratings", buckets=4)


def files(path):
    return {os.path.join(folder, name): os.path.getmtime(os.path.join(folder, name)) for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


def test_deliveries_are_appended_and_compared(spark, store):
    first = [("a", "x", 1.0), ("a", "x", 1.0), ("a", "y", 4.0), ("b", "x", 5.0)]
    add_delivery(store, spark.createDataFrame(first, FIELDS), "spring")
    before = files(store.path)
    add_delivery(store, spark.createDataFrame([("a", "z", 3.0), ("", "x", 2.0)], FIELDS), "autumn")
    assert before.items() < files(store.path).items()
    got = {tuple(r) for r in compare_deliveries(spark, store, "spring", "autumn").collect()}
    assert got == {("a", 3, 2.0, 1, 3.0), ("b", 1, 5.0, 0, None), ("", 0, None, 1, 2.0)}
    with pytest.raises(ValueError):
        add_delivery(store, spark.createDataFrame(first, FIELDS), "spring")


def test_joins_by_user_need_no_shuffle(spark, store):
    for delivery in ("spring", "autumn"):
        add_delivery(store, spark.createDataFrame([(f"u{i % 9}", f"b{i}", 3.0) for i in range(90)], FIELDS), delivery)
    rows = stored_ratings(spark, store)
    earlier, later = (rows.where(F.col("delivery") == d).select("user_id", "business_id") for d in ("spring", "autumn"))
    joined = earlier.hint("merge").join(later.withColumnRenamed("business_id", "later"), "user_id")
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == 9 * 10 * 10


def test_counts_add_up_to_the_usable_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    total = jobs.rating_store(spark, folder).agg(F.sum("n_first"), F.sum("n_second"), F.count("*"), F.countDistinct("user_id")).first()
    assert total[0] == jobs.train_ratings(spark, folder).count() and total[1] == jobs.test_ratings(spark, folder).count()
    assert total[2] == total[3]
