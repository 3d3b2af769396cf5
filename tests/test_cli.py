"""The command line runs a named query and writes its result."""

import os

from tastemap.__main__ import main, query_names
from tastemap.plans import jobs


def test_every_query_is_runnable_by_name():
    names = query_names()
    assert {"user_based_cf", "stream_error_metrics", "top_neighbours"} <= set(names)
    assert all(callable(getattr(jobs, name)) and getattr(jobs, name).__doc__ for name in names)


def test_unknown_name_is_refused():
    assert main(["no_such_query", "/nowhere"]) == 2


def test_writes_the_result(spark, data_root, scratch):
    out = os.path.join(scratch, "means")
    assert main(["user_means", os.path.join(data_root, "sf0.001"), out]) == 0
    assert spark.read.parquet(out).columns == ["user_id", "mean_rating", "n_ratings"]
