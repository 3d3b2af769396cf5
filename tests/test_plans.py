"""Plan shape: JVM-only expressions, no pair products, pruned and filtered scans."""

import os

import pytest

from tastemap.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
PRODUCT_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["user_cf_raw_upper", "user_cf_raw_symmetric", "pearson_similarity", "corated_means", "dataset_summary",
     "read_ratings_quarantine", "evaluation_report", "shared_items"],
)
def test_no_python_and_no_pair_products(spark, data_root, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(df)
    for node in PYTHON_NODES + PRODUCT_NODES:
        assert node not in text, (name, node)


def test_scan_reads_only_needed_columns_with_pushed_filters(spark, data_root):
    df = jobs.user_means(spark, os.path.join(data_root, "sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(business_id), IsNotNull(rating)]" in text
    assert "ReadSchema: struct<user_id:string,business_id:string,rating:double>" in text
