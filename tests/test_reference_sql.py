"""Every query with reference SQL returns what DuckDB computes from that SQL."""

import os

import pytest

from oracle import compare, duck
from tastemap.plans import jobs
from tastemap.plans.reference_sql import reference_sql

SQL = reference_sql()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, data_root, scale, name):
    data_dir = os.path.join(data_root, scale)
    query = getattr(jobs, name)
    problems = compare(query(spark, data_dir), duck(data_dir), SQL[name])
    assert not problems, problems


@pytest.mark.parametrize(
    "name",
    ["user_based_cf", "user_based_cf_symmetric", "evaluation_report", "read_ratings_quarantine", "dataset_summary"],
)
def test_core_queries_match_reference_sql_at_larger_scale(spark, data_root, name):
    data_dir = os.path.join(data_root, "sf0.01")
    problems = compare(getattr(jobs, name)(spark, data_dir), duck(data_dir), SQL[name])
    assert not problems, problems
