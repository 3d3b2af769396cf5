"""Jobs from raw export lines, and distinct-count estimates."""

import os

import duckdb
import pytest

from oracle import compare
from tastemap.plans import jobs
from tastemap.plans.reference_sql import LINES_CTES, QUERIES


def lines_as_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB views train_reviews / test_reviews made of the good export lines."""
    con = duckdb.connect()
    con.execute(f"CREATE VIEW review_lines AS SELECT * FROM read_parquet('{os.path.join(data_dir, 'review_lines.parquet')}')")
    con.execute(f"CREATE VIEW good_lines AS WITH {LINES_CTES.strip()} SELECT * FROM good")
    for name, prefix in (("train_reviews", "train_review"), ("test_reviews", "test_review")):
        con.execute(
            f"CREATE VIEW {name} AS SELECT CAST(line_id AS VARCHAR) AS review_id, user_id, business_id, rating, "
            f"CAST(NULL AS TIMESTAMP) AS reviewed_at FROM good_lines WHERE starts_with(file, '{prefix}')"
        )
    return con


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_neighbourhood_job_from_files(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    df = jobs.user_based_cf_from_files(spark, data_dir)
    problems = compare(df, lines_as_tables(data_dir), QUERIES["user_based_cf"])
    assert not problems, problems


def test_factorisation_job_from_files_scores_warm_pairs(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    got = {(r[0], r[1]) for r in jobs.model_based_cf_from_files(spark, data_dir).collect()}
    con = lines_as_tables(data_dir)
    warm = con.execute(
        "SELECT DISTINCT q.user_id, q.business_id FROM test_reviews q "
        "WHERE q.user_id IN (SELECT user_id FROM train_reviews) AND q.business_id IN (SELECT business_id FROM train_reviews)"
    ).fetchall()
    assert got == set(warm)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_distinct_estimates_within_five_percent(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    con = duckdb.connect()
    usable = "WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND rating IS NOT NULL"
    exact_users = con.execute(
        f"SELECT count(DISTINCT user_id) FROM read_parquet('{data_dir}/train_reviews.parquet') {usable}"
    ).fetchone()[0]
    estimate = jobs.approx_user_count(spark, data_dir).collect()[0][0]
    assert abs(estimate - exact_users) <= 0.05 * exact_users
    for source, table in (("train", "train_reviews"), ("test", "test_reviews")):
        exact = con.execute(
            f"SELECT count(DISTINCT business_id) FROM read_parquet('{data_dir}/{table}.parquet') {usable}"
        ).fetchone()[0]
        row = jobs.approx_business_count(spark, data_dir).filter(f"source = '{source}'").collect()[0]
        assert abs(row["n_businesses_estimate"] - exact) <= 0.05 * exact
