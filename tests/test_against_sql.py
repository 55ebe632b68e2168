"""Test that every job with a reference SQL query matches that query's result in DuckDB."""

from pathlib import Path

import pytest

import cohort_courier
from cohort_courier.cli import JOBS
from tests.support import assert_agrees_with_sql

PACKAGE_DIR = Path(cohort_courier.__path__[0])
JOBS_WITH_REFERENCE_SQL = sorted(
    path.stem
    for subpackage in ("plans", "streaming")
    for path in (PACKAGE_DIR / subpackage).glob("sql/*.sql")
)

parametrize_jobs = pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)


@parametrize_jobs
def test_matches_sql_on_sample_data(spark, sample, name):
    assert_agrees_with_sql(JOBS[name], JOBS[name](spark, sample), sample)


@parametrize_jobs
def test_matches_sql_on_edge_cases_in_non_utc_time_zone_without_broadcasts(
    spark, odd, configure, as_if_large, name
):
    configure({"spark.sql.session.timeZone": "America/Los_Angeles"})
    assert_agrees_with_sql(JOBS[name], JOBS[name](spark, odd), odd)
