"""Every report and dashboard job agrees with its DuckDB statement at two scales."""

from __future__ import annotations

import pytest

from freightlens import jobs
from freightlens.sources.sql_files import available
from tests.oracle import check_query

NAMES = [n for n in available() if hasattr(jobs, n)]


@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb_small(spark, small, name):
    check_query(spark, getattr(jobs, name), name, small)


@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb_medium(spark, medium, name):
    check_query(spark, getattr(jobs, name), name, medium)


@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb_odd_rows(spark, odd, name):
    check_query(spark, getattr(jobs, name), name, odd)
