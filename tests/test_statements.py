"""Test that each job with a reference SQL statement matches that statement's result in DuckDB."""

import pytest
from tests.compare import assert_same_rows, query_duckdb
from tramyard.plans.catalog import JOBS
from tramyard.plans.statements import load_statement, list_statement_names


@pytest.mark.parametrize("name", list_statement_names())
def test_job_matches_reference_sql(spark, data_dir, name):
    expected = query_duckdb(data_dir, load_statement(name))
    assert expected, "the data does not exercise this job"
    assert_same_rows(JOBS[name](spark, data_dir), expected)
