"""Each job with a SQL statement returns what the statement states."""

import pytest

import compare
from pricefeed import jobs
from pricefeed.sql import statements

STATEMENTS = statements()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(spark, sf001, name):
    job = getattr(jobs, name)
    result = compare.diff(compare.spark_rows(job(spark, sf001)), compare.duckdb_rows(sf001, STATEMENTS[name]))
    assert result == ""
