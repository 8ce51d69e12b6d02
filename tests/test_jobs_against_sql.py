"""Check that each job with an equivalent SQL query returns the same columns, types and rows."""

from __future__ import annotations

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from shelfstream import plans
from tests.conftest import LARGE_DATA_CONF, DATA_FOLDERS
from tests.support import assert_same_rows, collect_rows, settings, run_concurrently

SQL = plans.get_equivalent_sql()
JOBS = plans.discover_jobs()


@pytest.fixture(scope="module", params=DATA_FOLDERS)
def outcomes(request, spark) -> dict:
    """Map each job to a future of its schema, rows and expected SQL result, once per data folder."""
    fixture_name, _, large_flag = request.param.partition(",")
    data = request.getfixturevalue(fixture_name)

    def run_job_and_sql(name: str) -> tuple:
        result_df = JOBS[name](spark, data.path)
        return result_df.schema, collect_rows(result_df), data.sql(SQL[name])

    with settings(spark, LARGE_DATA_CONF if large_flag else {}):
        return run_concurrently(request, run_job_and_sql)


@pytest.mark.parametrize("name", SQL)
def test_job_matches_its_sql(outcomes, name):
    schema, rows, expected = outcomes[name].result()
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert schema.simpleString() == expected_schema.simpleString()
    assert_same_rows(rows, expected.to_pylist())
