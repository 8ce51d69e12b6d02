"""Check jobs and their SQL equivalents against hand-computed expected rows."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest

from shelfstream import plans
from shelfstream.sources.datasets import TABLE_SCHEMAS
from tests.support import DataFolder, collect_rows, run_concurrently
from tests.worked_examples import EXAMPLES

SQL = plans.get_equivalent_sql()


def as_tuples(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(as_tuples, value)) if isinstance(value, (list, tuple)) else value


def assert_matches_example(name: str, rows: list[dict]) -> None:
    actual = [
        [row[column] for column in EXAMPLES[name].columns.split()] for row in rows
    ]
    assert Counter(as_tuples(actual)) == Counter(as_tuples(EXAMPLES[name].expected))


@pytest.fixture(scope="module")
def outcomes(request, spark, empty, tmp_path_factory) -> dict:
    """Map each example name to a future that resolves to ``(job_rows, sql_rows)``."""
    root = tmp_path_factory.mktemp("examples")
    jobs = plans.discover_jobs()
    schemas = {table: empty.table(table).schema for table in TABLE_SCHEMAS}

    def run_example(name: str) -> tuple:
        (root / name).mkdir()
        inputs = EXAMPLES[name].tables
        tables = {
            table: pa.Table.from_pylist(inputs[table], schemas[table])
            for table in inputs
        }
        folder = DataFolder.of(root / name, tables)
        return (
            collect_rows(jobs[name](spark, folder.path)),
            folder.sql(SQL[name]).to_pylist(),
        )

    return run_concurrently(request, run_example)


@pytest.mark.parametrize("name", SQL)
def test_job_and_equivalent_sql_return_expected_rows(outcomes, name):
    job_rows, sql_rows = outcomes[name].result()
    assert_matches_example(name, job_rows)
    assert_matches_example(name, sql_rows)
