"""Helpers for reading test data and comparing results."""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession


class DataFolder:
    """A folder of Parquet tables, read without Spark."""

    def __init__(self, folder: Path):
        self.path = str(folder)

    @classmethod
    def of(cls, folder: Path, tables: Mapping[str, pa.Table]) -> DataFolder:
        for name, table in tables.items():
            pq.write_table(table, folder / f"{name}.parquet")
        return cls(folder)

    def table(self, name: str) -> pa.Table:
        return pq.read_table(f"{self.path}/{name}.parquet")

    def rows(self, name: str) -> list[dict]:
        return self.table(name).to_pylist()

    def sql(self, query: str) -> pa.Table:
        with duckdb.connect() as connection:
            for table_path in Path(self.path).glob("*.parquet"):
                file_pattern = (
                    table_path / "*.parquet" if table_path.is_dir() else table_path
                )
                connection.execute(
                    f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'"
                )
            return pa.table(connection.sql(query))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(request, run_job: Callable[[str], object]) -> dict[str, Future]:
    """Call ``run_job`` concurrently for each ``name`` parameter of the module's selected tests.

    Small jobs spend most of their time waiting, so this is much faster than running them
    sequentially. Calling ``result()`` on a returned future re-raises any exception.
    """
    module_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        names = dict.fromkeys(item.callspec.params["name"] for item in module_tests)
        return {name: pool.submit(run_job, name) for name in names}


def collect_rows(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: Iterable[dict]
) -> None:
    """Assert that the rows match, ignoring row order. Column names and order must match."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    actual_counts = Counter(map(_to_hashable, actual))
    expected_counts = Counter(map(_to_hashable, expected))
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    extra.sort(key=_repr_without_floats)
    missing.sort(key=_repr_without_floats)
    rows_match = len(extra) == len(missing) and all(map(_approx_equal, extra, missing))
    assert (
        rows_match
    ), f"{len(extra)} surplus: {extra[:2]}\n{len(missing)} missing: {missing[:2]}"


def parse_json_values(rows: DataFrame | Iterable[dict]) -> list[dict]:
    """Parse each row's JSON ``value``, preserving key order, so comparisons ignore formatting."""
    rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
    return [{**row, "value": json.loads(row["value"])} for row in rows]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple((name, _to_hashable(member)) for name, member in value.items())
    if isinstance(value, list):
        return ("list", *map(_to_hashable, value))
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return bytes(value) if isinstance(value, bytearray) else value


def _repr_without_floats(value) -> str:
    if isinstance(value, tuple):
        return "|".join(map(_repr_without_floats, value))
    return "" if isinstance(value, float) else repr(value)


def _approx_equal(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_approx_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9)
    return left == right
