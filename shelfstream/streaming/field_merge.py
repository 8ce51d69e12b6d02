"""Upsert rows field by field, so that sparse or late rows do not overwrite newer values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfstream.functions.text import quoted
from shelfstream.sources.keyed_table import KeyedTable
from shelfstream.streaming.batches import ZERO_INTERVAL, Batch, start_batches


class FieldMerger:
    """Maintain a table with the latest non-null value of each field per ``key``.

    Each value is versioned by its row's ``order`` columns. Merging takes the maximum per field,
    so it is idempotent and independent of arrival order.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, order: Sequence[str]):
        self._key, self._order = key, list(order)
        self._table = KeyedTable(spark, f"{path}/table", [key], self._newest_values)
        self._checkpoint = f"{path}/checkpoint"

    def start(self, stream: DataFrame, trigger: str = ZERO_INTERVAL) -> StreamingQuery:
        """Merge every batch of a stream into the table."""

        def process_batch(batch: Batch) -> None:
            self.merge(batch.rows, batch.label)

        return start_batches(stream, process_batch, self._checkpoint, trigger)

    def merge(self, df: DataFrame, label: str | None = None) -> None:
        """Merge one batch of rows into the table. Rows with a null key are ignored."""
        version_sql = ", ".join(
            f"{quoted(name)} AS v{i}" for i, name in enumerate(self._order)
        )
        versioned_exprs = [
            f"IF({field} IS NULL, NULL, struct({version_sql}, {field} AS value)) AS {field}"
            for field in self._fields(df)
        ]
        keyed_df = df.filter(f"{quoted(self._key)} IS NOT NULL")
        self._table.save(
            keyed_df.selectExpr(quoted(self._key), *versioned_exprs), label
        )

    def scan(self) -> DataFrame:
        """Return one merged row per key."""
        stored_df = self._table.scan()
        value_exprs = [f"{field}.value AS {field}" for field in self._fields(stored_df)]
        return stored_df.selectExpr(quoted(self._key), *value_exprs)

    def _newest_values(self, df: DataFrame) -> DataFrame:
        latest_values_sql = ", ".join(
            f"max({field}) AS {field}" for field in self._fields(df)
        )
        merged_df = df.groupBy(self._key).agg(
            F.expr(f"struct({latest_values_sql}) AS _fields")
        )
        return merged_df.select(self._key, "_fields.*")

    def _fields(self, df: DataFrame) -> list[str]:
        return [quoted(name) for name in df.columns if name != self._key]
