"""Deduplicate rows by key.

These operators use aggregations, so each task partially aggregates its rows before the shuffle
and a hot key contributes only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.functions.text import quoted


def latest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row by ``order`` for each key. Null is treated as a regular key."""
    return _deduplicate_by_key(df, keys, order, "max_by")


def earliest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the first row by ``order`` for each key. Null is treated as a regular key."""
    return _deduplicate_by_key(df, keys, order, "min_by")


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func: str
) -> DataFrame:
    non_key_sql = ", ".join(quoted(name) for name in df.columns if name not in keys)
    if not non_key_sql:
        return df.distinct()
    row_agg = F.expr(
        f"{agg_func}(struct({non_key_sql}), struct({', '.join(map(quoted, order))})) AS _row"
    )
    columns = [
        quoted(name) if name in keys else f"_row.{quoted(name)}" for name in df.columns
    ]
    return df.groupBy(*keys).agg(row_agg).selectExpr(*columns)
