"""Operators over each key's ordered rows: as-of joins and runs of equal values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.operators.ordered import (
    Scan,
    Timeline,
    lead_scan,
    lag_scan,
    row_number_scan,
    apply_scans,
)
from shelfstream.workspace import materialize


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    tiebreakers: Sequence[str] = (),
    ahead: bool = False,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its time.

    With ``ahead``, match the earliest right row at or after that time instead. Right rows with
    equal times are ordered by ``tiebreakers``. Every left row is returned exactly once; a null key
    or time never matches. Both sides are unioned and scanned in order, which avoids join fan-out.
    """
    payload_columns = [name for name in right.columns if name not in keys]
    left_tagged = left.select(
        *keys,
        F.col(left_time).alias("_time"),
        F.lit(-1 if ahead else 1).alias("_side"),
        F.xxhash64("*").alias("_spread"),
        F.struct("*").alias("_left"),
    )
    right_tagged = right.dropna(subset=[*keys, right_time]).select(
        *keys,
        F.col(right_time).alias("_time"),
        F.lit(0).alias("_side"),
        *tiebreakers,
        F.struct(*payload_columns).alias("_right"),
    )
    combined = left_tagged.unionByName(right_tagged, allowMissingColumns=True)
    order = ["_time", "_side", *tiebreakers, "_spread"]
    return (
        apply_scans(combined, keys, order, _right=Scan(F.col("_right"), ahead=ahead))
        .filter("_side != 0")
        .selectExpr("_left", "IF(_time IS NULL, NULL, _right) AS _right")
        .select("_left.*", "_right.*")
    )


def runs(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value_column: str
) -> DataFrame:
    """Return the first row of each maximal run of consecutive rows with equal ``value_column``.

    Adds ``run_no`` (one-based within the key), ``run_length`` and ``next_start`` (the first
    ``order`` column of the next run, or null for a key's last run).
    """
    timeline = Timeline(df, keys, order)
    numbered = timeline.scan(
        df,
        _before=lag_scan(value_column),
        _remaining=Scan(F.expr("1L"), F.sum, inclusive=True, ahead=True),
    )
    previous = F.col("_before")
    run_starts = numbered.filter(
        previous.isNull() | ~previous[value_column].eqNullSafe(F.col(value_column))
    )
    run_starts = run_starts.drop("_before")
    if timeline.is_sliced:
        run_starts = materialize(run_starts)
    with_next_run = timeline.scan(
        run_starts, _next=lead_scan(order[0], "_remaining"), run_no=row_number_scan()
    )
    return with_next_run.select(
        *df.columns,
        "run_no",
        F.expr("_remaining - coalesce(_next._remaining, 0)").alias("run_length"),
        F.col("_next")[order[0]].alias("next_start"),
    )
