"""Assign sequence numbers to rows in source file order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.operators.ordered import Scan, Timeline, lag_scan
from shelfstream.operators.skew import measure_for_broadcast
from shelfstream.workspace import cache_or_materialize


def number_rows(
    df: DataFrame,
    file_columns: Sequence[str],
    split_column: str,
    skip_header: bool = False,
) -> DataFrame:
    """Add a gapless, zero-based ``sequence_no`` to rows read directly from files.

    ``file_columns`` identify and order the files, and ``split_column`` orders the input splits
    within a file. ``skip_header`` drops the first row of every file.

    The rows are not sorted: each number is the row's offset in its split plus the row count of all
    preceding splits. Rows are persisted between counting and numbering, so a file modified in
    between does not shift the numbers. If executor loss forces a re-read, they remain unique.
    """
    split_keys = [*file_columns, split_column]
    indexed = cache_or_materialize(
        df.withColumn("_row", F.monotonically_increasing_id())
    )
    splits, can_broadcast = measure_for_broadcast(
        indexed.groupBy(*split_keys).agg(
            F.expr("min(_row) AS _first"), F.expr("count(*) AS _size")
        )
    )
    timeline = Timeline(splits, [], split_keys, size=0 if can_broadcast else None)
    if skip_header:
        is_first_split = ~F.col("_previous").eqNullSafe(F.struct(*file_columns))
        splits = (
            timeline.scan(splits, _previous=lag_scan(*file_columns))
            .withColumn("_header", is_first_split.cast("int"))
            .withColumns(
                {
                    "_first": F.expr("_first + _header"),
                    "_size": F.expr("_size - _header"),
                }
            )
        )
    offsets = timeline.scan(splits, _before=Scan(F.col("_size"), F.sum))
    return (
        indexed.join(F.broadcast(offsets) if can_broadcast else offsets, split_keys)
        .filter("_row >= _first AND _row < _first + _size")
        .select(
            *df.columns, F.expr("coalesce(_before, 0) + _row - _first AS sequence_no")
        )
    )
