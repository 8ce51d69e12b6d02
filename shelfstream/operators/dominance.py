"""Batch 2D dominance counting: count the points in each corner's quadrant without a range join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.operators.ordered import Scan, Timeline, apply_scans
from shelfstream.workspace import materialize_measured

_DIGIT_BITS = 5


def count_points_in_quadrants(
    points: DataFrame, corners: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add to each corner its quadrant's point count (``points``) and minimum ``y`` (``min_y``).

    Both inputs must have non-null ``keys``, integer ``x``, and ``y`` columns, and corners must be
    distinct. A corner's quadrant contains the points with the same key where ``x >= corner.x`` and
    ``y <= corner.y``.

    Each row is ranked by the number of corners with a higher ``x``, so the ``x`` predicate becomes
    "rank below r". In base 32, that range decomposes into a few aligned blocks of ranks, and within
    each block a single running count ordered by ``y`` covers all corners.
    """
    cells, metrics = materialize_measured(
        _build_ranked_cells(points, corners, keys),
        top=F.expr("coalesce(max(_rank), 0)"),
    )
    shifts = list(range(0, max(metrics["top"].bit_length(), 1), _DIGIT_BITS))
    block_id = "shiftright(_rank, _shift)"
    first_sibling = f"{block_id} & -{1 << _DIGIT_BITS}"
    preceding_blocks = (
        f"array_remove(sequence({first_sibling}, {block_id}), {block_id})"
    )
    block_rows = cells.withColumn("_shift", F.explode(F.lit(shifts))).withColumn(
        "_block",
        F.expr(f"explode(IF(_is_corner = 1, {preceding_blocks}, array({block_id})))"),
    )
    running_counts = apply_scans(
        block_rows,
        [*keys, "_shift", "_block"],
        ["y", "_is_corner", "_rank"],
        points=Scan(F.col("points"), F.sum, inclusive=True),
    )
    return (
        running_counts.filter("_is_corner = 1")
        .groupBy("_corner", "min_y")
        .agg(F.sum("points").alias("points"))
        .selectExpr("_corner.*", "points", "IF(points > 0, min_y, NULL) AS min_y")
    )


def _build_ranked_cells(
    points: DataFrame, corners: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the corners, plus ``points`` aggregated into the grid cells that the corners define.

    Every row has a ``_rank``. A corner's ``min_y`` is the minimum ``y`` among points with
    ``x >= corner.x``.
    """
    common_columns = [*keys, "~x AS x", "y"]
    combined = points.selectExpr(*common_columns, "0 AS _is_corner").unionByName(
        corners.selectExpr(*common_columns, "1 AS _is_corner", "struct(*) AS _corner"),
        True,
    )
    x_timeline = Timeline(combined, keys, ["x", "_is_corner", "y"])
    y_timeline = Timeline(combined, keys, ["y", "_is_corner", "x"])
    ranked = x_timeline.scan(
        combined,
        _rank=Scan(F.col("_is_corner"), F.sum, inclusive=True),
        min_y=Scan(F.expr("IF(_is_corner = 0, y, NULL)"), F.min),
    )
    next_corner = Scan(
        F.expr("IF(_is_corner = 1, y, NULL)"), F.min, inclusive=True, ahead=True
    )
    return (
        y_timeline.scan(ranked, _corner_y=next_corner)
        .filter("_corner_y IS NOT NULL")
        .groupBy(*keys, "_rank", F.col("_corner_y").alias("y"), "_is_corner", "_corner")
        .agg(F.expr("sum(1 - _is_corner) AS points"), F.expr("min(min_y) AS min_y"))
    )
