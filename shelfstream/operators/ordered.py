"""Skew-resistant window functions over each key's ordered rows.

A standard window sorts all rows of a key in one task. Here a hot key is range-partitioned into
*slices* at sampled boundaries. Each slice is aggregated, the partial aggregates are accumulated,
and every slice receives one *seed* row carrying the state of all preceding slices. The window
then runs per slice and returns exactly the same result as it would over the whole key.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shelfstream.functions.text import quoted
from shelfstream.operators.skew import (
    SAMPLE_FORMAT_OPTIONS,
    SAMPLES_PER_SLICE,
    key_hash_sql,
    sample_hot_keys,
)


@dataclass(frozen=True)
class Scan:
    """A running aggregate over a key's ordered rows.

    ``fold`` is an aggregate function that can merge its own partial results, such as ``F.sum`` or
    ``F.max``; if omitted, the nearest non-null value is used. ``inclusive`` includes the current
    row in the frame. ``ahead`` scans following rows instead of preceding rows.
    """

    value: Column
    fold: Callable[[str], Column] | None = None
    inclusive: bool = False
    ahead: bool = False

    def over(
        self, name: str, keys: Sequence[str], order: Sequence[str], inclusive: bool
    ) -> Column:
        """Build the window expression that scans column ``name``."""
        direction = F.desc if self.ahead else F.asc
        window = (
            Window.partitionBy(*keys)
            .orderBy(*map(direction, order))
            .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
        )
        return (self.fold(name) if self.fold else F.last(name, ignorenulls=True)).over(
            window
        )

    def summary(self, name: str, order: Sequence[str]) -> Column:
        """Build the per-slice aggregate of column ``name`` that carries over to the next slice."""
        if self.fold:
            return self.fold(name)
        agg_func = F.min_by if self.ahead else F.max_by
        return agg_func(name, F.when(F.col(name).isNotNull(), F.struct(*order)))


def lag_scan(*columns: str) -> Scan:
    """Build a scan for the previous row's ``columns`` as a struct; null for a key's first row."""
    return Scan(F.expr(f"struct({', '.join(map(quoted, columns))})"))


def lead_scan(*columns: str) -> Scan:
    """Build a scan for the next row's ``columns`` as a struct; null for a key's last row."""
    return Scan(lag_scan(*columns).value, ahead=True)


def row_number_scan() -> Scan:
    """Build a scan for the one-based row number within each key, as a 64-bit integer."""
    return Scan(F.expr("1L"), F.sum, inclusive=True)


class Timeline:
    """A per-key row ordering, with slice boundaries for the hot keys of ``df``.

    ``order`` is ascending with nulls first and should be unique within a key. With no ``keys``,
    all rows form one sequence. ``size`` is the approximate row count, if known. ``ties`` lists
    tiebreaker columns that are too large to sample, such as long strings.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        size: int | None = None,
        ties: Sequence[str] = (),
    ):
        self.keys = list(keys)
        self.order = [*order, *ties]
        key_hash = key_hash_sql(df, keys)
        self._position = (
            f"struct({key_hash} AS key_hash, {', '.join(map(quoted, order))})"
        )
        hot_key_samples = sample_hot_keys(df, self._position, size)
        self._is_hot = (
            f"{key_hash} IN ({', '.join(f'{key}L' for key in hot_key_samples)})"
        )
        self._cuts = [
            boundary
            for samples in hot_key_samples.values()
            for boundary in samples[SAMPLES_PER_SLICE::SAMPLES_PER_SLICE]
        ]

    @property
    def is_sliced(self) -> bool:
        """Whether any key is hot, in which case a scan reads its input twice."""
        return bool(self._cuts)

    def scan(self, df: DataFrame, **scans: Scan) -> DataFrame:
        """Add one column per scan. ``df`` must be the DataFrame sampled, or derived from it."""
        values = {name: scan.value for name, scan in scans.items()}
        if not self.is_sliced:
            return _apply_window_scans(
                df.withColumns(values), scans, self.keys, self.order
            )
        sliced = self._with_slice(df).withColumns({**values, "_place": F.lit(0)})
        seeded = sliced.unionByName(
            self._seeds(sliced, scans), allowMissingColumns=True
        )
        scanned = _apply_window_scans(
            seeded, scans, [*self.keys, "_slice"], ["_place", *self.order]
        )
        return scanned.filter("_place = 0").drop("_slice", "_place")

    def _with_slice(self, df: DataFrame) -> DataFrame:
        """Add ``_slice``, the number of slice boundaries at or before the row.

        Only hot keys span multiple slices. The binary search is unrolled into one projection per
        step, because Spark generates code for projections but would interpret a loop in a lambda.
        """
        sliced = df.selectExpr("*", f"{self._position} AS _position", "0 AS _slice")
        boundaries_type = ArrayType(sliced.schema["_position"].dataType)
        boundaries = F.from_json(
            F.lit(json.dumps(self._cuts)), boundaries_type, SAMPLE_FORMAT_OPTIONS
        )
        sliced = sliced.withColumn("_cuts", boundaries)
        for bit in reversed(range(len(self._cuts).bit_length())):
            step = 1 << bit
            boundary_reached_sql = f"get(_cuts, _slice + {step - 1}) <= _position"
            sliced = sliced.withColumn(
                "_slice", F.expr(f"_slice + IF({boundary_reached_sql}, {step}, 0)")
            )
        return sliced.drop("_position", "_cuts")

    def _seeds(self, sliced: DataFrame, scans: dict[str, Scan]) -> DataFrame:
        """Build seed rows that sort before (``_place`` -1) or after (1) each slice of a hot key."""
        summaries = (
            sliced.filter(self._is_hot)
            .groupBy(*self.keys, "_slice")
            .agg(
                *(
                    scan.summary(name, self.order).alias(name)
                    for name, scan in scans.items()
                )
            )
        )
        seeds = summaries.withColumns(
            {
                name: scan.over(name, self.keys, ["_slice"], False)
                for name, scan in scans.items()
            }
        )
        seed_positions = sorted({1 if scan.ahead else -1 for scan in scans.values()})
        return seeds.withColumn("_place", F.explode(F.lit(seed_positions)))


def apply_scans(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **scans: Scan
) -> DataFrame:
    """Add one column per scan. ``df`` is read up to three times and should be cheap to compute."""
    return Timeline(df, keys, order).scan(df, **scans)


def _apply_window_scans(
    df: DataFrame, scans: dict[str, Scan], keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    return df.withColumns(
        {
            name: scan.over(name, keys, order, scan.inclusive)
            for name, scan in scans.items()
        }
    )
