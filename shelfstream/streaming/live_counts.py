"""Maintain running catalog totals per item type as items are upserted."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfstream.functions.numbers import positive_or_null
from shelfstream.operators.latest import latest
from shelfstream.sources.keyed_table import KeyedTable
from shelfstream.streaming.batches import (
    ZERO_INTERVAL,
    Batch,
    start_batches,
    state_path,
)
from shelfstream.streaming.history import StateTable
from shelfstream.workspace import cached

_GROUP_KEYS = ["type", "exponent"]
_COUNT_COLUMNS = ["item_count", "published_count", "in_stock_count", "priced_count"]
_TOTALS_SCHEMA = ", ".join(
    [
        "type string, exponent int",
        *(f"{name} bigint" for name in _COUNT_COLUMNS),
        "units decimal(38,0)",
    ]
)


class LiveCounts:
    """Maintain totals that count each item once, using its row with the highest ``row_id``.

    Each batch adds its items' current contributions and retracts their previous ones. A
    floating-point sum would accumulate rounding errors from retractions, and one extreme price
    could corrupt it. Prices are therefore summed exactly, as integer ``units`` of a power of two.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._totals = KeyedTable(
            spark, f"{path}/totals", _GROUP_KEYS, _add_up, _TOTALS_SCHEMA
        )
        self._checkpoint = f"{path}/checkpoint"

    def start(
        self, item_rows: DataFrame, trigger: str = ZERO_INTERVAL
    ) -> StreamingQuery:
        """Update the totals from a stream of item rows, which may arrive in any order."""
        items_df = item_rows.filter("_id IS NOT NULL").select(
            "_id",
            "row_id",
            F.coalesce("type", F.lit("")).alias("type"),
            "isPublished",
            "InStock",
            positive_or_null("RegularPrice").alias("price"),
        )
        get_latest = partial(latest, keys=["_id"], order=["row_id"])
        path = state_path(self._checkpoint, "items")
        state_table = StateTable(
            items_df.sparkSession, path, ["_id"], get_latest, items_df.schema
        )

        def process_batch(batch: Batch) -> None:
            with cached(state_table.recall(batch.rows, batch.label)) as previous_df:
                current_df = get_latest(batch.rows.unionByName(previous_df))
                deltas_df = _compute_deltas(current_df, 1).unionByName(
                    _compute_deltas(previous_df, -1)
                )
                self._totals.save(deltas_df, batch.label)
            state_table.save(batch.rows, batch.label)

        return start_batches(items_df, process_batch, self._checkpoint, trigger)

    def totals(self) -> DataFrame:
        """Return the item, published and in-stock counts and mean price for each non-empty type."""
        by_type_df = (
            self._totals.scan()
            .groupBy("type")
            .agg(
                *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
                # The list is bounded: one entry per binary exponent, about 2,000 for a double.
                F.expr("sort_array(collect_list(struct(exponent, units))) AS sums"),
            )
        )
        contribution_sql = "double(part.units) / priced_count * pow(2, part.exponent)"
        mean_sql = f"aggregate(sums, 0D, (mean, part) -> mean + {contribution_sql})"
        return by_type_df.filter("item_count > 0").selectExpr(
            "type",
            *_COUNT_COLUMNS[:3],
            f"IF(priced_count > 0, {mean_sql}, NULL) AS mean_price",
        )


def _compute_deltas(items_df: DataFrame, sign: int) -> DataFrame:
    """Return each item's contribution to the totals, or its retraction if ``sign`` is -1."""
    # A double has a 53-bit significand and is a multiple of 2^-1074, so units is an exact integer.
    exponent_sql = "IF(price IS NULL, 0, int(greatest(floor(log2(price)) - 54, -1074)))"
    return items_df.withColumn("exponent", F.expr(exponent_sql)).selectExpr(
        *_GROUP_KEYS,
        f"{sign}L AS item_count",
        f"IF(isPublished = 1, {sign}L, 0) AS published_count",
        f"IF(InStock = 1, {sign}L, 0) AS in_stock_count",
        f"IF(price IS NULL, 0, {sign}L) AS priced_count",
        f"CAST({sign} * coalesce(bigint(price / pow(2, exponent)), 0) AS decimal(38,0)) AS units",
    )


def _add_up(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*_GROUP_KEYS).agg(
        *(F.sum(name).alias(name) for name in [*_COUNT_COLUMNS, "units"])
    )
