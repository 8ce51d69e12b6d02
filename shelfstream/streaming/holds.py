"""Buffer variations that arrive before their parent product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfstream.operators.skew import lookup_join
from shelfstream.sources.journal import Journal
from shelfstream.streaming.batches import (
    ZERO_INTERVAL,
    Batch,
    start_batches,
    state_path,
)
from shelfstream.streaming.history import StateTable
from shelfstream.workspace import cached

_VARIATION_COLUMNS = ["row_id", "_id", "Parent"]
_STATUS_SCHEMA = (
    "row_id bigint, _id string, Parent string, parent_row_id bigint, status string"
)
_PARENTS_SCHEMA = "Parent string, parent_row_id bigint"
_PENDING_SCHEMA = "row_id bigint, _id string, Parent string, waits bigint"
_PENDING_DELTA_SQL = "IF(waited, -1L, 1L) AS waits"
_STATUS_SQL = """CASE
    WHEN parent_row_id IS NULL THEN 'held'
    WHEN parent_row_id <= row_id THEN 'passed'
    ELSE 'released'
END AS status"""


class VariationBuffer:
    """Buffer each row that has a ``Parent`` until a row with that SKU has arrived.

    Rows arrive in ``row_id`` order. The status is ``passed`` if the parent arrived first, ``released``
    if it arrived later, and ``held`` otherwise. Held rows never expire and persist across restarts.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._checkpoint = f"{path}/checkpoint"
        self.output = Journal(spark, f"{path}/output", _STATUS_SCHEMA)
        parents_path, pending_path = (
            state_path(self._checkpoint, name) for name in ("parents", "waiting")
        )
        self._parents = StateTable(
            spark, parents_path, ["Parent"], _get_first_parent_rows, _PARENTS_SCHEMA
        )
        self._waiting = StateTable(
            spark,
            pending_path,
            _VARIATION_COLUMNS,
            _get_pending_rows,
            _PENDING_SCHEMA,
            by=["Parent"],
        )

    def start(
        self, item_rows: DataFrame, trigger: str = ZERO_INTERVAL
    ) -> StreamingQuery:
        """Append the variations of a stream to ``output`` once their parents have arrived."""
        items_df = item_rows.select(*_VARIATION_COLUMNS, "SKU")
        return start_batches(items_df, self._handle, self._checkpoint, trigger)

    def held(self) -> DataFrame:
        """Return the rows that are still waiting for their parent."""
        pending_df = self._waiting.scan()
        return pending_df.selectExpr(
            *_VARIATION_COLUMNS, "bigint(NULL) AS parent_row_id", "'held' AS status"
        )

    def _handle(self, batch: Batch) -> None:
        with_sku_df = batch.rows.filter("SKU IS NOT NULL")
        parents_df = with_sku_df.selectExpr("SKU AS Parent", "row_id AS parent_row_id")
        self._parents.save(parents_df, batch.label)

        new_df = batch.rows.filter("Parent IS NOT NULL").selectExpr(
            *_VARIATION_COLUMNS, "false AS waited"
        )
        pending_df = self._waiting.recall(parents_df, batch.label)
        candidates_df = new_df.union(pending_df.selectExpr(*_VARIATION_COLUMNS, "true"))
        joined_df = lookup_join(
            candidates_df, self._parents.recall(candidates_df), ["Parent"], "left"
        )
        with cached(
            joined_df.selectExpr(
                *_VARIATION_COLUMNS, "parent_row_id", _STATUS_SQL, "waited"
            )
        ) as status_df:
            self.output.append(
                status_df.filter("status != 'held'").drop("waited"), batch.label
            )
            transitions_df = status_df.filter("waited != (status = 'held')")
            self._waiting.save(
                transitions_df.selectExpr(*_VARIATION_COLUMNS, _PENDING_DELTA_SQL),
                batch.label,
            )


def _get_pending_rows(moves: DataFrame) -> DataFrame:
    """Sum the hold (+1) and release (-1) deltas per row, dropping rows that net to zero."""
    return (
        moves.groupBy(*_VARIATION_COLUMNS)
        .agg(F.sum("waits").alias("waits"))
        .filter("waits != 0")
    )


def _get_first_parent_rows(parents: DataFrame) -> DataFrame:
    return parents.groupBy("Parent").agg(F.min("parent_row_id").alias("parent_row_id"))
