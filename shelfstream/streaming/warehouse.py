"""Streaming jobs for warehouse updates, where ``PRODUCTID`` is the numeric item id."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfstream.catalog.documents import filter_item_messages, parse_items
from shelfstream.functions.clock import time_bucket_index
from shelfstream.operators.sequences import as_of_join
from shelfstream.operators.skew import lookup_join
from shelfstream.sources.journal import Journal
from shelfstream.streaming.batches import (
    ZERO_INTERVAL,
    Batch,
    start_batches,
    start_stateful_batches,
    state_path,
)
from shelfstream.streaming.first_arrivals import deduplicate_stream
from shelfstream.streaming.history import StateTable
from shelfstream.workspace import materialize, new_workspace

_ITEM_KEY_SQL = "string(PRODUCTID) AS key"
_UPDATE_COLUMNS = ["update_id", "PRODUCTID", "depot", "quantity", "unit_cost"]
_CATALOG_COLUMNS = ["SKU", "name", "RegularPrice"]
_CHANGE_KEYS = ["update_id", "PRODUCTID", "changed_at"]
_JOIN_KEYS = ["key", "period"]
_MATCH_SCHEMA = (
    "update_id bigint, PRODUCTID bigint, changed_at timestamp_ntz, key string, period bigint,"
    " published_at timestamp_ntz"
)


def start_update_enrichment(
    updates: DataFrame,
    documents: DataFrame,
    output: Journal,
    checkpoint: str,
    trigger: str = ZERO_INTERVAL,
) -> StreamingQuery:
    """Append deduplicated updates, enriched with the SKU, name and price of any matching item.

    ``documents`` (``key`` and ``value``) is parsed once at job startup, and each batch reads only
    the buckets containing its products. Seen update ids are tracked in Spark's state store.
    """
    spark = documents.sparkSession
    items = parse_items(documents.select("key", "value"), _CATALOG_COLUMNS)
    catalog = StateTable(spark, new_workspace(spark, "catalog"), ["key"], lambda df: df)
    catalog.save(items.withColumn("found", F.lit(True)))

    def enrich_batch(batch: Batch) -> None:
        keyed_df = materialize(batch.rows.selectExpr("*", _ITEM_KEY_SQL))
        enriched_df = lookup_join(
            keyed_df, catalog.buckets_of(keyed_df), ["key"], "left"
        ).selectExpr(
            *_UPDATE_COLUMNS, "coalesce(found, false) AS found", *_CATALOG_COLUMNS
        )
        output.append(enriched_df, batch.label)

    deduplicated_df = deduplicate_stream(
        updates.select(*_UPDATE_COLUMNS), ["update_id"]
    )
    return start_stateful_batches(deduplicated_df, enrich_batch, checkpoint, trigger)


class UpdateMatcher:
    """Checks that each update is followed by an item message for its product within ``max_delay``.

    A stream-stream join would pair every update for a hot key with every message in the time range
    and drop rows behind the watermark. Instead, each batch is matched against stored state with an
    as-of join, so a late message can still match an update or provide an earlier match.
    """

    def __init__(
        self, spark: SparkSession, path: str, max_delay: timedelta = timedelta(hours=1)
    ):
        self._checkpoint = f"{path}/checkpoint"
        self._within = max_delay
        self._matches = StateTable(
            spark,
            f"{path}/matches",
            _CHANGE_KEYS,
            _get_earliest_matches,
            _MATCH_SCHEMA,
            by=_JOIN_KEYS,
        )
        self._sent = StateTable(
            spark,
            state_path(self._checkpoint, "sent"),
            ["key", "sent_at"],
            lambda df: df.distinct(),
            "key string, period bigint, sent_at timestamp_ntz",
            by=_JOIN_KEYS,
        )

    def start(
        self, updates: DataFrame, messages: DataFrame, trigger: str = ZERO_INTERVAL
    ) -> StreamingQuery:
        """Consume both streams with a single query and checkpoint."""
        keyed_updates = updates.selectExpr(*_CHANGE_KEYS, _ITEM_KEY_SQL)
        combined_df = keyed_updates.unionByName(
            filter_item_messages(messages).select("key", "sent_at"), True
        )
        return start_batches(combined_df, self._handle, self._checkpoint, trigger)

    def results(self) -> DataFrame:
        """Return every update processed so far, with its ``published_at`` and ``status``.

        The status is ``incomplete`` if the product id or timestamp is null, ``published`` if a
        message matched, and ``missed`` if none has matched yet.
        """
        status_expr = """CASE
            WHEN PRODUCTID IS NULL OR changed_at IS NULL THEN 'incomplete'
            WHEN published_at IS NULL THEN 'missed'
            ELSE 'published'
        END AS status"""
        return self._matches.scan().selectExpr(
            *_CHANGE_KEYS, "published_at", status_expr
        )

    def _handle(self, batch: Batch) -> None:
        period = time_bucket_index("coalesce(sent_at, changed_at)", self._within)
        batch_df = materialize(batch.rows.distinct().withColumn("period", period))
        new_updates = batch_df.filter("sent_at IS NULL").select(
            *_CHANGE_KEYS, *_JOIN_KEYS
        )
        new_messages = batch_df.filter("sent_at IS NOT NULL").select(
            *_JOIN_KEYS, "sent_at"
        )
        stored_updates = self._matches.recall(
            _expand_to_adjacent_periods(new_messages)
        ).drop("published_at")
        updates = new_updates.unionByName(stored_updates)
        stored_messages = self._sent.recall(_expand_to_adjacent_periods(new_updates))
        messages = new_messages.unionByName(stored_messages).drop("period")
        joined_df = as_of_join(
            updates, messages, ["key"], "changed_at", "sent_at", ahead=True
        )
        is_on_time = F.col("sent_at") - F.col("changed_at") <= F.lit(self._within)
        published_at = F.when(is_on_time, F.col("sent_at")).alias("published_at")
        self._matches.save(
            joined_df.select(*_CHANGE_KEYS, *_JOIN_KEYS, published_at), batch.label
        )
        self._sent.save(new_messages, batch.label)


def _expand_to_adjacent_periods(df: DataFrame) -> DataFrame:
    """Return the join keys for each row's previous, current and next period, skipping null keys."""
    return df.dropna(subset="key").selectExpr(
        "key", "explode(sequence(period - 1, period + 1)) AS period"
    )


def _get_earliest_matches(matches: DataFrame) -> DataFrame:
    return matches.groupBy(*_CHANGE_KEYS, *_JOIN_KEYS).agg(
        F.min("published_at").alias("published_at")
    )
