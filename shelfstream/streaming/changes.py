"""Jobs that compare each message with the previous message for the same key.

A key's messages are ordered by offset, then partition, and buffered until they can be processed in
order, so batch boundaries, restarts and lagging partitions do not change the output. A message can
still arrive late from a previously unseen partition. If a later message for its key has already
been processed, the comparison is skipped and its position is appended to ``out_of_order``.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.catalog.documents import filter_item_messages, parse_items
from shelfstream.functions.numbers import positive_or_null
from shelfstream.functions.text import digest
from shelfstream.operators.latest import latest
from shelfstream.operators.ordered import lag_scan, apply_scans
from shelfstream.operators.skew import broadcast_if_small, lookup_join
from shelfstream.sources.journal import Journal
from shelfstream.sources.topics import LOG_ORDER, Topic
from shelfstream.streaming.batches import Batch, state_path
from shelfstream.streaming.history import StateTable
from shelfstream.streaming.log_order import OffsetOrderedJob
from shelfstream.workspace import cache_or_materialize, materialize

OUT_OF_ORDER_SCHEMA = "partition_no bigint, offset_no bigint, key binary"


def build_price_alert_job(
    messages: DataFrame,
    alerts: Journal,
    out_of_order: Journal,
    checkpoint: str,
    factor: float = 2.0,
) -> OffsetOrderedJob:
    """Build a job that alerts when an item's regular price rises or falls by ``factor`` or more.

    Messages without a positive, finite price are skipped and do not reset the previous price.
    """
    old_price = F.col("before.price")
    new_price = F.col("price")

    def process_batch(batch: Batch) -> None:
        def write_alerts(with_previous_df: DataFrame) -> None:
            changes_df = with_previous_df.filter(
                (new_price >= old_price * factor) | (new_price * factor <= old_price)
            )
            metadata_columns = ["partition_no", "offset_no", "key", "sent_at"]
            alerts_df = changes_df.select(
                *metadata_columns,
                old_price.alias("old_price"),
                new_price.alias("new_price"),
            )
            alerts.append(alerts_df, batch.label)

        parsed_df = parse_items(filter_item_messages(batch.rows), ["RegularPrice"])
        price = positive_or_null("RegularPrice").alias("price")
        prices_df = parsed_df.select("key", *LOG_ORDER, "sent_at", price)
        _emit_with_previous_row(
            prices_df.filter("price IS NOT NULL"),
            write_alerts,
            out_of_order,
            checkpoint,
            batch.label,
        )

    return OffsetOrderedJob(messages, process_batch, checkpoint)


def build_resend_filter_job(
    messages: DataFrame,
    output: Topic,
    out_of_order: Journal,
    checkpoint: str,
    within: timedelta = timedelta(minutes=10),
) -> OffsetOrderedJob:
    """Build a job that copies a topic to ``output``, dropping duplicates from publisher retries.

    A resend has the same value as its key's previous message and a timestamp that differs by at
    most ``within``. Values are compared by digest to keep the payloads out of the sort.
    """
    is_same_value = F.col("before.digest").eqNullSafe(F.col("digest"))
    is_within_interval = F.abs(F.col("sent_at") - F.col("before.sent_at")) <= F.lit(
        within
    )

    def process_batch(batch: Batch) -> None:
        def publish_deduplicated(with_previous_df: DataFrame) -> None:
            resends_df = broadcast_if_small(
                with_previous_df.filter(is_same_value & is_within_interval).select(
                    *LOG_ORDER
                )
            )
            output.publish(
                batch.rows.join(resends_df, LOG_ORDER, "left_anti"), batch.label
            )

        keyed_df = batch.rows.filter("key IS NOT NULL")
        digests_df = keyed_df.select(
            "key", *LOG_ORDER, "sent_at", digest("value").alias("digest")
        )
        _emit_with_previous_row(
            digests_df, publish_deduplicated, out_of_order, checkpoint, batch.label
        )

    return OffsetOrderedJob(messages, process_batch, checkpoint)


def _emit_with_previous_row(
    df: DataFrame,
    emit: Callable[[DataFrame], None],
    out_of_order: Journal,
    checkpoint: str,
    label: str,
) -> None:
    """Emit each row with its key's previous row as ``before``, then save the latest row per key."""
    get_latest = partial(latest, keys=["key"], order=LOG_ORDER)
    path = state_path(checkpoint, "last_message")
    state_table = StateTable(df.sparkSession, path, ["key"], get_latest, df.schema)
    df = cache_or_materialize(df)
    sequence_df = df.withColumn("is_new", F.lit(True))
    if state_table.journal.commits():
        previous_df = materialize(state_table.recall(df, label))
        last_positions_df = previous_df.select(
            "key", F.struct(*LOG_ORDER).alias("reached")
        )
        joined_df = lookup_join(sequence_df, last_positions_df, ["key"], "left")
        is_late = F.coalesce(F.struct(*LOG_ORDER) <= F.col("reached"), F.lit(False))
        late_df = joined_df.filter(is_late).selectExpr(
            "partition_no", "offset_no", "binary(key) AS key"
        )
        out_of_order.append(late_df, label)
        sequence_df = (
            joined_df.filter(~is_late).drop("reached").unionByName(previous_df, True)
        )
    emit(
        apply_scans(
            sequence_df, ["key"], LOG_ORDER, before=lag_scan(*df.columns)
        ).filter("is_new")
    )
    state_table.save(df, label)
