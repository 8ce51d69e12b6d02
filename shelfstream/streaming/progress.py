"""Track the load job's offsets in a table, for lag reporting and checkpoint migration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.functions.clock import timestamp_literal, utc_now

PROGRESS_SCHEMA = (
    "batch_id bigint, topic string, partition_no bigint, next_offset bigint,"
    " committed_at timestamp_ntz"
)


def compute_batch_progress(messages: DataFrame, batch_id: int) -> DataFrame:
    """Return the next offset for each partition in a batch, with ``committed_at`` set to now."""
    return (
        messages.groupBy("topic", "partition_no")
        .agg(F.expr("max(offset_no) + 1 AS next_offset"))
        .select(
            F.expr(f"{batch_id:d}L AS batch_id"),
            "*",
            timestamp_literal(utc_now()).alias("committed_at"),
        )
    )


def get_resume_offsets(progress: DataFrame) -> DataFrame:
    """Return each topic partition's last committed ``next_offset`` as ``resume_at``."""
    return (
        progress.filter("committed_at IS NOT NULL")
        .groupBy("topic", "partition_no")
        .agg(F.max_by("next_offset", "batch_id").alias("resume_at"))
    )
