"""Report offset gaps and consumer lag for the load job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.operators.dominance import count_points_in_quadrants
from shelfstream.operators.ordered import Scan, Timeline
from shelfstream.operators.skew import JoinSalter
from shelfstream.sources.datasets import read_table
from shelfstream.streaming.progress import get_resume_offsets
from shelfstream.workspace import materialize_measured

_PARTITION_KEYS = ["topic", "partition_no"]


def get_contiguous_offset_ranges(messages: DataFrame) -> DataFrame:
    """Return each partition's contiguous offset ranges, from ``first`` to ``last`` inclusive.

    Offsets are packed into 64-bit bitmaps before the shuffle, so ranges split at bitmap boundaries.
    """
    bitmaps = messages.groupBy(*_PARTITION_KEYS, F.expr("offset_no & -64 AS base")).agg(
        F.expr("bit_or(shiftleft(1L, int(offset_no & 63))) AS word")
    )

    def bitmap_to_offsets(bitmap: str) -> str:
        return f"transform(filter(sequence(0, 63), n -> getbit({bitmap}, n) = 1), n -> base + n)"

    return bitmaps.selectExpr(
        *_PARTITION_KEYS,
        f"{bitmap_to_offsets('word & ~shiftleft(word, 1)')} AS first",
        f"{bitmap_to_offsets('word & ~shiftrightunsigned(word, 1)')} AS last",
    ).selectExpr(*_PARTITION_KEYS, "inline(arrays_zip(first, last))")


def get_offset_gaps(messages: DataFrame, progress: DataFrame) -> DataFrame:
    """Return each range of missing offsets and how many of them the load job has yet to pass.

    A partition starts at its first message or the job's resume offset, whichever is lower.
    """
    offset_ranges, metrics = materialize_measured(
        get_contiguous_offset_ranges(messages)
    )
    timeline = Timeline(offset_ranges, _PARTITION_KEYS, ["first"], metrics["rows"])
    salter = JoinSalter(offset_ranges, _PARTITION_KEYS, metrics["rows"])
    with_previous_end = timeline.scan(offset_ranges, expected=Scan(F.col("last")))
    return (
        salter.split(with_previous_end)
        .join(
            salter.copy(get_resume_offsets(progress)),
            [*_PARTITION_KEYS, *salter.columns],
            "left",
        )
        .withColumn("first_missing", F.expr("coalesce(expected + 1, resume_at)"))
        .filter("first_missing < first")
        .selectExpr(
            *_PARTITION_KEYS,
            "first_missing",
            "first - 1 AS last_missing",
            "first - first_missing AS missing",
            "greatest(first - greatest(first_missing, resume_at), 0) AS unread",
        )
    )


def report_lost_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset ranges missing from ``topic_messages``, which the load job silently skips."""
    progress = read_table(spark, data_dir, "load_checkpoints")
    return get_offset_gaps(read_table(spark, data_dir, "topic_messages"), progress)


def compute_consumer_lag(messages: DataFrame, progress: DataFrame) -> DataFrame:
    """Compute each commit's ``backlog`` (messages sent but not loaded) and its oldest send time.

    Neither timestamps nor committed offsets need to be monotonic.
    """
    commits = progress.filter("committed_at IS NOT NULL").selectExpr(
        "batch_id", *_PARTITION_KEYS, "next_offset AS x", "committed_at AS y"
    )
    message_points = messages.selectExpr(
        *_PARTITION_KEYS, "offset_no AS x", "sent_at AS y"
    )
    return count_points_in_quadrants(
        message_points, commits, _PARTITION_KEYS
    ).selectExpr(
        "batch_id",
        *_PARTITION_KEYS,
        "y AS committed_at",
        "points AS backlog",
        "min_y AS oldest_sent_at",
    )


def report_load_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load job's consumer lag per partition at each commit in ``load_checkpoints``."""
    progress = read_table(spark, data_dir, "load_checkpoints")
    return compute_consumer_lag(read_table(spark, data_dir, "topic_messages"), progress)
