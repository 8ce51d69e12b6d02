"""Process a topic's messages in offset order across partitions, even when partitions lag.

A topic only guarantees ordering within a partition. Each message is therefore buffered until every
partition seen so far has reached its offset.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfstream.sources.files import Folder
from shelfstream.sources.journal import Commit, Journal
from shelfstream.streaming.batches import (
    AVAILABLE_NOW,
    ZERO_INTERVAL,
    Batch,
    start_batches,
    state_path,
)
from shelfstream.workspace import materialize_large_rows, temporary_steps

_FLUSH_PREFIX = "flush-"
_MIN_OFFSET = -(1 << 63)


class OffsetOrderedJob:
    """A job that passes messages to ``handler`` once all known partitions reach their offset.

    Rows must have ``partition_no`` and ``offset_no``. If a new partition appears at offsets that
    have already been released, those rows cannot be ordered and are passed on immediately.
    """

    def __init__(
        self, messages: DataFrame, handler: Callable[[Batch], None], checkpoint: str
    ):
        spark = messages.sparkSession
        self._messages = messages
        self._handle = handler
        self._checkpoint = checkpoint
        # Each commit's mark is its highest offset, so fully released commits can be skipped.
        self._held = Journal(spark, state_path(checkpoint, "held"), messages.schema)
        # Tracks the highest offset per partition; the commit's mark is the highest released offset.
        self._reached = Journal(
            spark,
            state_path(checkpoint, "reached"),
            "partition_no bigint, offset_no bigint",
        )

    def start(self, trigger: str = ZERO_INTERVAL) -> StreamingQuery:
        """Start the query. Buffered messages survive restarts, and :meth:`finish` flushes them."""
        return self._start(trigger, everything=False)

    def finish(self, uncapped: bool = False) -> None:
        """Process the backlog and flush the buffer, assuming no more messages will arrive.

        An ``uncapped`` stream reads the entire backlog in one batch. If that is the job's first
        batch, no messages need buffering, which avoids writing them.
        """
        is_first_run = not Folder(self._messages.sparkSession, self._checkpoint).names()
        self._start(
            AVAILABLE_NOW, everything=uncapped and is_first_run
        ).awaitTermination()
        if (commits := self._reached.commits()) and self._held_above(commits[-1].mark):
            self._flush(f"{_FLUSH_PREFIX}{commits[-1].label}")

    def _start(self, trigger: str, everything: bool) -> StreamingQuery:
        # Spark only replays its own batches, so retry a potentially interrupted flush here.
        if (commits := self._reached.commits()) and commits[-1].label.startswith(
            _FLUSH_PREFIX
        ):
            self._flush(commits[-1].label)
        process_batch = partial(self._release, everything=everything)
        return start_batches(self._messages, process_batch, self._checkpoint, trigger)

    def _flush(self, label: str) -> None:
        with temporary_steps():
            self._release(Batch(self._held.read([]), -1, label), everything=True)

    def _release(self, batch: Batch, everything: bool) -> None:
        batch_df = materialize_large_rows(batch.rows)
        previous_commits = [
            commit for commit in self._reached.commits() if commit.label != batch.label
        ][-1:]
        released_offset = previous_commits[0].mark if previous_commits else _MIN_OFFSET
        max_offsets_df = (
            self._reached.read(previous_commits)
            .unionByName(batch_df.select("partition_no", "offset_no"))
            .groupBy("partition_no")
            .agg(F.max("offset_no").alias("offset_no"))
        )
        cutoff_expr = F.greatest(
            F.max("offset_no") if everything else F.min("offset_no"),
            F.lit(released_offset),
        )
        cutoff_offset = self._reached.append(
            max_offsets_df, batch.label, cutoff_expr
        ).mark

        offset = F.col("offset_no")
        self._held.append(
            batch_df.filter(offset > cutoff_offset), batch.label, F.max(offset)
        )
        buffered_df = self._held.read(self._held_above(released_offset)).filter(
            offset > released_offset
        )
        self._handle(
            batch._replace(
                rows=batch_df.unionByName(buffered_df).filter(offset <= cutoff_offset)
            )
        )

    def _held_above(self, offset: int) -> list[Commit]:
        return [
            commit
            for commit in self._held.commits()
            if commit.rows and commit.mark > offset
        ]
