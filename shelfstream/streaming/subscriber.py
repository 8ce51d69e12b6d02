"""Consume a topic in batches capped at the subscription's ``max_messages``.

Kafka enforces the cap natively. A file stream cannot, so an oversized micro-batch is sorted once
into large files, the *backlog*, and processed from there in ascending offset order. Progress is
committed after every batch, so a restart resumes at the next one.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfstream.operators.ordered import row_number_scan, apply_scans
from shelfstream.operators.skew import estimate_task_count
from shelfstream.sources.files import Folder
from shelfstream.sources.journal import Commit, Journal
from shelfstream.sources.topics import (
    LOG_ORDER,
    MESSAGE_COLUMNS,
    ReadableTopic,
    Subscription,
)
from shelfstream.streaming.batches import Batch, start_batches, state_path
from shelfstream.workspace import temporary_steps

# Target size of a backlog partition. Partitions hold whole batches, so a batch reads only one.
_MESSAGES_PER_FOLDER = 100_000


def start_subscriber(
    topic: ReadableTopic,
    subscription: Subscription,
    handler: Callable[[Batch], None],
    trigger: str,
    columns: tuple[str, ...] = tuple(MESSAGE_COLUMNS),
) -> StreamingQuery:
    """Start a query that delivers every message to ``handler`` once, in batches within the cap.

    Batches are numbered consecutively from 0. ``columns`` must include the partition and offset.
    """
    messages = topic.subscribe(subscription).select(*columns)
    if subscription.max_messages is not None and not topic.caps_batches:
        handler = _CappedBatchHandler(messages.sparkSession, subscription, handler)
    return start_batches(messages, handler, subscription.checkpoint, trigger)


class _Progress(NamedTuple):
    """The current micro-batch id, and the number of batches delivered from it and in total."""

    micro_batch: int
    parts_done: int
    batches_done: int

    @property
    def name(self) -> str:
        return "-".join(map(str, self))


class _CappedBatchHandler:
    """A handler wrapper that splits each micro-batch into batches no larger than the cap."""

    def __init__(
        self,
        spark: SparkSession,
        subscription: Subscription,
        handler: Callable[[Batch], None],
    ):
        self._spark = spark
        self._handle = handler
        self._cap = subscription.max_messages
        self._backlogs = Journal(spark, state_path(subscription.checkpoint, "backlogs"))
        # Progress is encoded in the name of the folder's only entry, so one rename commits a batch.
        self._record = Folder(spark, state_path(subscription.checkpoint, "progress"))
        if not self._record.names():
            Folder(spark, f"{self._record.path}/{_Progress(0, 0, 0).name}").create()
        self._progress = _Progress(*map(int, self._record.names()[0].split("-")))

    def __call__(self, micro_batch: Batch) -> None:
        if micro_batch.number < self._progress.micro_batch:
            return
        prefix = f"{micro_batch.label}-cap"
        new_backlog = None
        if pending := [
            commit
            for commit in self._backlogs.commits()
            if commit.label.startswith(prefix)
        ]:
            self._work_off(
                micro_batch, pending[0], cap=int(pending[0].label.removeprefix(prefix))
            )
        elif (row_count := micro_batch.rows.count()) > self._cap:
            new_backlog = self._write_backlog(micro_batch.rows, f"{prefix}{self._cap}")
            self._work_off(micro_batch, new_backlog, self._cap)
        elif row_count and not self._progress.parts_done:
            self._deliver(micro_batch, micro_batch.rows)
        self._advance(_Progress(micro_batch.number + 1, 0, self._progress.batches_done))
        if new_backlog:
            Folder(self._spark, self._backlogs.path_of(new_backlog)).remove()

    def _write_backlog(self, messages: DataFrame, label: str) -> Commit:
        """Write a backlog. The label ends with its cap, pinning it across reconfigured restarts."""
        backlog_df = (
            apply_scans(messages, [], LOG_ORDER, _number=row_number_scan())
            .selectExpr(*messages.columns, f"(_number - 1) DIV {self._cap} AS _part")
            .selectExpr("*", f"_part DIV {_parts_per_folder(self._cap)} AS folder")
            .sortWithinPartitions("folder", "_part")
        )
        return self._backlogs.append(backlog_df, label, partition_by=["folder"])

    def _work_off(self, micro_batch: Batch, backlog: Commit, cap: int) -> None:
        reader = self._spark.read.schema(
            f"{micro_batch.rows.schema.toDDL()}, _part bigint"
        )
        pending_parts = range(self._progress.parts_done, math.ceil(backlog.rows / cap))
        for folder, parts in groupby(
            pending_parts, lambda part: part // _parts_per_folder(cap)
        ):
            messages = reader.parquet(
                f"{self._backlogs.path_of(backlog)}/folder={folder}"
            )
            for part in parts:
                batch_df = messages.filter(f"_part = {part}").drop("_part")
                self._deliver(
                    micro_batch,
                    batch_df.coalesce(estimate_task_count(self._spark, cap)),
                )

    def _deliver(self, micro_batch: Batch, batch_df: DataFrame) -> None:
        _, part, batch_number = self._progress
        with temporary_steps():
            self._handle(Batch(batch_df, batch_number, f"{micro_batch.label}-{part}"))
        self._advance(_Progress(micro_batch.number, part + 1, batch_number + 1))

    def _advance(self, progress: _Progress) -> None:
        self._record.rename(self._progress.name, progress.name)
        self._progress = progress


def _parts_per_folder(cap: int) -> int:
    return max(_MESSAGES_PER_FOLDER // cap, 1)
