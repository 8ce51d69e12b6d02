"""Message topics backed by Kafka, a Parquet folder, or an archived Parquet table.

All three return the columns of ``MESSAGE_SCHEMA``, so a job works with any of them.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.functions.clock import timestamp_literal, utc_now
from shelfstream.operators.latest import latest
from shelfstream.operators.skew import broadcast_if_small
from shelfstream.sources.datasets import stream_parquet
from shelfstream.sources.journal import Journal
from shelfstream.workspace import cached

MESSAGE_SCHEMA = (
    "topic string, partition_no bigint, offset_no bigint, sent_at timestamp_ntz,"
    " key binary, value binary"
)
MESSAGE_COLUMNS = [column.split()[0] for column in MESSAGE_SCHEMA.split(",")]

LOG_ORDER = ["offset_no", "partition_no"]
"""The sort order of a key's messages, even when the key spans several partitions."""

_KAFKA_EARLIEST = -2
# The lower 33 bits of this id are the row index within a task.
_ROW_INDEX_IN_TASK_SQL = f"monotonically_increasing_id() % {1 << 33}L"
_VALUE_DIGEST_SQL = "coalesce(sha2(value, 256), '') AS _digest"


@dataclass(frozen=True)
class Subscription:
    """Settings for consuming a topic. Data loss in the topic never fails the job.

    A new ``checkpoint`` starts each partition at its earliest message, unless ``start`` has a row
    with its ``partition_no`` and a ``resume_at`` offset. ``max_messages`` limits the batch size;
    None reads all available messages.
    """

    checkpoint: str
    max_messages: int | None = 1000
    start: DataFrame | None = None

    def __post_init__(self) -> None:
        if self.max_messages is not None and self.max_messages < 1:
            raise ValueError("A batch must be allowed at least one message.")


class ReadableTopic(Protocol):
    """The consumer interface of a topic."""

    caps_batches: bool
    """Whether the stream enforces ``max_messages``. File sources cannot limit by message count."""

    def read(self) -> DataFrame:
        """Read each partition up to its current end offset, without advancing any checkpoint."""

    def subscribe(self, subscription: Subscription) -> DataFrame:
        """Return the messages as a streaming DataFrame."""


class Topic(ReadableTopic, Protocol):
    """A readable and writable topic."""

    def publish(self, messages: DataFrame, label: str | None = None) -> None:
        """Append a batch of ``key`` and ``value`` rows. ``label`` identifies it across retries."""


@dataclass
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    Publishing is at-least-once. ``options`` are passed to the connector. Setting the number of
    ``partitions`` lets a subscription seek to its start offsets instead of reading up to them.
    """

    spark: SparkSession
    servers: str
    name: str
    partitions: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    caps_batches = True

    def read(self) -> DataFrame:
        reader = self.spark.read.format("kafka").options(**self.reader_options())
        return from_kafka_columns(reader.load())

    def subscribe(self, subscription: Subscription) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **self.reader_options(subscription)
        )
        return _filter_from_start_offsets(
            from_kafka_columns(reader.load()), subscription.start
        )

    def publish(self, messages: DataFrame, label: str | None = None) -> None:
        """Publish a batch. If it has a ``sequence_no``, each key's latest message arrives last.

        Tasks publish in parallel, so the latest messages are sent in a second pass. Preserving
        the full order would require sending all messages for a key from a single task.
        """
        if "sequence_no" not in messages.columns:
            self._send(messages)
            return
        with cached(messages.select("key", "value", "sequence_no")) as messages:
            max_sequence_df = messages.groupBy("key").agg(
                F.max("sequence_no").alias("sequence_no")
            )
            max_sequence_df = broadcast_if_small(max_sequence_df.drop("key"))
            self._send(messages.join(max_sequence_df, "sequence_no", "left_anti"))
            self._send(messages.join(max_sequence_df, "sequence_no", "left_semi"))

    def reader_options(
        self, subscription: Subscription | None = None
    ) -> dict[str, str]:
        """Return the connector options for a subscription, or for a batch read if none is given."""
        options = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
        }
        if subscription and subscription.max_messages:
            options["maxOffsetsPerTrigger"] = str(subscription.max_messages)
        if subscription and subscription.start is not None and self.partitions:
            offsets = dict.fromkeys(range(self.partitions), _KAFKA_EARLIEST)
            start_offsets = subscription.start.filter(
                F.col("partition_no").between(0, self.partitions - 1)
            )
            offsets.update(
                start_offsets.select("partition_no", "resume_at").head(self.partitions)
            )
            options["startingOffsets"] = json.dumps({self.name: offsets})
        return {"kafka.bootstrap.servers": self.servers, **options, **self.options}

    def writer_options(self) -> dict[str, str]:
        """Return the connector options for publishing."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def _send(self, messages: DataFrame) -> None:
        writer = messages.select("key", "value").write.format("kafka").mode("append")
        writer.options(**self.writer_options()).save()


def from_kafka_columns(records: DataFrame) -> DataFrame:
    """Rename and convert the columns of Spark's Kafka source to ``MESSAGE_SCHEMA``."""
    return records.selectExpr(
        "topic",
        "bigint(partition) AS partition_no",
        "offset AS offset_no",
        "timestampadd(MILLISECOND, unix_millis(timestamp), TIMESTAMP_NTZ '1970-01-01') AS sent_at",
        "key",
        "value",
    )


class FolderTopic:
    """A topic backed by a Parquet folder, for deployments without a broker.

    Publishing is exactly-once, and it neither sorts nor shuffles the messages.
    """

    caps_batches = False

    def __init__(self, spark: SparkSession, path: str, name: str):
        self.name = name
        self._journal = Journal(spark, path, f"{MESSAGE_SCHEMA}, source string")

    def read(self) -> DataFrame:
        return self._journal.read()

    def subscribe(self, subscription: Subscription) -> DataFrame:
        return _filter_from_start_offsets(
            self._journal.stream(ignoreMissingFiles=True), subscription.start
        )

    def publish(self, messages: DataFrame, label: str | None = None) -> None:
        """Append a batch of messages.

        Existing ``partition_no``, ``offset_no``, ``sent_at`` and ``source`` (the source file)
        columns are preserved. Otherwise offsets continue after all earlier batches: ordered by
        ``sequence_no`` in partition 0 or, without that column, in one partition per task.
        """
        self._journal.append(
            self._with_metadata(messages), label, F.expr("max(offset_no) + 1")
        )

    def publish_news(self, messages: DataFrame) -> None:
        """Publish the messages (one per key) whose value differs from their key's latest value.

        This lets a job that recomputes its messages be rerun without publishing duplicates.
        """
        if self._journal.commits():
            published_df = self.read().selectExpr(
                "string(key) AS key", *LOG_ORDER, _VALUE_DIGEST_SQL
            )
            latest_df = latest(published_df, ["key"], LOG_ORDER)
            hashed_df = messages.selectExpr("*", _VALUE_DIGEST_SQL)
            messages = hashed_df.join(latest_df, ["key", "_digest"], "left_anti").drop(
                "_digest"
            )
        self.publish(messages)

    def end_offset(self) -> int:
        """Return the highest published offset plus one, even if those messages have expired."""
        end_offsets = [
            commit.mark for commit in self._journal.commits() if commit.mark is not None
        ]
        return max(end_offsets, default=0)

    def _with_metadata(self, messages: DataFrame) -> DataFrame:
        """Add missing metadata columns and cast the messages to the storage schema."""
        defaults = {
            "partition_no": F.lit(0),
            "sent_at": timestamp_literal(utc_now()),
            "source": F.lit(None),
        }
        if "sequence_no" in messages.columns:
            defaults["offset_no"] = F.expr(f"{self.end_offset()}L + sequence_no")
        elif "offset_no" not in messages.columns:
            defaults["partition_no"] = F.spark_partition_id()
            defaults["offset_no"] = F.expr(
                f"{self.end_offset()}L + {_ROW_INDEX_IN_TASK_SQL}"
            )
        missing = {
            name: value
            for name, value in defaults.items()
            if name not in messages.columns
        }
        return messages.withColumns({**missing, "topic": F.lit(self.name)}).selectExpr(
            "topic",
            "CAST(partition_no AS bigint)",
            "CAST(offset_no AS bigint)",
            "sent_at",
            "CAST(key AS binary)",
            "CAST(value AS binary)",
            "CAST(source AS string)",
        )


@dataclass
class ArchivedTopic:
    """A read-only topic in a Parquet table of messages, whose files may have any size and order."""

    spark: SparkSession
    path: str
    name: str

    caps_batches = False

    def read(self) -> DataFrame:
        return self._own(self.spark.read.schema(MESSAGE_SCHEMA).parquet(self.path))

    def stream(self, **options: object) -> DataFrame:
        """Read all messages as a stream. Unlike a subscription, this fails on missing files."""
        return self._own(
            stream_parquet(self.spark, self.path, MESSAGE_SCHEMA, **options)
        )

    def subscribe(self, subscription: Subscription) -> DataFrame:
        return _filter_from_start_offsets(
            self.stream(ignoreMissingFiles=True), subscription.start
        )

    def _own(self, messages: DataFrame) -> DataFrame:
        return messages.filter(F.col("topic") == self.name).select(*MESSAGE_COLUMNS)


def _filter_from_start_offsets(
    messages: DataFrame, start_offsets: DataFrame | None
) -> DataFrame:
    """Filter out messages below their partition's start offset."""
    if start_offsets is None:
        return messages
    offsets_df = broadcast_if_small(
        start_offsets.selectExpr("partition_no AS resumed", "resume_at")
    )
    is_before_start = F.expr("partition_no = resumed AND offset_no < resume_at")
    return messages.join(offsets_df, is_before_start, "left_anti")
