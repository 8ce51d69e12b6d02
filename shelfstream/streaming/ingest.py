"""Entry point for both ingestion jobs: ``pro`` publishes and ``con`` loads."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfstream.catalog.schema import DOCUMENT_SCHEMA, ITEM_TOPIC
from shelfstream.sources.document_table import DocumentTable
from shelfstream.sources.journal import Journal
from shelfstream.sources.topics import FolderTopic, KafkaTopic, Subscription, Topic
from shelfstream.streaming.batches import ZERO_INTERVAL
from shelfstream.streaming.load import start_loader, start_strict_loader
from shelfstream.streaming.publish import PUBLISH_TRIGGER, start_feed_publisher

PAYLOAD_SCHEMAS = {"raw": None, "parsed": DOCUMENT_SCHEMA}


@dataclass(frozen=True, kw_only=True)
class IngestSettings:
    """Configuration for the publish and load jobs, which share only the topic.

    Attributes:
        feed_folder: The folder of CSV files that the publish job watches.
        topic: The topic name.
        topic_folder: The folder that stores the topic, unless ``kafka_servers`` is set.
        kafka_servers: Bootstrap servers of the Kafka cluster that hosts the topic.
        kafka_options: Additional options for Spark's Kafka connector, such as security settings.
        table: The document table that the load job writes.
        checkpoints: The root folder under which each job keeps its own checkpoint.
        publish_trigger: The publish job's trigger interval, or ``available-now``.
        file_order: Whether the files of a batch are published by ``arrival`` or by ``name``.
        max_files: Maximum number of files per publish batch.
        first_arrivals: Publish only the first record for each item id.
        quarantine: Output path for malformed feed lines. If unset, they are published as read.
        load_trigger: The load job's trigger interval, or ``available-now``.
        max_messages: Maximum number of messages per load batch.
        create_table: Let the load job create a missing table instead of failing.
        payload: Whether a newly created table stores documents ``raw`` or ``parsed``.
        deletes: Treat a message with a null value as a tombstone that deletes its key.
        rejects: Output path for item messages that the load job rejects for a null key.
        progress: Output path for the end offsets of each load batch.
        dead_letters: Load only valid item documents and write all other messages to this path.
            Cannot be combined with ``deletes``, ``rejects`` or ``progress``.
    """

    feed_folder: str | None = None
    topic: str = ITEM_TOPIC
    topic_folder: str | None = None
    kafka_servers: str | None = None
    kafka_options: Mapping[str, str] = field(default_factory=dict)
    table: str | None = None
    checkpoints: str
    publish_trigger: str = PUBLISH_TRIGGER
    file_order: str = "arrival"
    max_files: int | None = None
    first_arrivals: bool = False
    quarantine: str | None = None
    load_trigger: str = ZERO_INTERVAL
    max_messages: int | None = 1000
    create_table: bool = False
    payload: str = "raw"
    deletes: bool = False
    rejects: str | None = None
    progress: str | None = None
    dead_letters: str | None = None

    def __post_init__(self) -> None:
        if (self.topic_folder is None) == (self.kafka_servers is None):
            raise ValueError("Set either topic_folder or kafka_servers.")
        if self.payload not in PAYLOAD_SCHEMAS:
            raise ValueError(
                f"The payload is one of {list(PAYLOAD_SCHEMAS)}, not {self.payload!r}."
            )
        if self.dead_letters and (self.deletes or self.rejects or self.progress):
            raise ValueError(
                "dead_letters cannot be combined with deletes, rejects or progress."
            )

    def open_topic(self, spark: SparkSession) -> Topic:
        """Return the topic shared by the two jobs."""
        if self.kafka_servers is not None:
            return KafkaTopic(
                spark, self.kafka_servers, self.topic, options=self.kafka_options
            )
        return FolderTopic(spark, self.topic_folder, self.topic)


def start_job(
    spark: SparkSession, job: str | None, settings: IngestSettings
) -> StreamingQuery:
    """Start the publish job for ``pro`` or the load job for ``con``; otherwise raise ValueError."""
    if job not in JOBS:
        raise ValueError(f"The job is 'pro' (publish) or 'con' (load), not {job!r}.")
    return JOBS[job](spark, settings)


def _start_publishing(spark: SparkSession, settings: IngestSettings) -> StreamingQuery:
    if settings.feed_folder is None:
        raise ValueError("The publish job needs a feed_folder.")
    return start_feed_publisher(
        spark,
        settings.feed_folder,
        settings.open_topic(spark),
        f"{settings.checkpoints}/publish",
        trigger=settings.publish_trigger,
        file_order=settings.file_order,
        max_files=settings.max_files,
        first_arrivals=settings.first_arrivals,
        quarantine=_journal(spark, settings.quarantine),
    )


def _start_loading(spark: SparkSession, settings: IngestSettings) -> StreamingQuery:
    if settings.table is None:
        raise ValueError("The load job needs a table.")
    if settings.create_table and not DocumentTable.exists(spark, settings.table):
        DocumentTable.create(
            spark, settings.table, parsed_as=PAYLOAD_SCHEMAS[settings.payload]
        )
    topic = settings.open_topic(spark)
    table = DocumentTable(spark, settings.table)
    subscription = Subscription(f"{settings.checkpoints}/load", settings.max_messages)
    if settings.dead_letters is not None:
        dead_letters = Journal(spark, settings.dead_letters)
        return start_strict_loader(
            topic, table, subscription, dead_letters, trigger=settings.load_trigger
        )
    return start_loader(
        topic,
        table,
        subscription,
        trigger=settings.load_trigger,
        deletes=settings.deletes,
        rejects=_journal(spark, settings.rejects),
        progress=_journal(spark, settings.progress),
    )


def _journal(spark: SparkSession, path: str | None) -> Journal | None:
    return None if path is None else Journal(spark, path)


JOBS = {"pro": _start_publishing, "con": _start_loading}
