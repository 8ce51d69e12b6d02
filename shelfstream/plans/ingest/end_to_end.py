"""End-to-end ingestion from a CSV folder through the topic into the document table."""

from __future__ import annotations

from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.catalog.documents import parse_items
from shelfstream.catalog.schema import KEPT_FIELDS
from shelfstream.operators.sequences import as_of_join
from shelfstream.sources.csv_files import small_file_tuning
from shelfstream.sources.datasets import read_table
from shelfstream.sources.document_table import DocumentTable
from shelfstream.sources.feed_replay import FeedReplay
from shelfstream.sources.journal import Journal
from shelfstream.streaming.batches import AVAILABLE_NOW
from shelfstream.streaming.ingest import IngestSettings, start_job
from shelfstream.streaming.progress import PROGRESS_SCHEMA
from shelfstream.workspace import materialize, new_workspace


def ingest_catalog_end_to_end(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the files of ``feed_lines``, load the topic, and read the catalog from the table.

    Returns one flattened row per item id with the published fields of its latest record.
    """
    output = output or new_workspace(spark, "ingest")
    feed = FeedReplay(read_table(spark, data_dir, "feed_lines"), f"{output}/feed")
    feed.deliver()
    settings = _build_ingest_settings(feed, output, AVAILABLE_NOW)
    table = DocumentTable.create(spark, settings.table)
    with small_file_tuning(spark):
        for job in ("pro", "con"):
            start_job(spark, job, settings).awaitTermination()
    return parse_items(table.scan().select("value"), KEPT_FIELDS)


def measure_live_freshness(
    spark: SparkSession,
    data_dir: str,
    waves: int = 3,
    trigger: str = "200 milliseconds",
    output: str | None = None,
) -> DataFrame:
    """Run the publish and load jobs concurrently and measure each delivery's end-to-end latency.

    The deliveries in ``feed_files`` are replayed into the running jobs in ``waves``, bucketed by
    landing time. Returns one row per delivery: the number of ``records`` published; when it reached
    the folder (``delivered_at``), topic (``published_at``) and table (``visible_at``); per-stage
    and total latency in seconds; and its ``status``: ``visible``, ``no_records`` or ``no_lines``.
    Timestamps are wall-clock times from this run.
    """
    output = output or new_workspace(spark, "freshness")
    deliveries = _assign_waves(read_table(spark, data_dir, "feed_files"), waves)
    lines = read_table(spark, data_dir, "feed_lines")
    # The file source skips names it has already seen, so give each delivery a unique name.
    feed = FeedReplay(lines, f"{output}/feed", deliveries.drop("file_name"))
    settings = _build_ingest_settings(
        feed, output, trigger, progress=f"{output}/progress"
    )
    DocumentTable.create(spark, settings.table)

    with small_file_tuning(spark), ExitStack() as stack:
        jobs = []
        for job in ("pro", "con"):
            jobs.append(start_job(spark, job, settings))
            stack.callback(jobs[-1].stop)
        receipts = [feed.deliver(F.col("wave") == wave) for wave in range(waves)]
        for job in jobs:
            job.processAllAvailable()

    return compute_file_freshness(
        deliveries,
        reduce(DataFrame.union, receipts),
        settings.open_topic(spark).read(),
        Journal(spark, settings.progress, PROGRESS_SCHEMA).read(),
    )


def compute_file_freshness(
    deliveries: DataFrame, receipts: DataFrame, messages: DataFrame, progress: DataFrame
) -> DataFrame:
    """Compute each delivery's latency until the first load batch commits past its last offset."""
    published = messages.groupBy("topic", "partition_no", "source").agg(
        F.count("*").alias("records"),
        F.expr("max(offset_no) + 1 AS end_offset"),
        F.max("sent_at").alias("published_at"),
    )
    loaded = as_of_join(
        materialize(published),
        progress,
        ["topic", "partition_no"],
        "end_offset",
        "next_offset",
        ahead=True,
    )
    file_timings = (
        receipts.join(loaded, "source", "left")
        .groupBy("file_id")
        .agg(
            F.sum("records").alias("records"),
            F.min("delivered_at").alias("delivered_at"),
            F.max("published_at").alias("published_at"),
            F.max("committed_at").alias("visible_at"),
        )
    )

    def seconds_between(start: str, end: str) -> str:
        return f"double(CAST({end} - {start} AS decimal(18,6)))"

    return deliveries.join(file_timings, "file_id", "left").selectExpr(
        "file_id",
        "file_name",
        """CASE
            WHEN delivered_at IS NULL THEN 'no_lines'
            WHEN records IS NULL THEN 'no_records'
            WHEN visible_at IS NULL THEN 'waiting'
            ELSE 'visible'
        END AS status""",
        "coalesce(records, 0) AS records",
        "delivered_at",
        "published_at",
        "visible_at",
        f"{seconds_between('delivered_at', 'published_at')} AS publish_seconds",
        f"{seconds_between('published_at', 'visible_at')} AS load_seconds",
        f"{seconds_between('delivered_at', 'visible_at')} AS freshness_seconds",
    )


def _assign_waves(deliveries: DataFrame, num_waves: int) -> DataFrame:
    """Add a ``wave`` column that buckets deliveries into equal intervals of landing time."""
    epoch_seconds = "bigint(landed_at - TIMESTAMP_NTZ '1970-01-01')"
    start, end = (
        deliveries.selectExpr(f"min({epoch_seconds})", f"max({epoch_seconds})")
        .fillna(0)
        .first()
    )
    wave_sql = f"({epoch_seconds} - {start}) * {num_waves} DIV {end - start + 1}"
    return deliveries.withColumn("wave", F.expr(wave_sql))


def _build_ingest_settings(
    feed: FeedReplay, output: str, trigger: str, **options: str
) -> IngestSettings:
    return IngestSettings(
        feed_folder=feed.folder,
        topic_folder=f"{output}/topic",
        table=f"{output}/table",
        checkpoints=f"{output}/checkpoints",
        publish_trigger=trigger,
        load_trigger=trigger,
        file_order="name",
        max_messages=None,
        **options,
    )
