"""Reconstruct the document version history that the keyed table overwrites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfstream.functions.text import digest
from shelfstream.operators.sequences import as_of_join, runs
from shelfstream.operators.skew import broadcast_if_small
from shelfstream.plans.inputs import read_accepted_messages
from shelfstream.sources.datasets import read_table
from shelfstream.sources.topics import LOG_ORDER
from shelfstream.workspace import materialize, new_workspace, write_table


def compute_document_versions(messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per key, collapsing consecutive equal values into one version.

    Messages are ordered by ``sent_at``, including late arrivals. Each version is valid until the
    next starts, so the current one has a null ``valid_to``. Runs are detected on digests, then
    joined back on the position of their first message to fetch the value.
    """
    order = ["sent_at", *LOG_ORDER]
    digests = materialize(
        messages.select("key", *order, digest("value").alias("digest"))
    )
    run_starts = broadcast_if_small(
        runs(digests, ["key"], order, "digest").drop("digest")
    )
    versions = messages.select(*LOG_ORDER, "value").join(run_starts, LOG_ORDER)
    return versions.selectExpr(
        "key",
        "run_no AS version_no",
        "value",
        "run_length AS messages",
        "sent_at AS valid_from",
        "next_start AS valid_to",
    )


def build_item_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a history table of all item document versions and their validity intervals."""
    versions = compute_document_versions(read_accepted_messages(spark, data_dir))
    return write_table(versions, output or new_workspace(spark, "history"))


def get_documents_as_of(requests: DataFrame, messages: DataFrame) -> DataFrame:
    """Join distinct requests to the latest message for their ``doc_id`` as of ``requested_at``."""
    published = messages.selectExpr("key AS doc_id", "sent_at", "value", *LOG_ORDER)
    joined = as_of_join(
        requests.distinct(), published, ["doc_id"], "requested_at", "sent_at", LOG_ORDER
    )
    return joined.drop(*LOG_ORDER)


def lookup_as_of_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a point-in-time lookup of the published document for each of the ``lookup_requests``."""
    requests = read_table(spark, data_dir, "lookup_requests")
    return get_documents_as_of(requests, read_accepted_messages(spark, data_dir))
