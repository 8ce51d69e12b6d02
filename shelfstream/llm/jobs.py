"""Predefined jobs that each apply one operator to a full table in a corpus directory."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.llm.line_dedup import remove_repeated_lines
from shelfstream.llm.main_text import extract_main_text
from shelfstream.llm.packing import pack_sequences
from shelfstream.llm.quality import MAX_REPEAT_PERCENT, MIN_WORDS, evaluate_quality
from shelfstream.llm.simhash import find_near_duplicate_groups
from shelfstream.llm.tables import read_corpus
from shelfstream.llm.tokenizer import BpeTokenizer
from shelfstream.llm.warc import PAGE_ID_HEADER, header, read_warc, write_warc
from shelfstream.operators.skew import lookup_join, repartition_for_cores
from shelfstream.workspace import materialize, new_workspace

ARCHIVED_PAGES_SQL = Path(__file__).with_name("archived_pages.sql").read_text("utf-8")
"""DuckDB query that produces the same result as :func:`archive_pages`."""

DEDUPLICATED_LINES_SQL = (
    Path(__file__).with_name("deduplicated_lines.sql").read_text("utf-8")
)
"""DuckDB query that produces the same result as :func:`deduplicate_lines`."""


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group.

    Groups are connected components of fingerprints linked by a Hamming distance of at most 2.
    """
    groups = find_near_duplicate_groups(read_corpus(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages to ``output`` as WARC, deduplicating payloads, and list the records read back.

    Sizes and digests are computed from the stored payloads. A revisit record inherits them from
    the response it refers to.
    """
    output = output or new_workspace(spark, "archives")
    write_warc(read_corpus(spark, data_dir, "pages"), output)
    records = materialize(
        read_warc(spark, output).select(
            header(PAGE_ID_HEADER).cast("long").alias("page_id"),
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
            header("WARC-Type").alias("record_type"),
            F.coalesce(header("WARC-Refers-To"), header("WARC-Record-ID")).alias(
                "response_id"
            ),
        )
    )
    responses = records.filter("record_type = 'response'")
    payloads = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = records.filter("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    resolved_revisits = lookup_join(revisits, payloads, ["response_id"], "left")
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).drop(
        "response_id"
    )


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing its host's template and other boilerplate."""
    texts = extract_main_text(read_corpus(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "n_template_words")


def report_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic metrics and whether it passes the quality rules.

    ``base_failed`` flags documents that are too short or too repetitive.
    """
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = evaluate_quality(
        read_corpus(spark, data_dir, "documents"), measures=metric_columns
    )
    failure_condition = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return evaluated.select(
        "doc_id",
        *metric_columns,
        F.expr(failure_condition).alias("base_failed"),
        "kept",
    )


def pack_documents(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Return where each document's BPE tokens are packed in sequences of 512 to 8,192 tokens."""
    token_count = BpeTokenizer(spark, ranks_path).count("text")
    return pack_sequences(
        repartition_for_cores(read_corpus(spark, data_dir, "documents")), token_count
    )


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate runs of three or more lines from the corpus, keeping the first occurrence."""
    deduplicated = remove_repeated_lines(read_corpus(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "text", "n_removed_lines")


def tokenize_documents(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of the token ids and decoded bytes."""
    tokenizer = BpeTokenizer(spark, ranks_path)
    docs = repartition_for_cores(read_corpus(spark, data_dir, "documents"))
    return docs.select("doc_id", tokenizer.round_trip("text").alias("tokens")).select(
        "doc_id",
        (F.octet_length("tokens.packed_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens.packed_ids", 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )
