"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``. Its output is written to Parquet and read
back as the next stage's ``docs``, so executor loss does not recompute earlier stages. All but the
last stage preserve their input columns, passing extra columns through unchanged regardless of
name. Every stage returns an empty table for empty input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.llm.line_dedup import remove_repeated_lines
from shelfstream.llm.packing import pack_sequences
from shelfstream.llm.quality import evaluate_quality
from shelfstream.llm.simhash import drop_near_duplicates
from shelfstream.llm.tables import read_corpus
from shelfstream.llm.tokenizer import BpeTokenizer
from shelfstream.workspace import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the rows that pass all quality rules.

    Null and empty texts are dropped as too short; there is no maximum length. Rows are evaluated
    independently, so duplicate rows and rows with nulls in other columns are kept.
    """
    return evaluate_quality(_wrap_rows(docs)).filter("kept").select("row.*")


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of three or more lines already seen under a smaller id or earlier in the text.

    Shortened rows get an updated ``n_chars`` and are dropped if no words remain. All other rows
    are unchanged, including those with null or empty text. Null ids sort last, and duplicate
    rows are treated identically.
    """
    deduped_df = remove_repeated_lines(_wrap_rows(docs))
    is_unchanged = F.col("n_removed_lines") == 0
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", n_chars)
    return (
        deduped_df.filter(is_unchanged | F.col("text").rlike(r"\S"))
        .select(F.when(is_unchanged, F.col("row")).otherwise(updated_row).alias("row"))
        .select("row.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of SimHash near-duplicates.

    Null ids sort last. Duplicate rows share a cluster, as do all texts that contain no words.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row's BPE tokens a position in packed sequences of 512 to 8,192 tokens.

    Longer texts are split into chunks, and null or empty texts yield a row with no sequence.
    Duplicate rows and rows with a null id are packed like any other.
    """
    return pack_sequences(docs, BpeTokenizer(spark).count("text"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", cut_repeated_passages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("best_fit_packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select id, text and the full row as a struct, so result columns cannot overwrite inputs."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))
