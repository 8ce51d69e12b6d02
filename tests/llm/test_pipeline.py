"""Per-stage and end-to-end tests for the corpus pipeline."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfstream.llm.jobs import DEDUPLICATED_LINES_SQL
from shelfstream.llm.packing import SEQUENCE_COSTS
from shelfstream.llm.tables import read_corpus
from shelfstream.workspace import materialize
from tests.llm import brute_force
from tests.llm.test_packing import assert_valid_packing
from tests.llm.test_quality import get_failed_rules
from tests.support import DataFolder, assert_same_rows, collect_rows

STAGES = dict(corpus_pipeline.STAGES)


def good(rows: list[dict], _) -> list[dict]:
    return [row for row in rows if not get_failed_rules(row["text"])]


def shortened(rows: list[dict], folder) -> list[dict]:
    table = pa.Table.from_pylist(
        rows, pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    )
    query = DEDUPLICATED_LINES_SQL.replace(
        "SELECT d.doc_id,", "SELECT d.doc_id, d.text AS before,"
    )
    result = DataFolder.of(folder, {"documents": table}).sql(query).to_pylist()
    deduped_texts = {
        (row["doc_id"], row["before"]): row["text"]
        for row in result
        if row["n_removed_lines"]
    }
    pairs = [(row, deduped_texts.get((row["doc_id"], row["text"]))) for row in rows]
    return [
        row if text is None else {**row, "text": text, "n_chars": len(text)}
        for row, text in pairs
        if text is None or brute_force.words(text)
    ]


def distinct(rows: list[dict], _) -> list[dict]:
    components = brute_force.find_connected_components(
        (brute_force.simhash(row["text"]) for row in rows), 2
    )
    rows_desc = sorted(
        rows, key=lambda row: (row["doc_id"] is None, row["doc_id"]), reverse=True
    )
    return list(
        {
            components[brute_force.simhash(row["text"])]: row for row in rows_desc
        }.values()
    )


REFERENCE_MODELS = {
    "quality_rules": good,
    "line_dedup": shortened,
    "simhash_near_dedup": distinct,
}


def token_counts(rows: list[dict]) -> list[tuple]:
    return [
        (row["doc_id"], len(brute_force.encode_tokens(row["text"]))) for row in rows
    ]


@pytest.fixture(scope="module")
def odd_docs(spark, odd_folder):
    extra_cols = [
        "row",
        "kept",
        "verdict",
        "n_removed_lines",
        "document",
        "n_tokens",
        "id",
        "a.b",
    ]
    docs = read_corpus(spark, odd_folder.path, "documents")
    return materialize(docs.withColumns(dict.fromkeys(extra_cols, F.lit("mine"))))


@pytest.mark.parametrize("name", REFERENCE_MODELS)
def test_stage_handles_edge_cases_and_preserves_extra_columns(
    spark, odd_docs, tmp_path, name
):
    assert_same_rows(
        STAGES[name](spark, odd_docs, ""),
        REFERENCE_MODELS[name](collect_rows(odd_docs), tmp_path),
    )


def test_packing_handles_edge_cases_and_extra_columns(spark, odd_docs):
    pieces = STAGES["best_fit_packing"](spark, odd_docs, "").collect()
    assert_valid_packing(pieces, token_counts(collect_rows(odd_docs)), SEQUENCE_COSTS)


@pytest.mark.parametrize("folder", ["shop", "odd_folder", "empty_folder"])
def test_pipeline_packs_documents_that_pass_every_stage(
    spark, request, tmp_path, folder
):
    assert list(STAGES) == [*REFERENCE_MODELS, "best_fit_packing"]
    corpus = request.getfixturevalue(folder)
    rows = corpus.rows("documents")
    for model in REFERENCE_MODELS.values():
        input_count = len(rows)
        rows = model(rows, tmp_path)
        assert len(rows) < input_count or not input_count
    pieces = corpus_pipeline.run(spark, corpus.path).collect()
    assert_valid_packing(pieces, token_counts(rows), SEQUENCE_COSTS)
