"""Tests for SimHash grouping against reference fingerprints and an all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfstream.llm import byte_index
from shelfstream.llm.jobs import group_near_duplicates
from shelfstream.llm.simhash import drop_near_duplicates, simhash
from shelfstream.llm.tables import read_corpus
from tests.llm import brute_force
from tests.support import assert_same_rows, get_physical_plan, settings


def make_clustered_fingerprints(seed: int, count: int) -> list[int]:
    """Generate distinct signed fingerprints, each within a few bits of one of four centers."""
    rng = random.Random(seed)
    centers = [0, 2**64 - 1, rng.getrandbits(64), rng.getrandbits(64)]
    fingerprints = set()
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(0, 64, 3), rng.randint(0, 5))
        )
        fingerprints.add(((rng.choice(centers) ^ flip_mask) + 2**63) % 2**64 - 2**63)
    return sorted(fingerprints)


def expected_groups(rows: list[dict]) -> list[dict]:
    fingerprints = [brute_force.simhash(row["text"]) for row in rows]
    components = brute_force.find_connected_components(fingerprints, 2)
    doc_ids = {}
    for row, fingerprint in zip(rows, fingerprints):
        doc_ids.setdefault(components[fingerprint], set()).add(row["doc_id"])
    return [
        {
            "doc_id": row["doc_id"],
            "fingerprint": f"{fingerprint:016x}",
            "component_id": min(
                doc_ids[components[fingerprint]] - {None}, default=None
            ),
        }
        for row, fingerprint in zip(rows, fingerprints)
    ]


def test_groups_match_brute_force(spark, corpus):
    expected = expected_groups(corpus.rows("documents"))
    assert_same_rows(group_near_duplicates(spark, corpus.path), expected)


@pytest.mark.parametrize("size", [1, 5])
def test_shingle_size_is_configurable(spark, size):
    texts = [None, "a", "A b", "a b c d e", "a b c d e f É"]
    actual = (
        spark.createDataFrame(zip(texts), "text string")
        .select(simhash("text", size))
        .collect()
    )
    assert [row[0] % 2**64 for row in actual] == [
        brute_force.simhash(text, size) for text in texts
    ]


@pytest.mark.parametrize("max_distance", range(8))
@pytest.mark.parametrize("mask", [0, 0xFF00FF, 2**56 - 1])
def test_count_filter_has_no_false_negatives(monkeypatch, mask, max_distance):
    monkeypatch.setattr(byte_index, "_TALLIES_AT_ONCE", 500)
    fingerprints = make_clustered_fingerprints(max_distance, 200)
    batches = list(
        byte_index.find_near_pairs(np.array(fingerprints), mask, max_distance)
    )
    assert sorted(pair for left, right in batches for pair in zip(left, right)) == [
        (left, right)
        for left, right in combinations(range(len(fingerprints)), 2)
        if not (diff_bits := (fingerprints[left] ^ fingerprints[right]) % 2**64) & mask
        and diff_bits.bit_count() <= max_distance
    ]


@pytest.mark.parametrize(
    "max_distance, shard_size", [(2, 1024), (2, 3), (3, 20), (0, 1)]
)
def test_splitting_oversized_shards_preserves_components(
    spark, max_distance, shard_size
):
    fingerprints = make_clustered_fingerprints(1, 400)
    df = spark.createDataFrame(zip(fingerprints), "fingerprint long")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        edges = byte_index.build_spanning_edges(df, max_distance, shard_size).collect()
    components = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for source, target in edges:
        merged = components[source] | components[target]
        components |= dict.fromkeys(merged, merged)
    expected = brute_force.find_connected_components(fingerprints, max_distance)
    assert {
        fingerprint: min(members) for fingerprint, members in components.items()
    } == expected


def test_keeps_one_row_per_group_and_preserves_columns(spark, odd_folder):
    rows = odd_folder.rows("documents")
    conflicting_cols = {
        name: F.col("doc_id") for name in ("document", "fingerprint", "leader", "first")
    }
    docs = read_corpus(spark, odd_folder.path, "documents").withColumns(
        conflicting_cols
    )
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    deduped = deduped.collect()

    components = brute_force.find_connected_components(
        (brute_force.simhash(row["text"]) for row in rows), 2
    )
    assert len(set(components.values())) < len(components)
    actual_components = [components[brute_force.simhash(row.text)] for row in deduped]
    assert sorted(actual_components) == sorted(set(components.values()))
    assert {row.doc_id for row in deduped} == {
        row["component_id"] for row in expected_groups(rows)
    }
    assert all(row[name] == row.doc_id for row in deduped for name in conflicting_cols)


def test_texts_are_shuffled_once(spark, odd_folder):
    docs = read_corpus(spark, odd_folder.path, "documents")
    deduped = drop_near_duplicates(docs.filter("doc_id = 0"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan_above_scan = get_physical_plan(deduped).split("FileScan")[0]
    assert plan_above_scan.count("Exchange") == 1


def test_rejects_max_distance_too_large_to_guarantee_a_matching_byte(spark):
    with pytest.raises(ValueError, match="0 to 7"):
        byte_index.build_spanning_edges(spark.range(1).toDF("fingerprint"), 8)
