"""Tests for best-fit packing with multiple sequence lengths."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfstream.llm.jobs import pack_documents
from shelfstream.llm.packing import SEQUENCE_COSTS, pack_best_fit, pack_sequences
from tests.llm import brute_force


def brute_force_best_fit(lengths: list[int], costs: dict[int, float]) -> list[tuple]:
    """Compute reference best-fit placements by scanning every sequence for each piece."""
    sizes, loads, placements = [], [], {}
    for piece_index, length in sorted(enumerate(lengths), key=lambda entry: -entry[1]):
        free_space = [
            (size - load, n) for n, (size, load) in enumerate(zip(sizes, loads))
        ]
        _, best = min(
            (entry for entry in free_space if entry[0] >= length),
            default=(0, len(sizes)),
        )
        if best == len(sizes):
            sizes.append(
                -min((costs[size] / size, -size) for size in costs if size >= length)[1]
            )
            loads.append(0)
        placements[piece_index] = best, loads[best]
        loads[best] += length
    final_sizes = [
        min((costs[size], size) for size in costs if size >= load)[1] for load in loads
    ]
    return [
        (n, final_sizes[n], offset) for _, (n, offset) in sorted(placements.items())
    ]


def assert_valid_packing(
    pieces: list, documents: list[tuple], costs: dict[int, float]
) -> float:
    """Assert that each token is packed once and sequences have no gaps and minimal capacity.

    Returns the utilization: the fraction of total sequence capacity that is filled.
    """
    max_length = max(costs)
    assert Counter(tuple(piece[:3]) for piece in pieces) == Counter(
        (doc_id, offset, min(length - offset, max_length))
        for doc_id, length in documents
        for offset in range(0, max(length, 1), max_length)
    )
    sequences = {}
    for piece in pieces:
        assert (piece.sequence_id is None) == (piece.n_tokens == 0)
        sequences.setdefault(piece.sequence_id, []).append(piece)
    sequences.pop(None, None)
    for sequence in sequences.values():
        sequence.sort(key=lambda piece: piece.sequence_offset)
        *offsets, load = accumulate((piece.n_tokens for piece in sequence), initial=0)
        assert [piece.sequence_offset for piece in sequence] == offsets
        assert {piece.capacity for piece in sequence} == {
            min(n for n in costs if n >= load)
        }
    total_capacity = sum(sequence[0].capacity for sequence in sequences.values())
    return (
        sum(length for _, length in documents) / total_capacity if total_capacity else 1
    )


def test_selects_length_with_lowest_cost_per_token_then_shrinks_to_fit():
    costs = {4: 6, 8: 9, 16: 20}
    assert pack_best_fit([3, 12, 5, 7, 4, 2], costs) == [
        (2, 8, 5),
        (0, 16, 0),
        (2, 8, 0),
        (1, 8, 0),
        (0, 16, 12),
        (3, 4, 0),
    ]


@given(
    st.lists(st.integers(1, 20)),
    st.dictionaries(st.integers(1, 19), st.integers(1, 30)),
)
def test_placements_match_brute_force(lengths, costs):
    costs = {**costs, 20: 22}
    assert pack_best_fit(lengths, costs) == brute_force_best_fit(lengths, costs)


def test_packs_every_token_exactly_once(spark, corpus):
    rows = corpus.rows("documents")
    documents = [
        (row["doc_id"], len(brute_force.encode_tokens(row["text"]))) for row in rows
    ]
    pieces = pack_documents(spark, corpus.path).collect()
    assert assert_valid_packing(pieces, documents, SEQUENCE_COSTS) > 0.9


def test_shards_stay_dense_and_balanced_with_skewed_input(spark, as_if_large):
    rows = (
        [(n, n * 37 % 150) for n in range(2000)]
        + [(None, 9)] * 1000
        + [(-1, None), (-2, -5)]
    )
    conflicting_cols = dict.fromkeys(
        ["id", "length", "row", "shard", "capacity"], F.lit("mine")
    )
    docs = spark.createDataFrame(rows, "doc_id long, n_tokens int").withColumns(
        conflicting_cols
    )
    costs = {32: 40, 64: 70, 128: 150}
    pieces = pack_sequences(docs, costs=costs, shard_pieces=400).collect()
    documents = [(doc_id, max(length or 0, 0)) for doc_id, length in rows]
    assert assert_valid_packing(pieces, documents, costs) > 0.95

    packed_pieces = [piece for piece in pieces if piece.n_tokens]
    shard_sizes = Counter(
        piece.sequence_id % (len(packed_pieces) // 400 + 1) for piece in packed_pieces
    )
    assert max(shard_sizes.values()) < 1.5 * 400


@pytest.mark.parametrize("costs", [{}, {0: 1}])
def test_rejects_invalid_sequence_lengths(spark, costs):
    with pytest.raises(ValueError):
        pack_sequences(spark.range(1), "id", costs, id_column="id")
