"""Test prefix-based byte-level BPE against tiktoken and the pre-tokenization regex."""

from __future__ import annotations

import hashlib
import struct
from itertools import accumulate

import numpy as np
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfstream.llm.bpe import (
    PrefixTable,
    PrefixTree,
    Vocabulary,
    encode_texts,
    reencode_edit,
)
from shelfstream.llm.jobs import tokenize_documents
from shelfstream.llm.key_index import KeyIndex
from shelfstream.llm.pieces import SPLIT_PATTERN, find_piece_offsets
from shelfstream.llm.tokenizer import DEFAULT_RANKS, BpeTokenizer, resolve_ranks_path
from tests.llm.brute_force import merging_encoder, encode_tokens, vocabulary
from tests.support import assert_same_rows, get_physical_plan

TEXT_FRAGMENTS = [
    *" '\n\tsldtmre1.é😀日\xa0\x1c\x85",
    "  ",
    "'ll",
    "'ve",
    "the",
    "ing",
    "a" * 30,
    "-" * 70,
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)
ANY_TEXTS = st.lists(TEXTS | st.text(st.characters(max_codepoint=0x4FF)), max_size=6)


@settings(max_examples=1000, deadline=None)
@given(st.lists(TEXTS | st.text(), max_size=4))
def test_piece_offsets_match_split_pattern(texts):
    sizes = [
        len(piece.encode())
        for text in texts
        for piece in regex.findall(SPLIT_PATTERN, text)
    ]
    text_offsets = np.cumsum([0, *(len(text.encode()) for text in texts)])
    assert find_piece_offsets("".join(texts).encode(), text_offsets).tolist() == [
        0,
        *accumulate(sizes),
    ]


@pytest.mark.parametrize("ranks", [DEFAULT_RANKS, "byte_bpe_multi_50k.tiktoken"])
@settings(deadline=None)
@given(texts=ANY_TEXTS)
def test_token_ids_match_tiktoken(ranks, texts):
    ids, offsets = encode_texts(vocabulary(ranks), [text.encode() for text in texts])
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [merging_encoder(ranks).encode_ordinary(text) for text in texts]


@settings(deadline=None)
@given(ANY_TEXTS, st.sampled_from([0, 20, 10_000]))
def test_prefix_tree_caching_and_eviction_preserve_token_ids(texts, max_prefixes):
    tree = PrefixTree(vocabulary(), max_prefixes)
    for text in texts * 2:
        assert encode_texts(vocabulary(), [text.encode()], tree)[
            0
        ].tolist() == encode_tokens(text)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(-9, 99) | st.integers(-(2**63), 2**63 - 1)), max_size=6
    )
)
def test_key_index_matches_reference_dict(batches):
    index, reference = KeyIndex(), {}
    for batch in batches:
        keys = np.array(batch, np.int64)
        previous_size = len(reference)
        assert index.find(keys).tolist() == [reference.get(key, -1) for key in batch]
        key_ids, new_key_positions = index.add(keys)
        assert key_ids.tolist() == [
            reference.setdefault(key, len(reference)) for key in batch
        ]
        assert keys[new_key_positions].tolist() == list(reference)[previous_size:]


@settings(deadline=None)
@given(st.lists(st.text("aehnstü", max_size=8), max_size=5), st.text("aehnstü"))
def test_prefix_table_encodes_prefixes_after_appends_and_edits(chunks, suffix):
    table = PrefixTable(vocabulary())
    word = "".join(chunks)
    for chunk in chunks:
        table.append(chunk.encode())
    for size in range(len(word) + 1):
        assert table.ids(len(word[:size].encode())) == encode_tokens(word[:size])
    table.change_to((word[:5] + suffix).encode())
    assert table.ids() == encode_tokens(word[:5] + suffix)


@settings(max_examples=300, deadline=None)
@given(TEXTS, st.integers(0, 40), st.integers(0, 8), TEXTS)
def test_reencode_edit_matches_full_encoding(text, start, length, replacement):
    expected = encode_tokens(text[:start] + replacement + text[start + length :])
    assert (
        reencode_edit(vocabulary(), encode_tokens(text), start, length, replacement)
        == expected
    )


def test_edit_reencodes_only_adjacent_words(monkeypatch):
    appended_chunks = []
    original_append = PrefixTable.append

    def spy_append(table: PrefixTable, chunk: bytes) -> None:
        appended_chunks.append(chunk)
        original_append(table, chunk)

    monkeypatch.setattr(PrefixTable, "append", spy_append)
    reencode_edit(vocabulary(), encode_tokens("some words " * 1000), 5002, 1, "x")
    assert 0 < len(b"".join(appended_chunks)) < 20


def test_tokenize_documents_round_trips_every_document(spark, corpus):
    def build_expected_row(row: dict) -> dict:
        ids = encode_tokens(row["text"])
        return {
            "doc_id": row["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(
                struct.pack(f"<{len(ids)}I", *ids)
            ).hexdigest(),
            "decoded_sha256": hashlib.sha256((row["text"] or "").encode()).hexdigest(),
        }

    actual_df = tokenize_documents(spark, corpus.path)
    assert_same_rows(actual_df, map(build_expected_row, corpus.rows("documents")))


def test_round_trip_returns_packed_ids_and_text_bytes(spark):
    input_df = spark.createDataFrame(zip([None, "", "a😀 b"]), "text string")
    actual_df = input_df.select(
        BpeTokenizer(spark).round_trip("text").alias("it")
    ).select("it.*")
    packed_ids = np.array(encode_tokens("a😀 b"), "<u4").tobytes()
    assert actual_df.collect() == [
        (b"", b""),
        (b"", b""),
        (packed_ids, "a😀 b".encode()),
    ]
    assert get_physical_plan(actual_df).count("ArrowEvalPython") == 1


def test_token_columns_support_edit_and_append(spark):
    tokenizer = BpeTokenizer(spark)
    rows = [("hello wor", 0, 1, "ld"), (None, None, None, "a"), ("a b", -4, 99, None)]
    input_df = spark.createDataFrame(
        rows, "text string, start int, length int, ids string"
    )
    encoded_df = input_df.withColumn("encoded", tokenizer.encode("text"))
    edited_col = tokenizer.edit("encoded", "start", "length", "ids")
    assert encoded_df.select(
        edited_col, tokenizer.append("encoded", "ids")
    ).collect() == [
        (encode_tokens("ldello wor"), encode_tokens("hello world")),
        (encode_tokens("a"), encode_tokens("a")),
        ([], encode_tokens("a b")),
    ]


def test_handles_unknown_token_ids_and_invalid_utf8(spark):
    tokenizer = BpeTokenizer(spark)
    id_lists = [None, [], [64, 65], [64, 50_256], [-1], [None]]
    decoded_df = spark.createDataFrame(zip(id_lists), "ids array<int>").select(
        tokenizer.decode("ids")
    )
    assert [row[0] for row in decoded_df.collect()] == [
        b"",
        b"",
        b"ab",
        None,
        None,
        None,
    ]
    # Deliberately invalid UTF-8.
    invalid_utf8 = F.lit(b"a\xff").cast("string")
    assert spark.range(1).select(tokenizer.encode(invalid_utf8)).first()[
        0
    ] == encode_tokens("a�")


def test_rejects_invalid_vocabularies_and_unset_tokenizer_dir(monkeypatch):
    byte_ranks = {bytes([n]): n for n in range(256)}
    for ranks in ({b"a": 0}, {**byte_ranks, b"ab": 300}, {**byte_ranks, b"abc": 256}):
        with pytest.raises(ValueError):
            Vocabulary(ranks)
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        resolve_ranks_path()
