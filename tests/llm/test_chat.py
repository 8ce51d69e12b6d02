"""Tests for chat template formatting and parsing. All turns are synthetic."""

from __future__ import annotations

from collections import Counter
from itertools import groupby, product

import pytest
from pyspark.sql import functions as F

from shelfstream.llm.chat import (
    escape,
    format_conversations,
    extract_loss_texts,
    parse_turns,
    unescape,
)
from shelfstream.llm.tables import CORPUS_SCHEMAS, read_corpus
from tests.llm import brute_force
from tests.support import get_physical_plan


def test_template_merges_turns_and_limits_loss_spans_to_assistant_text(spark):
    rows = [(7, 2, "assistant", "<|b"), (7, 0, "user", "😀"), (7, 1, "assistant", "a")]
    turns = spark.createDataFrame(rows, CORPUS_SCHEMAS["conversations"])
    conflicting_cols = dict.fromkeys(
        ["conversation", "part", "n", "turns", "formatted"], F.lit(None)
    )
    formatted = format_conversations(turns.withColumns(conflicting_cols))
    text = "<|im_start|>user\n😀<|im_end|>\n<|im_start|>assistant\na<|im_sep|><\\|b<|im_end|>\n"
    assert formatted.collect() == [(7, None, text, 2, [(51, 1), (62, 4)], None)]
    assert "Python" not in get_physical_plan(formatted)
    assert format_conversations(turns, learned_roles=["user"]).first().loss_spans == [
        (17, 1)
    ]


def test_turns_and_loss_texts_round_trip(spark, corpus):
    expected = brute_force.group_turns_by_conversation(corpus.rows("conversations"))
    parts = format_conversations(
        read_corpus(spark, corpus.path, "conversations")
    ).select(
        *["conv_id", "part", "n_blocks"],
        parse_turns("formatted", "open_role").alias("turns"),
        extract_loss_texts("formatted", "loss_spans").alias("learned"),
    )
    actual, n_blocks = {}, Counter()
    for part in parts.orderBy("part").collect():
        parsed_turns = actual.setdefault(part.conv_id, [])
        parsed_turns.extend(part.turns)
        n_blocks[part.conv_id] += part.n_blocks
        assert part.learned == [
            text for role, text in part.turns if role == "assistant"
        ]
        assert n_blocks[part.conv_id] == len(
            list(groupby(role for role, _ in parsed_turns))
        )
    assert actual == expected


def test_splits_only_long_conversations_into_bounded_parts(spark, odd_folder):
    turns = read_corpus(spark, odd_folder.path, "conversations")
    parts = format_conversations(turns, part_turns=100).filter("part IS NOT NULL")
    actual = parts.select(
        "conv_id", "part", F.size(parse_turns("formatted", "open_role"))
    ).collect()
    assert sorted(actual) == [(5, part, 100) for part in range(11)]
    with pytest.raises(ValueError):
        format_conversations(turns, part_turns=0)


@pytest.mark.parametrize("turn", ["NULL", "7", "nullif(id % 3, 0)"])
def test_parts_stay_bounded_with_null_or_duplicate_turn_numbers(
    spark, as_if_large, turn
):
    turns = spark.range(260).selectExpr(
        "IF(id < 250, nullif(id % 2, 0), 9) AS conv_id",
        f"bigint({turn}) AS turn",
        "IF(id % 5 = 0, 'user', 'assistant') AS role",
        "IF(id < 120, 'again', concat(repeat('long ', int(id % 30)), id)) AS text",
    )
    parts = format_conversations(turns, part_turns=20).orderBy("part")
    actual = {}
    for conv_id, part in parts.select(
        "conv_id", parse_turns("formatted", "open_role")
    ).collect():
        assert len(part) <= 20
        actual.setdefault(conv_id, []).extend(part)
    assert actual == brute_force.group_turns_by_conversation(turns.collect())


def test_concatenated_parts_match_unsplit_conversation(spark):
    # Synthetic turns with consecutive, sparse, duplicate and null turn numbers.
    turns = spark.range(120).selectExpr(
        "nullif(id % 4, 0) AS conv_id",
        "array(id DIV 4, id * 5000, 7L, NULL)[int(id % 4)] AS turn",
        "CASE id DIV 20 % 3 WHEN 0 THEN 'assistant' WHEN 1 THEN 'a<|\\nb' END AS role",
        "IF(id % 7 = 0, '', concat(id, '<|im_sep|><')) AS text",
    )

    def format_and_concat(part_turns: int) -> dict:
        conversations = {}
        for part in (
            format_conversations(turns, part_turns=part_turns).orderBy("part").collect()
        ):
            text, n_blocks, spans = conversations.get(part.conv_id, ("", 0, []))
            spans += [(len(text) + start, length) for start, length in part.loss_spans]
            conversations[part.conv_id] = (
                text + part.formatted,
                n_blocks + part.n_blocks,
                spans,
            )
        return conversations

    assert format_and_concat(2) == format_and_concat(30)


def test_parsing_mid_block_part_requires_open_role(spark):
    part = spark.createDataFrame([("<|im_sep|>more",)], "formatted string")
    with pytest.raises(Exception, match="needs its open_role"):
        part.select(parse_turns("formatted")).collect()


def test_escaping_is_reversible_and_preserves_plain_text(spark):
    texts = [
        "".join(chars) for size in range(7) for chars in product("<\\|a", repeat=size)
    ]
    df = spark.createDataFrame(zip(texts), "text string")
    escaped_col = escape(F.col("text"))
    for text, escaped, restored in df.select(
        "text", escaped_col, unescape(escaped_col)
    ).collect():
        assert restored == text and "<|" not in escaped
        assert (escaped == text) == ("<|" not in text.replace("\\", ""))
