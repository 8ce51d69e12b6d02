"""Tests for quality rules and filter cascade planning. All texts are synthetic."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from shelfstream.llm.jobs import report_document_quality
from shelfstream.llm.quality import (
    RULES,
    Document,
    Rule,
    CascadeStep,
    evaluate_quality,
    order_rules,
    plan_cascade,
)
from shelfstream.llm.tables import read_corpus
from tests.llm import brute_force
from tests.llm.odd_corpus import generate_prose
from tests.support import assert_same_rows, get_physical_plan

WORDS = generate_prose(1, 100).split()
LINES = generate_prose(1, 100).split("\n")


def get_failed_rules(text: str | None) -> set[str]:
    return {
        rule.name for rule in RULES if rule.rejects(Document((text or "").encode()))
    }


def test_counts_and_cascade_results_match_brute_force(spark, corpus):
    def build_expected_row(row: dict) -> dict:
        counts = brute_force.compute_quality_counts(row["text"])
        base_failed = (
            counts["n_words"] < 50 or 2 * counts["n_repeat_words"] > counts["n_words"]
        )
        passed = not base_failed and not get_failed_rules(row["text"])
        return {
            "doc_id": row["doc_id"],
            **counts,
            "base_failed": base_failed,
            "kept": passed,
        }

    actual = report_document_quality(spark, corpus.path)
    assert_same_rows(actual, map(build_expected_row, corpus.rows("documents")))


def test_rules_match_labels_for_documents_meeting_min_length(shop):
    texts = {row["doc_id"]: row["text"] for row in shop.rows("documents")}
    results = [
        (get_failed_rules(texts[row["doc_id"]]), row["quality"])
        for row in shop.rows("labels")
    ]
    matches = [
        bool(failures) != bool(label)
        for failures, label in results
        if "too_short" not in failures
    ]
    assert sum(matches) >= 0.99 * len(matches) > 100


@pytest.mark.parametrize(
    "text, expected",
    [
        (" ".join(WORDS[:50]), None),
        (" ".join(WORDS[:49]), "too_short"),
        (" ".join(WORDS[:75] + WORDS[:25]), None),
        (" ".join(WORDS[:74] + WORDS[:26]), "repetitive"),
        (" ".join(word * 3 for word in WORDS), "odd_word_length"),
        (" ".join(WORDS) + "#" * 10, None),
        (" ".join(WORDS) + "#" * 11, "many_symbols"),
        (" ".join([*WORDS, *map(str, range(1000, 1030))]), "few_letters"),
        (" ".join(f"«я{n}»" for n in range(100)), None),
        (" ".join(WORDS).upper(), "shouting"),
        (" buy ".join(WORDS), "one_word_dominates"),
        ("\nagain\nagain\n".join(LINES), "repeated_lines"),
        ("\n".join(f"• {line}" for line in LINES), "only_bullets"),
        ("…\n".join(LINES), "cut_off_lines"),
        (" ".join(WORDS) + "...", None),
    ],
    ids=lambda value: str(value)[-18:],
)
def test_each_rule_in_isolation_and_at_threshold(text, expected):
    assert get_failed_rules(text) == {expected} - {None}


def test_orders_rules_by_conditional_rejection_rate_per_cost():
    rules = [Rule(name, bool) for name in ("dear", "cheap", "overlapping", "idle")]
    outcomes = {
        (True, False, False, False): 50,
        (False, True, True, False): 30,
        (False,) * 4: 20,
    }
    steps = order_rules(rules, [10, 1, 2, 0.5], outcomes)
    assert [step.rule.name for step in steps] == [
        "cheap",
        "dear",
        "idle",
        "overlapping",
    ]
    assert [step.rejection_rate for step in steps] == [0.3, 50 / 70, 0, 0]


def test_cost_and_selectivity_are_measured_on_a_sample(spark):
    docs = spark.range(4000).selectExpr("repeat('a ', int(id % 4)) AS text")
    rules = [
        Rule("slow", lambda doc: time.sleep(0.002) or doc.n_words > 0),
        Rule("never", lambda doc: False),
        Rule("quick", lambda doc: doc.n_words > 1),
    ]
    quick, slow, never = plan_cascade(docs, rules, sample_size=400)
    assert [step.rule.name for step in (quick, slow, never)] == [
        "quick",
        "slow",
        "never",
    ]
    assert quick.rejection_rate == pytest.approx(0.5, abs=0.1) and slow.seconds >= 0.002
    assert [step.rule for step in plan_cascade(docs.limit(0), rules)] == rules


def test_cascade_short_circuits_on_first_rejection(spark):
    rules = [
        Rule("empty", lambda doc: not doc.n_words),
        Rule("few", lambda doc: 1 / doc.n_words == 1),
    ]
    docs = spark.createDataFrame(zip([None, "a", "a b"]), "text string")
    result = evaluate_quality(docs, [CascadeStep(rule, 0, 0) for rule in rules])
    assert result.collect() == [
        (None, "empty", False),
        ("a", "few", False),
        ("a b", None, True),
    ]
    assert get_physical_plan(result.filter("kept")).count("ArrowEvalPython") == 1


def test_overwrites_only_output_columns(spark, odd_folder):
    conflicting_cols = dict.fromkeys(
        ["verdict", "trials", "n_words", "kept"], F.lit("mine")
    )
    result = evaluate_quality(
        read_corpus(spark, odd_folder.path, "documents").withColumns(conflicting_cols)
    )
    assert set(result.select(*conflicting_cols).collect()) == {
        ("mine",) * 3 + (k,) for k in (True, False)
    }
