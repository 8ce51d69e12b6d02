"""Fuzzy match misspelled words to known words within an edit distance of 1."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.operators.ordered import row_number_scan, apply_scans
from shelfstream.operators.skew import (
    broadcast_if_small,
    lookup_join,
    get_shuffle_partitions,
)
from shelfstream.workspace import materialize

# A pattern is a wildcard position (``blank``) plus the remaining letters; -1 means no wildcard.
_WHOLE_WORD = "-1"
# Verifies a hash match. The wildcard position locates the edit, so no search is needed.
_EDIT_DISTANCE_SQL = """CASE
    WHEN asked = offered THEN 0
    WHEN left(asked, blank) = left(offered, blank) AND (
        substr(asked, blank + 2) IN (substr(offered, blank + 1), substr(offered, blank + 2))
        OR substr(asked, blank + 1) = substr(offered, blank + 2)
    ) THEN 1
END"""


def find_closest_words(queries: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return the closest ``match`` in ``vocabulary`` for each distinct ``word`` in ``queries``.

    ``edits`` is 0 or 1: the number of code points to insert, delete or substitute after lowercasing
    both words. The match with the fewest edits is chosen, with ties broken lexicographically.
    Words without a match are dropped.

    Each query word generates every pattern that a word one edit away would have. Only the smallest
    vocabulary word is kept per query pattern, so the join never fans out. Patterns are shuffled as
    hashes and words as integer ranks, so the cost is roughly linear in word length.
    """
    combined = queries.selectExpr("word", "false AS known").union(
        vocabulary.selectExpr("word", "true")
    )
    source_flags = F.expr("bool_or(known) AS known"), F.expr(
        "bool_or(NOT known) AS asks"
    )
    words = materialize(combined.dropna().groupBy("word").agg(*source_flags))
    ranked = materialize(apply_scans(words, [], ["word"], rank=row_number_scan()))

    substitution_sql = _pattern_hash_sql("blank", "rest")
    insertion_sql = _pattern_hash_sql("blank", "whole")
    deletion_sql = _pattern_hash_sql(_WHOLE_WORD, "rest")
    query_patterns = materialize(
        _explode_wildcards(ranked.filter("asks")).selectExpr(
            *["rank", "blank"],
            f"explode(array({substitution_sql}, {insertion_sql}, {deletion_sql})) AS pattern",
        )
    )
    best_per_pattern = (
        _explode_wildcards(ranked.filter("known"))
        .filter(f"blank = {_WHOLE_WORD} OR letter IS NOT NULL")
        .selectExpr("rank", f"{substitution_sql} AS pattern")
        .join(
            broadcast_if_small(query_patterns.select("pattern").distinct()),
            "pattern",
            "left_semi",
        )
        .groupBy("pattern")
        .agg(F.min("rank").alias("match_rank"))
    )
    candidate_pairs = materialize(
        query_patterns.join(best_per_pattern, "pattern")
        .groupBy("rank", "match_rank")
        .agg(F.min("blank").alias("blank"))
    )
    match_lookup = ranked.selectExpr("word AS match", "rank AS match_rank")
    return (
        lookup_join(candidate_pairs, match_lookup, ["match_rank"])
        .join(ranked, "rank")
        .selectExpr("*", "lower(word) AS asked", "lower(match) AS offered")
        .selectExpr("word", "match", f"{_EDIT_DISTANCE_SQL} AS edits")
        .filter("edits IS NOT NULL")
        .groupBy("word")
        .agg(F.expr("min(struct(edits, match)) AS closest"))
        .select("word", "closest.match", "closest.edits")
    )


def _pattern_hash_sql(position_sql: str, letters_hash_sql: str) -> str:
    return f"xxhash64({position_sql}, {letters_hash_sql})"


def _explode_wildcards(words: DataFrame) -> DataFrame:
    """Explode each lowercased word into one row per wildcard position (``blank``).

    Positions run from before the first letter to after the last. ``whole`` hashes the word, and
    ``rest`` hashes it without the ``letter`` at that position. Each hash is the XOR of the
    (position, letter) hashes, so a running XOR computes all of them in one pass.
    """
    letters_sql = (
        "concat(array(NULL), array_remove(split(lower(word), ''), ''), array(NULL))"
    )
    word_window = "OVER (PARTITION BY rank)"
    running_window = "OVER (PARTITION BY rank ORDER BY blank ROWS UNBOUNDED PRECEDING)"
    prefix_hash_sql = f"bit_xor(in_place) {running_window} ^ in_place"
    suffix_hash_sql = (
        f"bit_xor(moved_up) {running_window} ^ bit_xor(moved_up) {word_window}"
    )
    # Use an explicit partition count, because a few words explode into many rows.
    return (
        words.repartition(get_shuffle_partitions(words.sparkSession), "rank")
        .selectExpr("rank", f"posexplode({letters_sql}) AS (place, letter)")
        .selectExpr(
            *["rank", "letter", "place - 1 AS blank"],
            "IF(letter IS NULL, 0L, xxhash64(place, letter)) AS in_place",
            "IF(letter IS NULL, 0L, xxhash64(place - 1, letter)) AS moved_up",
        )
        .selectExpr(
            *["rank", "letter", "blank"],
            f"bit_xor(in_place) {word_window} AS whole",
            f"IF(letter IS NULL, bit_xor(in_place) {word_window}, {prefix_hash_sql} ^ {suffix_hash_sql}) AS rest",
        )
    )
