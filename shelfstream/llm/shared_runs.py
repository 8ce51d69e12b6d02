"""Count the distinct pages containing each frequent n-gram, for hosts too large for one task.

A *scope* is a host or one of its sections. Half of a scope's minimum page frequency is split into
quotas across groups of bounded size, and each group's suffix array gives the amount by which an
n-gram exceeds its quota. However the pages are grouped, a frequent n-gram's total surplus is at
least the other half. Only n-grams with that surplus become candidates, and a second pass counts
them across all pages.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from shelfstream.llm.suffix_array import count_ngram_owners
from shelfstream.llm.tasks import make_arrow_udf, batch_by_size, values
from shelfstream.operators.skew import summary_join

SCOPE_KEYS = ["host", "section"]
WHOLE_HOST = ""
"""Sentinel ``section`` value for the scope that covers all pages of a host."""

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_ngrams(tokens: Sequence[str], ngram_size: int) -> np.ndarray:
    """Return a 64-bit hash of each token n-gram, ordered by start position."""
    token_hashes = np.fromiter(
        map(xxh3_64_intdigest, map(str.encode, tokens)), np.uint64, len(tokens)
    )
    hashes = np.zeros(max(len(tokens) - ngram_size + 1, 0), np.uint64)
    for offset in range(ngram_size):
        hashes = (hashes ^ (hashes >> 32)) * _HASH_MULTIPLIER + token_hashes[
            offset : offset + len(hashes)
        ]
    return hashes.view(np.int64)


def explode_scopes(pages_df: DataFrame) -> DataFrame:
    """Emit each row twice: once for its host scope and once for its section scope."""
    return pages_df.withColumn(
        "section", F.explode(F.array(F.lit(WHOLE_HOST), "section"))
    )


def find_frequent_ngrams(
    pages_df: DataFrame,
    scopes_df: DataFrame,
    ngram_size: int,
    group_bytes: int,
    group_pages: int,
) -> DataFrame:
    """Find the n-grams that appear on at least ``needed`` distinct pages of each scope.

    Returns ``scopes_df`` joined with each n-gram's hash (``run``) and page frequency (``sharing``).

    ``pages_df`` has ``host``, ``section``, JSON-encoded ``tokens``, and ``content``, a
    deduplication key: pages that share it count once. ``scopes_df`` has ``host``, ``section``,
    ``needed`` and ``n_rows``, the scope's row count in ``pages_df``. Both inputs are scanned
    multiple times.
    """
    candidates_df = _find_candidate_ngrams(
        pages_df, scopes_df, ngram_size, group_bytes, group_pages
    )
    duplicates_df = (
        pages_df.groupBy("host", "content")
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1")
    )

    def hash_distinct_ngrams(streams: pa.Array) -> pa.Array:
        sorted_hashes = (
            np.sort(hash_ngrams(json.loads(tokens), ngram_size))
            for tokens in values(streams)
        )
        distinct = [
            np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
            for hashes in sorted_hashes
        ]
        return pa.array(distinct, pa.list_(pa.int64()))

    ngrams_df = (
        summary_join(
            pages_df.select(*SCOPE_KEYS, "content", "tokens"),
            duplicates_df,
            ["host", "content"],
            "left",
        )
        .withColumn(
            "runs", make_arrow_udf(hash_distinct_ngrams, "array<bigint>")("tokens")
        )
        .select(*SCOPE_KEYS, "content", "copies", F.explode("runs").alias("run"))
    )
    # Unique pages need no deduplication key, so they can be pre-aggregated before the shuffle.
    frequencies_df = (
        explode_scopes(summary_join(ngrams_df, candidates_df, ["run"], "left_semi"))
        .groupBy(*SCOPE_KEYS, "run", F.expr("IF(copies > 1, content, NULL) AS copied"))
        .agg(F.count("*").alias("found"))
        .groupBy(*SCOPE_KEYS, "run")
        .agg(F.expr("sum(IF(copied IS NULL, found, 1)) AS sharing"))
    )
    return summary_join(frequencies_df, scopes_df, SCOPE_KEYS).filter(
        "sharing >= needed"
    )


def _find_candidate_ngrams(
    pages_df: DataFrame,
    scopes_df: DataFrame,
    ngram_size: int,
    group_bytes: int,
    group_pages: int,
) -> DataFrame:
    """Return hashes of potentially frequent n-grams, using groups of a host's consecutive pages."""
    quotas_df = scopes_df.selectExpr(*SCOPE_KEYS, "needed / n_rows / 2 AS quota")
    host_quotas_df = quotas_df.filter(F.col("section") == WHOLE_HOST).selectExpr(
        "host", "quota AS host_quota"
    )
    joined_df = summary_join(
        pages_df.select(*SCOPE_KEYS, "content", "tokens"), host_quotas_df, ["host"]
    )
    joined_df = summary_join(joined_df, quotas_df, SCOPE_KEYS, "left")

    def get_page_weight(page: dict) -> float:
        return max(len(page["tokens"]) / group_bytes, 1 / group_pages)

    def generate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, host_pages in groupby(
            chain.from_iterable(map(values, batches)), itemgetter("host")
        ):
            for group in batch_by_size(host_pages, get_page_weight, 1):
                yield _count_ngrams_over_quota(
                    group, WHOLE_HOST, group[0]["host_quota"], ngram_size
                )
                sections = defaultdict(list)
                for page in group:
                    if page["quota"] is not None:
                        sections[page["section"]].append(page)
                for section, section_pages in sections.items():
                    yield _count_ngrams_over_quota(
                        section_pages, section, section_pages[0]["quota"], ngram_size
                    )

    surpluses_df = (
        joined_df.mapInArrow(
            generate_candidates,
            "host string, section string, run bigint, surplus double",
        )
        .groupBy(*SCOPE_KEYS, "run")
        .agg(F.sum("surplus").alias("surplus"))
    )
    # Use slightly less than 0.5 so that floating-point rounding cannot drop a candidate.
    candidates_df = summary_join(surpluses_df, scopes_df, SCOPE_KEYS).filter(
        "surplus >= 0.499 * needed"
    )
    return candidates_df.select("run").distinct()


def _count_ngrams_over_quota(
    pages: Sequence[dict], section: str, quota: float, ngram_size: int
) -> pa.RecordBatch:
    """Return the n-grams whose page frequency exceeds ``quota * len(pages)``, with the surplus."""
    streams = [json.loads(page["tokens"]) for page in pages]
    stream_ids, starts, counts = count_ngram_owners(
        streams, ngram_size, [page["content"] for page in pages]
    )
    surplus = counts - quota * len(pages)
    over_quota = np.flatnonzero(surplus > 0)
    hashes = {
        stream_id: hash_ngrams(streams[stream_id], ngram_size)
        for stream_id in np.unique(stream_ids[over_quota])
    }
    ngrams = [
        hashes[stream_id][start]
        for stream_id, start in zip(stream_ids[over_quota], starts[over_quota])
    ]
    scope_columns = [
        pa.repeat(value, len(ngrams)) for value in (pages[0]["host"], section)
    ]
    columns = [
        *scope_columns,
        pa.array(ngrams, pa.int64()),
        pa.array(surplus[over_quota]),
    ]
    return pa.record_batch(columns, [*SCOPE_KEYS, "run", "surplus"])
