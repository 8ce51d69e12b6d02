"""Allow or block pages by URL, using a few site rules first and then a block list of any size.

Each URL is checked against a Bloom filter of the block list during the scan. Only candidate matches
are shuffled for an exact hash join with the list, which eliminates false positives.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstream.llm.bloom import BlockedBloomFilter
from shelfstream.llm.expressions import (
    empty_if_null,
    unique_column_name,
    url_host,
    url_path,
)
from shelfstream.operators.skew import lookup_join
from shelfstream.workspace import materialize

ALLOW, BLOCK = "allow", "block"

# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAMETER = r"(?i)^(utm_\w*|gclid|fbclid|msclkid|ref)(=|$)"


@dataclass(frozen=True)
class SiteRule:
    """An allow or block rule for paths starting with ``path`` on ``host`` and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}."
            )

    @property
    def name(self) -> str:
        """The rule identifier used in the output."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches a URL's lowercased host and its path."""
        domain = self.host.lower()
        return ((host == domain) | host.endswith(f".{domain}")) & path.startswith(
            self.path
        )


def canonical_url(url: Column | str) -> Column:
    """Normalize a URL to its canonical form, or return null if it has no host.

    Removes the scheme, user info, ``www.``, default port, fragment, tracking parameters, and
    repeated or trailing slashes. Remaining query parameters are sorted. Path case is preserved.
    """
    host = F.regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:(80|443)?)?\z", "")
    path = F.regexp_replace(url_path(url), r"/(?=/|\z)", "")
    query = F.regexp_extract(empty_if_null(url), r"(?s)^(?>.*?://)[^?#]*+\?([^#]*)", 1)
    parameters = F.filter(
        F.split(query, "&"), lambda p: (p != "") & ~p.rlike(_TRACKING_PARAMETER)
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.when(host != "", F.concat_ws("?", F.concat(host, path), query))


def evaluate_urls(
    pages: DataFrame,
    block_list: DataFrame,
    rules: Sequence[SiteRule] = (),
    url_column: str = "url",
    filter_bytes: int = 32 << 20,
) -> DataFrame:
    """Add ``host``, ``path``, ``canonical_url``, ``listed``, ``rule`` and ``verdict`` to each row.

    ``block_list`` must have a ``url`` column, which need not be normalized or deduplicated. A page
    is ``listed`` if its canonical URL equals that of an entry. The longest matching rule determines
    the verdict, with ties broken by the longer host and then in favor of blocking. If no rule
    matches, listed pages are blocked and all others allowed. ``filter_bytes`` caps the Bloom filter
    size and does not affect the result.

    A URL that is null or has no ``://`` has an empty host and path and is never listed. URLs are
    never truncated, duplicate rows are preserved, and existing columns with an output column's name
    are overwritten.
    """
    entries = (
        block_list.select(canonical_url("url").alias("canonical_url"))
        .dropna()
        .distinct()
    )
    entries = materialize(entries)
    bloom = BlockedBloomFilter.build(entries, "canonical_url", max_bytes=filter_bytes)

    parsers = {"host": url_host, "path": url_path, "canonical_url": canonical_url}
    parsed = pages.withColumns(
        {name: parse(url_column) for name, parse in parsers.items()}
    )
    hit_column = unique_column_name(parsed, "possible_hit")
    probed = bloom.probe(parsed.drop("listed"), "canonical_url", hit_column)
    lookup = entries.withColumn("listed", F.lit(True)).hint("shuffle_hash")
    checked_hits = lookup_join(
        probed.filter(F.col(hit_column)), lookup, ["canonical_url"], "left"
    )
    bloom_misses = probed.filter(~F.col(hit_column)).withColumn("listed", F.lit(False))

    sorted_rules = sorted(
        rules, key=lambda r: (-len(r.name), -len(r.host), r.verdict != BLOCK)
    )
    cases = [(rule.fits(F.col("host"), F.col("path")), rule) for rule in sorted_rules]
    default_verdict = F.when(F.col("listed"), BLOCK).otherwise(ALLOW)
    no_rule = F.lit(None).cast("string")
    output_columns = {
        "listed": F.coalesce("listed", F.lit(False)),
        "rule": F.coalesce(
            *[F.when(matches, rule.name) for matches, rule in cases], no_rule
        ),
        "verdict": F.coalesce(
            *[F.when(matches, rule.verdict) for matches, rule in cases], default_verdict
        ),
    }
    return (
        bloom_misses.unionByName(checked_hits)
        .drop(hit_column)
        .withColumns(output_columns)
    )
