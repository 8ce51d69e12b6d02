"""Extract the main text of web pages by removing boilerplate shared across a host's pages.

The token streams (tags and words) of a host's pages are concatenated into one suffix array. Long
substrings shared by many distinct pages form the host's template, and the blocks they cover are
removed. The same is done for each section, i.e. pages of a host with the same set of containers.
Page-specific boilerplate, such as ads and user comments, does not repeat, so the remaining blocks
are then filtered using the page's own markup.

Small hosts are each shuffled to a single task. For large hosts, pages are parsed once and
materialized, n-gram frequencies are aggregated per host and section, and each page is filtered
against those totals. Both paths apply the same thresholds to the same counts, so the output does
not depend on how a host is partitioned.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_128_hexdigest

from shelfstream.llm.expressions import url_host, encode_utf8
from shelfstream.llm.html_blocks import Element, Page
from shelfstream.llm.shared_runs import (
    SCOPE_KEYS,
    WHOLE_HOST,
    find_frequent_ngrams,
    explode_scopes,
    hash_ngrams,
)
from shelfstream.llm.suffix_array import count_stream_frequencies
from shelfstream.llm.tasks import add_library_to_worker_path, slices
from shelfstream.operators.skew import repartition_for_cores, summary_join
from shelfstream.workspace import materialize, materialize_measured

# An element with the title and this fraction of the words is a page wrapper, whatever its name.
_WRAPPER_SHARE = 0.7
_MAX_NOTICE_WORDS = 60
_DIGITS = re.compile(r"\d+")
_PARSED_COLUMNS = ["section", "content", "tokens", "outline"]

_to_json = json.JSONEncoder(ensure_ascii=False, separators=(",", ":")).encode


@dataclass(frozen=True)
class TemplateRule:
    """Thresholds for classifying a repeated substring as template text.

    A substring must have at least ``min_tokens`` tokens and appear on at least ``min_pages``
    distinct pages and a fraction ``share`` of the host's pages. Because articles quote each other,
    ``min_pages_in_article`` and ``share_in_article`` apply instead within article markup. Outside
    articles, ``min_pages_in_section`` and a fraction ``share`` of the page's section also suffice.
    """

    min_tokens: int = 6
    min_pages: int = 2
    share: float = 0.5
    min_pages_in_article: int = 4
    share_in_article: float = 0.8
    min_pages_in_section: int = 4


def extract_main_text(
    pages: DataFrame,
    rule: TemplateRule = TemplateRule(),
    group_bytes: int = 4 << 20,
    group_pages: int = 400,
) -> DataFrame:
    """Extract the main text from the ``html`` column of each row.

    Returns ``page_id``, ``url``, ``text`` and ``n_template_words``, the number of words removed as
    template text. Character references are decoded, whitespace is collapsed, and blocks are joined
    with spaces in document order. Each block is kept or removed as a whole. Each suffix array is
    limited to about ``group_bytes`` bytes or ``group_pages`` pages, whichever is reached first.
    These limits bound task memory and do not affect the result.

    Null or empty HTML yields empty text, and pages are never truncated. Pages with no host,
    including those with a null URL, are grouped as one host. Duplicate pages count once and all
    keep their text, as does a marked-up article that is a near-duplicate of the host's other pages.
    Single-page hosts are filtered by markup alone. Duplicate rows are preserved, and other columns
    are dropped.
    """
    add_library_to_worker_path(pages.sparkSession)
    html_df = pages.select(
        "page_id",
        "url",
        url_host("url").alias("host"),
        encode_utf8("html").alias("html"),
    )
    n_groups = F.greatest(
        F.sum(F.octet_length("html")) / group_bytes, F.count("*") / group_pages
    )
    large_hosts_df, metrics = materialize_measured(
        html_df.groupBy("host").agg(n_groups.alias("groups")).filter("groups > 1")
    )

    def extract_host(host_pages: pa.Table) -> pa.Table:
        return _append_text_columns(
            host_pages, extract_host_texts(host_pages["html"].to_pylist(), rule)
        )

    schema = StructType([html_df.schema["page_id"], html_df.schema["url"]])
    schema.add("text", "string").add("n_template_words", "long")
    if not metrics["rows"]:
        return html_df.groupBy("host").applyInArrow(extract_host, schema)

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(slices, batches)):
            yield _append_text_columns(
                batch, [_extract_row_text(row, rule) for row in batch.to_pylist()]
            )

    joined_df = summary_join(html_df, large_hosts_df, ["host"], "left")
    small_host_texts_df = (
        joined_df.filter("groups IS NULL")
        .groupBy("host")
        .applyInArrow(extract_host, schema)
    )
    parsed_df = materialize(_parse_pages(joined_df.filter("groups IS NOT NULL")))
    ngrams_df = find_frequent_ngrams(
        parsed_df,
        _find_eligible_scopes(parsed_df, rule),
        rule.min_tokens,
        group_bytes,
        group_pages,
    )
    return small_host_texts_df.unionByName(
        _with_templates(parsed_df, ngrams_df).mapInArrow(extract_batches, schema)
    )


def extract_host_texts(
    html_pages: Sequence[bytes], rule: TemplateRule
) -> list[tuple[str, int]]:
    """Return the main text and number of removed template words for each page of one host."""
    layouts = {html: _parse_layout(html) for html in set(html_pages)}
    n_pages = _count_distinct_pages(layouts)
    section_templates = _find_section_templates(layouts, rule)
    host_threshold = max(rule.min_pages, rule.share * n_pages)
    article_threshold = max(rule.min_pages_in_article, rule.share_in_article * n_pages)
    results = {
        html: layouts[html].without_template(
            frequencies >= host_threshold,
            frequencies >= article_threshold,
            section_templates.get(html),
        )
        for html, frequencies in _count_page_frequencies(layouts, rule.min_tokens)
    }
    return [results[html] for html in html_pages]


def _parse_layout(html: bytes) -> _Layout:
    return _Layout(Page(html.decode("utf-8-sig", "replace")))


def _count_distinct_pages(layouts: Mapping[bytes, _Layout]) -> int:
    """Count distinct pages, treating those that differ only in boilerplate as duplicates."""
    return len({layout.content for layout in layouts.values()})


def _count_page_frequencies(
    layouts: Mapping[bytes, _Layout], ngram_size: int
) -> Iterator[tuple[bytes, np.ndarray]]:
    """Yield each page with, per token, the highest page frequency of any n-gram covering it."""
    streams, content_keys = zip(
        *[(layout.page.tokens, layout.content) for layout in layouts.values()]
    )
    for html, counts in zip(
        layouts, count_stream_frequencies(streams, ngram_size, content_keys)
    ):
        yield html, counts if len(counts) >= ngram_size else np.zeros_like(counts)


def _find_section_templates(
    layouts: Mapping[bytes, _Layout], rule: TemplateRule
) -> dict[bytes, np.ndarray]:
    """Return a mask of section template tokens for each page in a sufficiently large section."""
    sections = defaultdict(dict)
    templates = {}
    host_size = _count_distinct_pages(layouts)
    for html, layout in layouts.items():
        sections[layout.section()][html] = layout
    for section_layouts in sections.values():
        if (
            rule.min_pages_in_section
            <= (section_size := _count_distinct_pages(section_layouts))
            < host_size
        ):
            threshold = max(rule.min_pages_in_section, rule.share * section_size)
            for html, frequencies in _count_page_frequencies(
                section_layouts, rule.min_tokens
            ):
                templates[html] = frequencies >= threshold
    return templates


def _parse_pages(html_df: DataFrame) -> DataFrame:
    """Parse each page into ``section`` and ``content`` hashes and JSON ``tokens`` and ``outline``."""
    passthrough_columns = ["page_id", "url", "host"]

    def parse_page(html: bytes) -> list[str]:
        layout = _parse_layout(html)
        keys = _to_json(sorted(layout.section())), layout.content
        hashes = [xxh3_128_hexdigest(key.encode()) for key in keys]
        return [*hashes, _to_json(layout.page.tokens), _to_json(layout.page.outline())]

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(slices, batches)):
            columns = map(pa.array, zip(*map(parse_page, batch["html"].to_pylist())))
            yield pa.record_batch(
                [*batch.select(passthrough_columns).columns, *columns],
                passthrough_columns + _PARSED_COLUMNS,
            )

    schema = StructType([html_df.schema[name] for name in passthrough_columns])
    for name in _PARSED_COLUMNS:
        schema.add(name, "string")
    return (
        repartition_for_cores(html_df.select(*passthrough_columns, "html"))
        .sortWithinPartitions("host")
        .mapInArrow(parse_batches, schema)
    )


def _find_eligible_scopes(parsed_df: DataFrame, rule: TemplateRule) -> DataFrame:
    """Return all hosts and their sufficiently large sections, with page frequency thresholds."""

    def threshold(min_pages: int, fraction: float) -> Column:
        return F.greatest(F.lit(min_pages), F.col("n_pages") * fraction)

    sizes_df = materialize(
        explode_scopes(parsed_df)
        .groupBy(*SCOPE_KEYS)
        .agg(F.count("*").alias("n_rows"), F.count_distinct("content").alias("n_pages"))
    )
    hosts_df = (
        sizes_df.filter(F.col("section") == WHOLE_HOST)
        .withColumn("enough", threshold(rule.min_pages, rule.share))
        .withColumn(
            "in_article", threshold(rule.min_pages_in_article, rule.share_in_article)
        )
    )
    sections_df = (
        summary_join(
            sizes_df, hosts_df.selectExpr("host", "n_pages AS host_size"), ["host"]
        )
        .filter(
            F.col("n_pages").between(rule.min_pages_in_section, F.col("host_size") - 1)
        )
        .withColumn("enough", threshold(rule.min_pages_in_section, rule.share))
    )
    scopes_df = hosts_df.unionByName(
        sections_df.drop("host_size"), allowMissingColumns=True
    )
    return scopes_df.withColumn("needed", F.least("enough", "in_article"))


def _with_templates(parsed_df: DataFrame, ngrams_df: DataFrame) -> DataFrame:
    """Join each page to the sorted n-gram hashes of its host, article and section templates."""
    templates_df = materialize(
        ngrams_df.groupBy(*SCOPE_KEYS).agg(
            F.expr(
                "sort_array(collect_list(IF(sharing >= enough, run, NULL))) AS runs"
            ),
            F.expr(
                "sort_array(collect_list(IF(sharing >= in_article, run, NULL))) AS of_articles"
            ),
        )
    )
    is_host_scope = F.col("section") == WHOLE_HOST
    hosts_df = templates_df.filter(is_host_scope).selectExpr(
        "host", "runs AS of_host", "of_articles"
    )
    sections_df = templates_df.filter(~is_host_scope).selectExpr(
        *SCOPE_KEYS, "runs AS of_section"
    )
    return summary_join(
        summary_join(parsed_df, hosts_df, ["host"], "left"),
        sections_df,
        SCOPE_KEYS,
        "left",
    )


def _extract_row_text(row: dict, rule: TemplateRule) -> tuple[str, int]:
    """Compute the :func:`extract_host_texts` result for one row of :func:`_with_templates`."""
    page = Page.restore(json.loads(row["tokens"]), json.loads(row["outline"]))
    hashes = hash_ngrams(page.tokens, rule.min_tokens)

    def build_mask(template: list[int] | None) -> np.ndarray:
        mask = np.zeros(len(page.tokens), bool)
        if template:
            template_hashes = np.array(template, np.int64)
            starts = np.flatnonzero(
                template_hashes.take(template_hashes.searchsorted(hashes), mode="clip")
                == hashes
            )
            mask[starts[:, None] + np.arange(rule.min_tokens)] = True
        return mask

    host_mask = build_mask(row["of_host"])
    article_mask = build_mask(row["of_articles"])
    section_mask = build_mask(row["of_section"]) if row["of_section"] else None
    return _Layout(page).without_template(host_mask, article_mask, section_mask)


def _append_text_columns(
    pages: pa.Table | pa.RecordBatch, results: Sequence[tuple[str, int]]
) -> pa.Table | pa.RecordBatch:
    texts, removed_counts = map(pa.array, zip(*results))
    with_text = pages.select(["page_id", "url"]).append_column("text", texts)
    return with_text.append_column("n_template_words", removed_counts)


class _Layout:
    """Markup-based classification of a page's blocks. Sets of blocks are boolean masks."""

    def __init__(self, page: Page):
        self.page = page
        self._starts, self._ends, links = (
            np.array(page.blocks, np.int64).reshape(-1, 3).T
        )
        self.n_words = self._ends - self._starts
        self._titles = self._inside(
            element for element in page.elements if element.tag == "h1"
        )
        self._landmarks = self._titles | self._declared("main")
        boilerplate = self._declared("furniture")
        self.in_article = self._declared("article") & ~boilerplate
        in_main = self._declared("main") & ~boilerplate
        if self.in_article.any():
            self._eligible = self.in_article
        else:
            region = (
                in_main if in_main.any() else ~boilerplate & ~self._declared("heading")
            )
            self._eligible = region & (links == 0)
        self.content = self.text(self._eligible)

    def text(self, block_mask: np.ndarray) -> str:
        """Return the text of the selected blocks in document order."""
        return " ".join(
            map(self.page.text, compress(self.page.blocks, block_mask.tolist()))
        )

    def section(self) -> frozenset[str]:
        """Return the section key: the set of the page's container tokens with digits removed."""
        container_tokens = {
            element.token
            for element in self.page.elements
            if element.role in ("container", "main")
        }
        return frozenset(_DIGITS.sub("", token) for token in container_tokens)

    def without_template(
        self,
        host_mask: np.ndarray,
        article_mask: np.ndarray,
        section_mask: np.ndarray | None,
    ) -> tuple[str, int]:
        """Return the main text and removed word count, given a token mask for each template."""
        template = np.where(
            self.in_article,
            self.covered_blocks(article_mask),
            self.covered_blocks(host_mask),
        )
        retained = self.main_blocks(~template)
        if self.is_near_copy(self.in_article, retained):
            retained = self.in_article
        elif section_mask is not None and not self.in_article.any():
            combined_template = template | self.covered_blocks(section_mask)
            section_filtered = self.main_blocks(~combined_template)
            if not self.is_near_copy(retained, section_filtered):
                template = combined_template
                retained = section_filtered
        return self.text(retained), int(self.n_words[template & ~retained].sum())

    def covered_blocks(self, token_mask: np.ndarray) -> np.ndarray:
        """Return a mask of the blocks with more than half of their words in ``token_mask``."""
        prefix_sums = _cumulative_sum(token_mask)
        return 2 * (prefix_sums[self._ends] - prefix_sums[self._starts]) > self.n_words

    def main_blocks(self, non_template: np.ndarray) -> np.ndarray:
        """Return a mask of the ``non_template`` blocks that belong to the article."""
        candidates = non_template & self._eligible
        if self.in_article.any():
            return candidates
        container = self._article_box(candidates)
        if container is None:
            return candidates
        article_elements = (
            element
            for element in self.page.elements
            if _is_continuation(container, element)
        )
        return candidates & (self._titles | self._inside(article_elements))

    def is_near_copy(self, article_blocks: np.ndarray, retained: np.ndarray) -> bool:
        """Return whether the article has too much repeated text for it to be boilerplate notices."""
        n_unique = self.n_words[retained].sum()
        n_repeated = self.n_words[article_blocks & ~retained].sum()
        return n_repeated > (max(n_unique, _MAX_NOTICE_WORDS) if n_unique else 0)

    def _article_box(self, block_mask: np.ndarray) -> Element | None:
        """Return the highest-scoring container that holds more than one selected block.

        The score is a word count in which a block's weight halves for each such container in
        between. A title multiplies the score by up to two. Returns None if the whole page, scored
        the same way, beats every container.
        """
        prefix_sums = _cumulative_sum(block_mask)
        weights = block_mask.astype(float)
        best, best_score = None, 0.0
        for element in self.page.elements:
            if (
                element.role in ("container", "main")
                and prefix_sums[element.end] - prefix_sums[element.first] > 1
            ):
                span = slice(element.first, element.end)
                title_boost = (weights[span] * self._titles[span]).max()
                score = (weights[span] * self.n_words[span]).sum() * (1 + title_boost)
                weights[span] /= 2
                if score > best_score:
                    best, best_score = element, score
        return best if best_score >= (weights * self.n_words).sum() else None

    def _declared(self, role: str) -> np.ndarray:
        matches = [element for element in self.page.elements if element.role == role]
        if role in ("furniture", "heading") and matches:
            # Some sites wrap the whole page in a form or in a container named after its sidebar.
            word_sums = _cumulative_sum(self.n_words)
            landmark_sums = _cumulative_sum(self._landmarks)
            matches = [
                element
                for element in matches
                if landmark_sums[element.end] == landmark_sums[element.first]
                or word_sums[element.end] - word_sums[element.first]
                < _WRAPPER_SHARE * word_sums[-1]
            ]
        return self._inside(matches)

    def _inside(self, elements: Iterable[Element]) -> np.ndarray:
        block_mask = np.zeros(len(self.page.blocks), bool)
        for element in elements:
            block_mask[element.first : element.end] = True
        return block_mask


def _is_continuation(container: Element, other: Element) -> bool:
    """Return whether ``other`` is a sibling paragraph of ``container`` or has the same DOM path."""
    if other.parent is container.parent and other.role is None:
        return True
    while (
        container is not other
        and container
        and other
        and container.token == other.token
    ):
        container, other = container.parent, other.parent
    return container is other


def _cumulative_sum(numbers: np.ndarray) -> np.ndarray:
    totals = np.zeros(len(numbers) + 1, np.int64)
    np.cumsum(numbers, out=totals[1:])
    return totals
