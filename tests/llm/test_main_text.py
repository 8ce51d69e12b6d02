"""Tests for main text extraction: suffix arrays, templates and markup. All pages are synthetic."""

from __future__ import annotations

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfstream.llm.jobs import extract_page_texts
from shelfstream.llm.main_text import (
    TemplateRule,
    extract_main_text,
    extract_host_texts,
)
from shelfstream.llm.suffix_array import count_stream_frequencies, suffix_array
from shelfstream.llm.tables import CORPUS_SCHEMAS
from tests.llm.odd_corpus import generate_prose
from tests.support import assert_same_rows

HEADER_TEXT = "Welcome to the made-up gazette of all things"
FOOTER_TEXT = "Every word of this site belongs to its makers"


def story(seed: int, words: int = 40) -> str:
    return " ".join(generate_prose(seed, words).split())


def unmarked_page(text: str, day: int = 1) -> str:
    """Build a page whose markup does not distinguish boilerplate from main text."""
    return f"<p>{HEADER_TEXT}</p><p>{text}</p><p>{FOOTER_TEXT}, day {day}</p>"


def texts_of(*pages: str) -> list[str]:
    return [
        text
        for text, _ in extract_host_texts(
            [page.encode() for page in pages], TemplateRule()
        )
    ]


@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffixes_are_sorted(tokens):
    expected = sorted(range(len(tokens)), key=lambda start: tokens[start:])
    assert suffix_array(np.array(tokens)).tolist() == expected


@settings(deadline=None)
@given(st.lists(st.text("ab", max_size=12), min_size=1, max_size=5), st.integers(1, 4))
def test_stream_frequencies_match_brute_force(streams, min_length):
    def get_frequency(stream: str, pos: int) -> int:
        substrings = [
            stream[a:b] for a in range(pos + 1) for b in range(pos + 1, len(stream) + 1)
        ]
        frequencies = [
            sum(sub in other for other in streams)
            for sub in substrings
            if len(sub) >= min_length
        ]
        return max(frequencies, default=1)

    expected = [
        [get_frequency(stream, pos) for pos in range(len(stream))] for stream in streams
    ]
    assert [
        counts.tolist() for counts in count_stream_frequencies(streams, min_length)
    ] == expected


def test_detects_unmarked_template_from_cross_page_repetition():
    articles = [story(seed) for seed in range(5)]
    assert texts_of(*map(unmarked_page, articles, range(5))) == articles
    assert texts_of(unmarked_page(articles[0])) == [
        f"{HEADER_TEXT} {articles[0]} {FOOTER_TEXT}, day 1"
    ]


def test_template_detection_ignores_in_page_repeats_duplicates_and_quotes():
    articles = [
        f"{story(1)}</p><p>{story(1)}",
        *[story(2)] * 9,
        *map(story, range(3, 8)),
    ]
    articles += [f"{story(seed)}</p><p>{story(99)}" for seed in (8, 9)]
    expected = [text.replace("</p><p>", " ") for text in articles]
    assert texts_of(*map(unmarked_page, articles)) == expected


def test_removes_template_for_each_host_layout():
    def build_page(n: int) -> str:
        section = ["news", "shop", "help"][n % 3]
        boilerplate = story(100 + n % 3, 12)
        return f"<div class='{section} item-{n}'><p>{boilerplate}<p>{story(n)}<p>{FOOTER_TEXT}</div>"

    assert texts_of(*map(build_page, range(18))) == [story(n) for n in range(18)]


def test_preserves_text_of_near_duplicates_with_separate_layout():
    other_articles = [story(seed) for seed in range(10, 20)]
    for shared_text, separator in [(story(1), " "), (story(1, 100), "<p>")]:
        near_duplicates = [
            f"<div class=print><p>{shared_text}{separator}{n}</div>" for n in range(6)
        ]
        actual = texts_of(*near_duplicates, *map(unmarked_page, other_articles))
        assert actual == [*(f"{shared_text} {n}" for n in range(6)), *other_articles]


def test_removes_boilerplate_repeated_inside_every_article():
    articles = [story(seed) for seed in range(5)]
    assert (
        texts_of(
            *(f"<article><p>{text}<p>{FOOTER_TEXT}</article>" for text in articles)
        )
        == articles
    )


def test_preserves_articles_when_all_host_pages_are_near_duplicates():
    for shared_text, separator in [(story(1), " "), (story(1, 100), "<p>")]:
        pages = [f"<article>{shared_text}{separator}{n}</article>" for n in range(6)]
        assert texts_of(*pages) == [f"{shared_text} {n}" for n in range(6)]


def test_removes_unique_text_outside_main_container():
    def build_page(n: int) -> str:
        return (
            f"<div class=a><a href=/>One {n}</a> <a href=/>Two</a></div><h1>Title{n}</h1>"
            f"<div class=b><p>{story(n)}</p><p>{story(n + 10)}</p></div>"
            f"<div class=c>{story(n + 20, 8)}</div><div class=d>{FOOTER_TEXT}</div>"
        )

    assert texts_of(*map(build_page, range(3))) == [
        f"Title{n} {story(n)} {story(n + 10)}" for n in range(3)
    ]


def test_removes_unmarked_comments_and_preserves_multi_container_article():
    def build_containers(css_class: str, seeds: range) -> str:
        return "".join(
            f"<div><div class={css_class}><p>{n}<p>{story(n)}</div></div>"
            for n in seeds
        )

    article = f"<div class=a><h1>Title</h1><p>{story(1)}</p></div>"
    assert texts_of(f"{article}<div>{build_containers('b', range(2, 8))}</div>") == [
        f"Title {story(1)}"
    ]
    assert texts_of(build_containers("a", range(2))) == [f"0 {story(0)} 1 {story(1)}"]


@pytest.mark.parametrize(
    "page, expected",
    [
        ("", ""),
        ("﻿ plain \n text ", "plain text"),
        (
            "<p>a&amp;b &lt;p&gt; &eacute;&#x1F600; &nosuch; 1 < 2",
            "a&b <p> é😀 &nosuch; 1 < 2",
        ),
        (
            "<p>in<b>line</b><br>break<p><b>open<p>next</i></p>",
            "inline break open next",
        ),
        (
            '<title>t</title><style>p{}</style><script>x="</p>"</script><!-- <p>c -->text',
            "text",
        ),
        (
            '<p title="a > b">text<span hidden>h</span><p style="display: none">h',
            "text",
        ),
        (
            "<header>h</header><nav>n</nav><p>text<aside>a</aside><form>f</form><footer>f",
            "text",
        ),
        (
            '<div id="cookieNotice">c</div><div class="load has-sidebar">text</div>',
            "text",
        ),
        (
            "<p>out<article><header><h1>title</h1></header>text<footer>f</footer>",
            "title text",
        ),
        (
            '<article>text</article><div class="comments"><article>nice</article></div>',
            "text",
        ),
        ("<form><nav>n</nav><h1>all</h1><p>in one form</p></form>", "all in one form"),
        ("<p>out</p><main><p>text</p><ul><li><a href=/>link</a></ul></main>", "text"),
        ("<nav>only a menu</nav><article></article>", ""),
        ("<![bogus]>text &#" + "9" * 5000 + ";", "text �"),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_single_page_extraction_uses_markup_heuristics(page, expected):
    assert texts_of(page) == [expected]


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <![ <? -- p a article nav script &# & ; = ' x".split()
        )
    )
)
def test_handles_malformed_markup(parts):
    assert all(
        text == " ".join(text.split())
        for text in texts_of("".join(parts), " ".join(parts))
    )


def test_extracts_article_from_every_page(spark, corpus):
    def build_expected_row(row: dict) -> dict:
        article = re.search("<article>(.*)</article>", row["html"] or "", re.DOTALL)
        raw_text = html.unescape(
            re.sub("<[^>]*>", " ", article[1] if article else row["html"] or "")
        )
        text = " ".join(raw_text.split())
        return {
            "page_id": row["page_id"],
            "url": row["url"],
            "text": text,
            "n_chars": len(text),
        }

    actual = extract_page_texts(spark, corpus.path).drop("n_template_words")
    assert_same_rows(actual, map(build_expected_row, corpus.rows("pages")))


@pytest.mark.parametrize("group_bytes", [1 << 20, 20_000])
def test_templates_are_scoped_to_host_regardless_of_group_size(spark, group_bytes):
    rows = [
        (n, f"https://LARGE.example/{n}", unmarked_page(story(n), n))
        for n in range(300)
    ]
    rows.append((300, "https://other.example/", f"<p>{HEADER_TEXT}</p>"))
    conflicting_cols = dict.fromkeys(["host", "group", "groups", "text"], F.lit("mine"))
    pages = spark.createDataFrame(rows, CORPUS_SCHEMAS["pages"]).withColumns(
        conflicting_cols
    )
    actual = sorted(
        extract_main_text(pages, group_bytes=group_bytes).drop("url").collect()
    )
    assert actual == [*((n, story(n), 19) for n in range(300)), (300, HEADER_TEXT, 0)]


def run_text_extraction(spark, pages: list[str], **options) -> list[tuple[str, int]]:
    rows = [(n, f"https://large.example/{n}", page) for n, page in enumerate(pages)]
    result = extract_main_text(
        spark.createDataFrame(rows, CORPUS_SCHEMAS["pages"]), **options
    )
    return [(row.text, row.n_template_words) for row in sorted(result.collect())]


@pytest.mark.parametrize("size", [{}, {"group_pages": 10}, {"group_bytes": 1}], ids=str)
def test_removes_small_section_template_at_any_group_size(spark, size):
    def build_page(n: int) -> str:
        section_page = f"<div class=shop><p>{story(1000, 12)}<p>{story(n)}</div>"
        return unmarked_page(story(n), n) if n % 12 else section_page

    actual = run_text_extraction(spark, [build_page(n) for n in range(72)], **size)
    assert actual == [(story(n), 19 if n % 12 else 12) for n in range(72)]


@pytest.mark.parametrize("shuffled", [False, True])
def test_splitting_host_preserves_deduplication_and_frequency_thresholds(
    spark, request, shuffled
):
    def build_page(n: int, variant: int = 0) -> str:
        # Notices appear on exactly 50% and 80% of the 40 distinct pages, and one page below each.
        notices = "".join(
            f"<p>{story(100 + k, 8)}</p>" for k in (20, 19, 32, 31) if n < k
        )
        container = "article" if n % 4 == 0 else f"div class={'abc'[(n + variant) % 3]}"
        return f"<nav>{story(200 + variant, 8)}</nav><{container}><p>{story(n)}</p>{notices}"

    if shuffled:
        request.getfixturevalue("as_if_large")
    pages = [
        *map(build_page, range(39)),
        "",
        *(build_page(1, variant % 50) for variant in range(90)),
    ]
    expected = extract_host_texts([page.encode() for page in pages], TemplateRule())
    # The menu is removed, plus one notice inside an <article> or three notices outside one.
    assert [n_removed for _, n_removed in expected[:2]] == [8 + 8, 8 + 24]
    assert run_text_extraction(spark, pages, group_pages=7) == expected
