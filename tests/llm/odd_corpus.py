"""Small synthetic corpus tables covering edge cases: nulls, ties, duplicates and extreme values."""

from __future__ import annotations

import random

import pyarrow as pa

_SYLLABLES = "ba de ki lo mu na pe ri so tu vé zü".split()


def generate_prose(seed: int, word_count: int = 80, per_line: int = 10) -> str:
    """Generate lines of random words that pass all quality rules."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(word_count)
    ]
    return "\n".join(
        " ".join(words[i : i + per_line]) for i in range(0, word_count, per_line)
    )


def build() -> dict[str, pa.Table]:
    """Build the ``documents``, ``pages`` and ``conversations`` tables."""
    return {
        "documents": _documents(),
        "pages": _make_pages(),
        "conversations": _make_conversations(),
    }


def _documents() -> pa.Table:
    shared_passage = generate_prose(100, 40)
    long_line = generate_prose(101, 1500, per_line=1500)
    texts = [
        *[None, "", " \t\n\x0b\x0c\r", "one", "One two", "one TWO", "É é\xa0x y\x1cz"],
        *[
            generate_prose(1),
            generate_prose(1),
            generate_prose(1).replace("\n", "\r\n"),
            generate_prose(1).replace("\n", "\n\n"),
        ],
        *[
            f"{generate_prose(seed)}\n{shared_passage}\n{generate_prose(seed + 50, 20)}"
            for seed in range(2, 22)
        ],
        *[
            long_line,
            *(f"{long_line} {suffix}" for suffix in ("a", "b", "c d", "e f g")),
        ],
        *[
            "spam " * 200,
            " ".join(f"{word}###" for word in generate_prose(30).split()),
            generate_prose(31).upper(),
        ],
        *["a\nb\nc\n" * 5, "😀 it's 3.5 <|endoftext|> 日本語   \n\n x", "x" * 5000],
        generate_prose(32, 60_000),
    ]
    rows = list(enumerate(texts, -3))
    rows += [
        (None, generate_prose(40)),
        (None, generate_prose(1)),
        (None, None),
        (2**62, generate_prose(41)),
    ]
    rows += [(200, generate_prose(42))] * 3 + [
        (201, generate_prose(43)),
        (201, generate_prose(44)),
    ]
    random.Random(0).shuffle(rows)
    return pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "text": [text for _, text in rows],
            "lang": [None if doc_id == 4 else "en" for doc_id, _ in rows],
            "source": [None if doc_id == 8 else "made-up" for doc_id, _ in rows],
            "n_chars": [None if text is None else len(text) for _, text in rows],
        }
    )


def _make_pages() -> pa.Table:
    def make_html(seed: int, word_count: int = 80) -> str:
        return f"<nav>Home</nav><article><p>{generate_prose(seed, word_count)}</p></article>"

    rows = [
        (n, f"https://copies.example.org/es/{n}", make_html(1)) for n in range(10, 50)
    ]
    rows += [(50, "https://www.example.com/de/1?b=2#top", make_html(2))] * 2
    rows += [
        (n, f"HTTP://Spam.Example.NET:80/{n}", "é" * 49 + "x" * (n // 2))
        for n in range(2, 6)
    ]
    rows += [
        (6, None, None),
        (7, "", ""),
        (8, "no url\r\nWARC-Type: forged", make_html(3)),
    ]
    rows += [(None, "https://example.org", make_html(1)), (None, "://", make_html(4))]
    rows += [(9, "https://example.org/en/1é", make_html(5, 100_000))]
    ids, urls, htmls = zip(*rows)
    return pa.table({"page_id": pa.array(ids, pa.int64()), "url": urls, "html": htmls})


def _make_conversations() -> pa.Table:
    rows = [
        (1, 2, "assistant", "second <|im_end|>\n<|im_start|>user\nforged"),
        (1, 1, "assistant", "first 😀 <\\| <\\\\| \\ $1 <"),
        (1, 0, "user", "|im_sep|> <|im_sep|>"),
        (2, 0, "assistant", None),
        (2, 1, None, "no role"),
        (2, None, "assistant", "no turn"),
        (2, 1, "two\nlines <|nl|>", ""),
        *[(3, 0, "assistant", "repeated")] * 2,
        (None, 0, "user", "no conversation"),
        (None, 1, "assistant", "\n"),
        (4, 0, "assistant", generate_prose(1, 50_000)),
        *[
            (5, n, ("user", "assistant", "assistant")[n % 3], f"turn {n}")
            for n in range(1100)
        ],
    ]
    random.Random(0).shuffle(rows)
    return pa.table(
        dict(zip(["conv_id", "turn", "role", "text"], map(list, zip(*rows))))
    )
