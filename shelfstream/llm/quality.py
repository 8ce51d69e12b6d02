"""Quality filters, applied as a cascade that short-circuits on a document's first rejection.

:func:`plan_cascade` profiles each rule on a sample, recording its runtime and which documents it
rejects. It then orders the rules greedily by rejections per second, counting only documents that
passed the earlier rules (Babu et al., "Adaptive ordering of pipelined stream filters", 2004). The
sample affects only rule order, and therefore cost: a document is kept if no rule rejects it.
"""

from __future__ import annotations

import re
import time
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.llm.expressions import unique_column_name, encode_utf8
from shelfstream.llm.tasks import make_arrow_udf, values

_SYMBOLS = b"#*$%&|<>"
_WHITE_SPACE = b" \t\n\x0b\x0c\r"
_BULLETS = tuple(marker.encode() for marker in ("- ", "* ", "•", "‣", "◦"))
_ELLIPSES = tuple(marker.encode() for marker in ("...", "…"))
_LETTER = re.compile(r"[^\W\d_]")


class Document:
    """A document's full text and its quality metrics, computed lazily on first access."""

    def __init__(self, data: bytes):
        self.data = data

    @cached_property
    def words(self) -> list[bytes]:
        """The text split on ASCII whitespace."""
        return self.data.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """The non-blank lines."""
        return [line for line in self.data.split(b"\n") if line.strip()]

    @property
    def n_words(self) -> int:
        """The number of words."""
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """The total number of code points in all words."""
        return len(self.data.translate(None, _WHITE_SPACE).decode(errors="replace"))

    @cached_property
    def n_symbols(self) -> int:
        """The number of markup or decorative symbol characters."""
        return len(self.data) - len(self.data.translate(None, _SYMBOLS))

    @cached_property
    def n_dup_lines(self) -> int:
        """The number of lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """The number of words covered by repeated trigrams, including first occurrences."""
        trigrams = list(zip(self.words, self.words[1:], self.words[2:]))
        counts = Counter(trigrams)
        if len(counts) == len(trigrams):
            return 0
        starts = [
            start for start, trigram in enumerate(trigrams) if counts[trigram] > 1
        ]
        return 3 + sum(
            min(next_start - start, 3) for start, next_start in zip(starts, starts[1:])
        )

    @cached_property
    def n_letterless_words(self) -> int:
        """The number of words that contain no letter in any script."""
        candidates = (word for word in self.words if not word[:1].isalpha())
        return sum(
            not _LETTER.search(word.decode(errors="replace")) for word in candidates
        )

    @cached_property
    def n_capital_words(self) -> int:
        """The number of uppercase words (at least one of A-Z and none of a-z)."""
        return sum(map(bytes.isupper, self.words))

    @cached_property
    def n_commonest_word(self) -> int:
        """The number of occurrences of the most frequent word."""
        return max(Counter(self.words).values(), default=0)

    @cached_property
    def n_bullet_lines(self) -> int:
        """The number of lines that start with a bullet."""
        return sum(line.lstrip().startswith(_BULLETS) for line in self.lines)

    @cached_property
    def n_cut_lines(self) -> int:
        """The number of lines that end with an ellipsis."""
        return sum(line.rstrip().endswith(_ELLIPSES) for line in self.lines)


@dataclass(frozen=True)
class Rule:
    """A named predicate for rejecting documents. It must not depend on rule order."""

    name: str
    rejects: Callable[[Document], bool]


@dataclass(frozen=True)
class CascadeStep:
    """A rule in a planned cascade, with statistics measured on the sample.

    ``seconds`` is its mean runtime per document. ``rejection_rate`` is the fraction of the
    documents reaching this step that it rejects.
    """

    rule: Rule
    seconds: float
    rejection_rate: float


MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Rules for any space-delimited language, based on Rae et al., "Scaling language models" (2021).
RULES = (
    Rule("too_short", lambda doc: doc.n_words < MIN_WORDS),
    Rule(
        "repetitive",
        lambda doc: 100 * doc.n_repeat_words > MAX_REPEAT_PERCENT * doc.n_words,
    ),
    Rule(
        "odd_word_length",
        lambda doc: not 3 * doc.n_words <= doc.word_chars <= 10 * doc.n_words,
    ),
    Rule("many_symbols", lambda doc: doc.n_symbols > 0.1 * doc.n_words),
    Rule("few_letters", lambda doc: doc.n_letterless_words > 0.2 * doc.n_words),
    Rule("shouting", lambda doc: doc.n_capital_words > 0.6 * doc.n_words),
    Rule("one_word_dominates", lambda doc: doc.n_commonest_word > 0.3 * doc.n_words),
    Rule("repeated_lines", lambda doc: doc.n_dup_lines > 0.5 * len(doc.lines)),
    Rule("only_bullets", lambda doc: doc.n_bullet_lines > 0.9 * len(doc.lines)),
    Rule("cut_off_lines", lambda doc: doc.n_cut_lines > max(0.3 * len(doc.lines), 1)),
)


def plan_cascade(
    docs_df: DataFrame,
    rules: Sequence[Rule] = RULES,
    sample_size: int = 2000,
    text_column: str = "text",
) -> list[CascadeStep]:
    """Order all rules by rejections per second, measured on about ``sample_size`` documents.

    Rules are profiled on the executors; only totals per combination of outcomes are collected to
    the driver. Rules that reject no additional documents come last, cheapest first. Empty input
    preserves the given order.
    """

    def profile_batch(texts: pa.Array) -> pa.Array:
        profiles = [
            [_profile_rule(rule, text) for rule in rules] for text in values(texts)
        ]
        profile_type = pa.struct({"rejects": pa.bool_(), "seconds": pa.float64()})
        return pa.array(profiles, pa.list_(profile_type))

    fraction = min(sample_size / max(docs_df.count(), 1), 1.0)
    profile_udf = make_arrow_udf(
        profile_batch, "array<struct<rejects:boolean,seconds:double>>"
    )
    total_seconds = [F.sum(F.col("trials")[i]["seconds"]) for i in range(len(rules))]
    outcomes = (
        docs_df.select(text_column)
        .sample(fraction, seed=1)
        .select(profile_udf(encode_utf8(text_column)).alias("trials"))
        .groupBy(F.col("trials.rejects").alias("rejects"))
        .agg(F.count("*").alias("documents"), F.array(*total_seconds).alias("seconds"))
        .collect()
    )
    n_sampled = max(sum(outcome.documents for outcome in outcomes), 1)
    costs = [
        sum(outcome.seconds[i] for outcome in outcomes) / n_sampled
        for i in range(len(rules))
    ]
    return order_rules(
        rules, costs, {tuple(row.rejects): row.documents for row in outcomes}
    )


def order_rules(
    rules: Sequence[Rule],
    seconds: Sequence[float],
    outcomes: dict[tuple[bool, ...], int],
) -> list[CascadeStep]:
    """Order rules greedily. ``outcomes`` maps per-rule rejection flags to document counts."""
    remaining, steps = list(range(len(rules))), []
    while remaining:
        rejections = {
            i: sum(count for flags, count in outcomes.items() if flags[i])
            for i in remaining
        }
        best = max(
            remaining,
            key=lambda i: (rejections[i] / max(seconds[i], 1e-9), -seconds[i]),
        )
        n_evaluated = max(sum(outcomes.values()), 1)
        steps.append(
            CascadeStep(rules[best], seconds[best], rejections[best] / n_evaluated)
        )
        outcomes = {
            flags: count for flags, count in outcomes.items() if not flags[best]
        }
        remaining.remove(best)
    return steps


def evaluate_quality(
    docs_df: DataFrame,
    cascade: Sequence[CascadeStep] | None = None,
    measures: Sequence[str] = (),
    text_column: str = "text",
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` and the :class:`Document` metrics named in ``measures``.

    If ``cascade`` is None, one is planned from ``RULES``. ``rejected_by`` names the first rule that
    rejects the text, or is null; unlike ``kept``, it depends on rule order.

    Each text is evaluated independently and in full, so ties, duplicate rows and nulls in other
    columns have no effect. Null or empty text scores 0 on every metric and is too short. Text
    exactly at a threshold passes. Existing columns with the same name as an output are replaced.
    """
    steps = (
        plan_cascade(docs_df, text_column=text_column) if cascade is None else cascade
    )
    rules = [step.rule for step in steps]
    arrow_type = pa.struct(
        {"rejected_by": pa.string(), **dict.fromkeys(measures, pa.int64())}
    )

    def evaluate_document(doc: Document) -> tuple:
        rejected_by = next((rule.name for rule in rules if rule.rejects(doc)), None)
        return rejected_by, *(getattr(doc, measure) for measure in measures)

    def evaluate_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [evaluate_document(Document(text)) for text in values(texts)], arrow_type
        )

    result_type = ", ".join(
        ["rejected_by string", *(f"{measure} long" for measure in measures)]
    )
    result_column = unique_column_name(docs_df, "verdict")
    columns = {name: F.col(result_column)[name] for name in (*measures, "rejected_by")}
    return (
        docs_df.withColumn(
            result_column,
            make_arrow_udf(evaluate_batch, result_type)(encode_utf8(text_column)),
        )
        .withColumns({**columns, "kept": columns["rejected_by"].isNull()})
        .drop(result_column)
    )


def _profile_rule(rule: Rule, text: bytes) -> tuple[bool, float]:
    """Return a rule's result and runtime, using a new document so no metrics are already cached."""
    start_time = time.perf_counter()
    is_rejected = bool(rule.rejects(Document(text)))
    return is_rejected, time.perf_counter() - start_time
