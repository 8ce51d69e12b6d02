"""An inverted index of item documents, updated incrementally from the item topic."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfstream.catalog.documents import filter_item_messages, parse_items
from shelfstream.operators.latest import latest
from shelfstream.sources.topics import LOG_ORDER
from shelfstream.streaming.batches import ZERO_INTERVAL, Batch, start_batches
from shelfstream.streaming.history import StateTable
from shelfstream.workspace import cache_or_materialize, temporary_steps

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_DESCRIPTION_FIELDS = ["ShortDescription", "Description"]
_POSTINGS_SCHEMA = "term string, key string, occurrences bigint, in_name bigint"
_DOCUMENTS_SCHEMA = (
    "key string, offset_no bigint, partition_no bigint,"
    " name_terms array<string>, other_terms array<string>"
)

_newest = partial(latest, keys=["key"], order=LOG_ORDER)


def terms(text: Column | str) -> Column:
    """Tokenize lowercased text into runs of letters, marks and numbers. Null yields no terms."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(_TERM_PATTERN), 0
    )


class SearchIndex:
    """An inverted index over the name and descriptions of the latest document for each key.

    Each batch writes only deltas: the term counts of the new document versions minus those of the
    versions they replace. Unchanged terms cancel out, and stale or duplicate messages are ignored.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._checkpoint = f"{path}/checkpoint"
        self._documents = StateTable(
            spark, f"{path}/documents", ["key"], _newest, _DOCUMENTS_SCHEMA
        )
        self._postings = StateTable(
            spark,
            f"{path}/postings",
            ["term", "key"],
            _add_up,
            _POSTINGS_SCHEMA,
            by=["term"],
        )

    def fill(self, documents: DataFrame) -> None:
        """Backfill documents (``key``, ``value``) that precede all messages. Applies only once."""
        null_positions = dict.fromkeys(LOG_ORDER, F.lit(None).cast("long"))
        snapshot_df = documents.select("key", "value").withColumns(null_positions)
        with temporary_steps():
            self._apply(_newest(_with_terms(snapshot_df)), "stored")

    def start(
        self, messages: DataFrame, trigger: str = ZERO_INTERVAL
    ) -> StreamingQuery:
        """Start updating the index from a stream of messages, which may arrive out of order."""

        def index_batch(batch: Batch) -> None:
            self._apply(_with_terms(_newest(batch.rows)), batch.label)

        documents = filter_item_messages(messages).select("key", "value", *LOG_ORDER)
        return start_batches(documents, index_batch, self._checkpoint, trigger)

    def postings(self) -> DataFrame:
        """Return one row per ``term`` and ``key``, with ``occurrences`` and an ``in_name`` flag."""
        return self._postings.scan().withColumn("in_name", F.col("in_name") > 0)

    def search(self, text: str) -> DataFrame:
        """Return each ``key`` matching all terms in ``text``, with their total ``occurrences``."""
        query_terms = self._spark.range(1).select(
            F.array_distinct(terms(F.lit(text))).alias("terms")
        )
        matched_postings = self._postings.recall(
            query_terms.select(F.explode("terms").alias("term"))
        )
        return (
            matched_postings.groupBy("key")
            .agg(F.count("*").alias("terms"), F.sum("occurrences").alias("occurrences"))
            .filter(F.col("terms") == len(query_terms.first().terms))
            .drop("terms")
        )

    def _apply(self, documents: DataFrame, label: str) -> None:
        """Index documents that are already tokenized and deduplicated by key."""
        if self._documents.journal.has(label):
            return
        incoming_df = cache_or_materialize(documents)
        before = cache_or_materialize(self._documents.recall(incoming_df, label))
        combined_df = incoming_df.withColumn("new", F.lit(True)).unionByName(
            before, allowMissingColumns=True
        )
        key_count, term_count = combined_df.selectExpr(
            "count_if(new)", "coalesce(sum(size(name_terms) + size(other_terms)), 0)"
        ).first()

        def sample_postings(fraction: float) -> DataFrame:
            # A term has one posting per key, so sampling keys samples each term at the same rate.
            return _add_up(
                _compute_posting_deltas(
                    _compute_document_deltas(
                        incoming_df.sample(fraction, seed=1), before
                    )
                )
            )

        posting_deltas = _compute_posting_deltas(
            _compute_document_deltas(incoming_df, before)
        )
        self._postings.save(
            posting_deltas, label, size=term_count, sampler=sample_postings
        )
        self._documents.save(incoming_df, label, merged=True, size=key_count)


def _with_terms(documents: DataFrame) -> DataFrame:
    """Replace ``value`` with the tokenized item name and descriptions."""
    return parse_items(documents, ["name", *_DESCRIPTION_FIELDS]).select(
        "key",
        *LOG_ORDER,
        terms("name").alias("name_terms"),
        F.concat(*map(terms, _DESCRIPTION_FIELDS)).alias("other_terms"),
    )


def _compute_document_deltas(incoming_df: DataFrame, before: DataFrame) -> DataFrame:
    """Return the new (``sign`` 1) and previous (-1) terms of each key whose terms changed."""

    def build_struct(alias: str, *columns: str) -> Column:
        return F.struct(*(f"{alias}.{name}" for name in columns))

    is_newer = build_struct("new", *LOG_ORDER) > build_struct("old", *LOG_ORDER)
    terms_changed = build_struct("new", "name_terms", "other_terms") != build_struct(
        "old", "name_terms", "other_terms"
    )
    signed_terms_expr = """stack(2,
        1L, new.name_terms, new.other_terms,
        -1L, old.name_terms, old.other_terms
    ) AS (sign, name_terms, other_terms)"""
    return (
        incoming_df.alias("new")
        .join(before.alias("old"), "key", "left")
        .filter(F.col("old.key").isNull() | (is_newer & terms_changed))
        .selectExpr("key", signed_terms_expr)
    )


def _compute_posting_deltas(documents: DataFrame) -> DataFrame:
    """Explode documents into one posting delta per term occurrence; ``sign`` -1 is a retraction."""
    in_name_expr = "IF(place < name_size, sign, 0) AS in_name"
    return (
        documents.withColumn("name_size", F.size("name_terms"))
        .selectExpr("*", "posexplode(concat(name_terms, other_terms)) AS (place, term)")
        .selectExpr("term", "key", "sign AS occurrences", in_name_expr)
    )


def _add_up(counts: DataFrame) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in ("occurrences", "in_name")]
    return (
        counts.groupBy("term", "key")
        .agg(*sum_exprs)
        .filter("occurrences != 0 OR in_name != 0")
    )
