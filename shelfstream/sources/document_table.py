"""The keyed table of JSON documents shared by the load job and direct writers.

Every write has an *origin*. Within one origin the highest ``sequence_no`` wins, then the highest
``partition_no``; across origins, the latest ``written_at`` wins. Each key's row stores the latest
write per origin, and conflicts between origins are resolved on read. The result is therefore
independent of batch boundaries, replays and compaction. A write replaces the whole document, and
a write with a null value (a tombstone) deletes it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfstream.functions.clock import timestamp_literal, utc_now
from shelfstream.functions.json_text import is_object, parse_object
from shelfstream.operators.latest import latest
from shelfstream.operators.messages import to_messages
from shelfstream.operators.reshape import eval_once
from shelfstream.sources.journal import Journal
from shelfstream.sources.keyed_table import KeyedTable
from shelfstream.workspace import cache_or_materialize, temporary_steps

# Write origins in ascending precedence, which breaks ties between equal or null timestamps.
ORIGINS = ("backfill", "base", "topic", "versioned", "save", "insert")
# These have no timestamp, so any higher-precedence origin supersedes them permanently.
_BASELINE_ORIGINS = ORIGINS[:2]

_VERSION_TYPES = {
    "sequence_no": "bigint",
    "partition_no": "bigint",
    "written_at": "timestamp_ntz",
}


class DocumentTable:
    """An existing document table. Opening a missing table raises ``FileNotFoundError``.

    The schema is inferred from the table's files unless ``schema`` is given.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self._rows = KeyedTable(spark, path, ["key"], _get_latest_per_origin)
        journal = self._rows.journal
        commits = journal.live()
        if not commits:
            raise FileNotFoundError(f"There is no document table at {path}.")
        journal.schema = schema or journal.read(commits[-1:]).schema
        value_type = journal.schema["base"].dataType["value"].dataType
        self._parsed_as = value_type if isinstance(value_type, StructType) else None
        self.path = path

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Return whether a table has been created at ``path``."""
        return bool(Journal(spark, path).commits())

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        documents: DataFrame | None = None,
        parsed_as: StructType | None = None,
    ) -> DocumentTable:
        """Create a table, optionally seeded with ``documents`` (string ``key`` and ``value``).

        Keys must be unique. Documents are stored as raw JSON strings unless ``parsed_as`` gives a
        schema, in which case ``value`` is a struct.
        """
        if cls.exists(spark, path):
            raise FileExistsError(f"There is already a document table at {path}.")
        if documents is None:
            documents = spark.sql("SELECT '' AS key, '' AS value WHERE false")
        rows = _build_version_rows(documents, "base", parsed_as, unique=True)
        Journal(spark, path).append(rows, "base")
        return cls(spark, path, rows.schema)

    @classmethod
    def open_or_create(
        cls,
        spark: SparkSession,
        path: str,
        documents: DataFrame | None = None,
        parsed_as: StructType | None = None,
    ) -> DocumentTable:
        """Open the table if it exists; otherwise :meth:`create` it."""
        if cls.exists(spark, path):
            return cls(spark, path)
        return cls.create(spark, path, documents, parsed_as)

    def version(self) -> int:
        """Return the current table version, which starts at 0 and increments with each write."""
        return self._rows.journal.version()

    def scan(self, version: int | None = None) -> DataFrame:
        """Return all documents, optionally as of an earlier ``version`` that is still retained.

        Columns: ``key``, ``value``, the winning write's ``origin``, ``sequence_no``,
        ``partition_no`` and ``written_at``, and ``writes``, the number of writes to the key.
        """
        return _resolve_latest_writes(self._rows.scan(version=version)).filter(
            "value IS NOT NULL"
        )

    def changes_since(self, version: int) -> DataFrame:
        """Return each ``key`` whose document changed, with its ``old_value`` and ``new_value``.

        ``change`` is ``added``, ``replaced`` or ``deleted``. Only keys that were written since
        ``version`` are compared.
        """
        written_keys = self._rows.keys_since(version)
        old_writes = _resolve_latest_writes(
            self._rows.lookup(written_keys, version=version)
        )
        old_df = old_writes.selectExpr("key", "value AS old_value")
        new_df = _resolve_latest_writes(self._rows.lookup(written_keys)).selectExpr(
            "key", "value AS new_value"
        )
        change_sql = """CASE
            WHEN old_value IS NULL THEN 'added'
            WHEN new_value IS NULL THEN 'deleted'
            ELSE 'replaced'
        END AS change"""
        return (
            new_df.join(old_df, "key", "left")
            .filter("NOT old_value <=> new_value")
            .selectExpr("key", change_sql, "old_value", "new_value")
        )

    def lookup(self, ids: Sequence[str] | DataFrame) -> DataFrame:
        """Return the documents for ``ids``: a short list, or a DataFrame with a ``key`` column."""
        if isinstance(ids, DataFrame):
            return _resolve_latest_writes(self._rows.lookup(ids)).filter(
                "value IS NOT NULL"
            )
        return self.scan().filter(F.col("key").isin(list(ids)))

    def upsert(
        self, documents: DataFrame, origin: str, label: str | None = None
    ) -> None:
        """Upsert ``key`` and ``value`` strings along with any version columns present.

        Rows with a null key are dropped. The write is skipped if ``label`` is already committed.
        """
        self._rows.save(
            _build_version_rows(documents, origin, self._parsed_as), label, merged=True
        )

    def save(
        self,
        rows: DataFrame,
        id_column: str = "_id",
        order: Sequence[str] = (),
        rejects: Journal | None = None,
        label: str | None = None,
        omit: Sequence[str] = (),
    ) -> None:
        """Upsert each row as a JSON document keyed by its id, replacing any existing document.

        Rows are deduplicated by id, keeping the last by ``order``, or an arbitrary one if no order
        is given. Columns in ``omit`` are excluded from the document. Rows with a null id go to
        ``rejects``.
        """
        _write_rejects(rows.filter(F.col(id_column).isNull()), rejects, label)
        latest_df = latest(rows, [id_column], order) if order else rows
        documents = to_messages(latest_df.drop(*omit), id_column)
        version_columns = {
            "sequence_no": F.lit(self.version() + 1),
            "written_at": timestamp_literal(utc_now()),
        }
        self.upsert(documents.withColumns(version_columns), "save", label)

    def save_versions(
        self,
        rows: DataFrame,
        id_column: str,
        version_column: str,
        rejects: Journal | None = None,
        label: str | None = None,
    ) -> None:
        """Like :meth:`save`, but the highest integer in ``version_column`` wins, across all calls.

        Stale or replayed rows therefore have no effect.
        """
        _write_rejects(rows.filter(F.col(id_column).isNull()), rejects, label)
        latest_df = latest(rows, [id_column], [version_column])
        sequenced_df = latest_df.withColumn("_sequence_no", F.col(version_column))
        documents = to_messages(sequenced_df, id_column, keep=["_sequence_no"])
        version_columns = {
            "sequence_no": F.col("_sequence_no"),
            "written_at": timestamp_literal(utc_now()),
        }
        self.upsert(documents.withColumns(version_columns), "versioned", label)

    def insert(
        self,
        submissions: DataFrame,
        rejects: Journal | None = None,
        label: str | None = None,
    ) -> None:
        """Store arbitrary JSON objects under their submitted ids.

        ``submissions`` has ``insert_id``, ``doc_id``, ``body`` and ``inserted_at``. Rows without
        an id or a valid JSON object are skipped and go to ``rejects`` with a ``reason``.
        """
        reason = F.when(F.col("doc_id").isNull(), "null_id").when(
            ~is_object(F.col("body")), "not_object"
        )
        checked_df = submissions.select("*", eval_once(reason).alias("reason"))
        with temporary_steps():
            checked_df = (
                checked_df if rejects is None else cache_or_materialize(checked_df)
            )
            _write_rejects(checked_df.filter("reason IS NOT NULL"), rejects, label)
            valid_df = checked_df.filter("reason IS NULL").selectExpr(
                "doc_id AS key",
                "body AS value",
                "insert_id AS sequence_no",
                "inserted_at AS written_at",
            )
            self.upsert(valid_df, "insert", label)

    def add_missing(self, documents: DataFrame) -> None:
        """Backfill documents whose key has never been written, leaving existing rows unchanged."""
        existing_keys = self._rows.journal.read().select("key")
        self.upsert(documents.join(existing_keys, "key", "left_anti"), "backfill")

    def compact(self) -> None:
        """Compact all writes into one snapshot, keeping tombstones so replays can't undo deletes."""
        self._rows.compact()

    def superseded_paths(self) -> list[str]:
        """Return the folders that new reads no longer use, for a retention job to remove."""
        return self._rows.superseded_paths()


def save_documents(
    rows: DataFrame, path: str, id_column: str = "_id", create: bool = False
) -> DocumentTable:
    """Save rows to the table at ``path``, which must exist unless ``create`` is set."""
    spark = rows.sparkSession
    table = (
        DocumentTable.open_or_create(spark, path)
        if create
        else DocumentTable(spark, path)
    )
    table.save(rows, id_column)
    return table


def _write_rejects(rows: DataFrame, rejects: Journal | None, label: str | None) -> None:
    """Write rejected rows idempotently, deduplicating by batch label or, if none, by content."""
    if rejects is not None and label is not None:
        rejects.append(rows, label)
    elif rejects is not None:
        rejects.append_new(rows)


def _build_version_rows(
    documents: DataFrame,
    origin: str,
    parsed_as: StructType | None,
    unique: bool = False,
) -> DataFrame:
    """Build one table row per ``key``: a nullable write per origin and the ``writes`` count."""
    if origin not in ORIGINS:
        raise ValueError(f"The origin must be one of {ORIGINS}, not {origin!r}.")
    input_columns = () if origin in _BASELINE_ORIGINS else documents.columns
    version_sql = ", ".join(
        f"CAST({name if name in input_columns else 'NULL'} AS {data_type}) AS {name}"
        for name, data_type in _VERSION_TYPES.items()
    )
    rows = documents.filter("key IS NOT NULL").selectExpr(
        "key", f"struct(value, {version_sql}) AS write", "1L AS writes"
    )
    if not unique:
        rows = rows.groupBy("key").agg(
            F.expr(_latest_write_sql("write")), F.expr("sum(writes) AS writes")
        )
    if parsed_as is not None:
        raw_json = F.col("write.value")
        parsed = F.coalesce(
            parse_object(raw_json, parsed_as), F.from_json(F.lit("{}"), parsed_as)
        )
        value = F.when(raw_json.isNotNull(), parsed)
        rows = rows.withColumn("write", F.col("write").withField("value", value))
    origin_exprs = [
        f"IF({name == origin}, write, NULL) AS `{name}`" for name in ORIGINS
    ]
    return rows.selectExpr("key", *origin_exprs, "writes")


def _latest_write_sql(origin: str) -> str:
    """Build SQL for the write with the highest (sequence, partition); ties go to the earliest."""
    column = f"`{origin}`"
    negated_timestamp = f"TIMESTAMP_NTZ '1970-01-01' - {column}.written_at"
    sort_key = (
        f"struct({column}.sequence_no, {column}.partition_no, {negated_timestamp})"
    )
    return f"max_by({column}, IF({column} IS NULL, NULL, {sort_key})) AS {column}"


def _get_latest_per_origin(rows: DataFrame) -> DataFrame:
    """Keep each key's latest write per origin, nulling out superseded baseline writes."""
    merged_df = rows.groupBy("key").agg(
        *(F.expr(_latest_write_sql(name)) for name in ORIGINS),
        F.expr("sum(writes) AS writes"),
    )
    origin_exprs = [f"`{name}`" for name in ORIGINS]
    for rank, name in enumerate(_BASELINE_ORIGINS):
        higher_origins = ", ".join(origin_exprs[rank + 1 :])
        origin_exprs[rank] = (
            f"IF(coalesce({higher_origins}) IS NULL, {name}, NULL) AS {name}"
        )
    return merged_df.selectExpr("key", *origin_exprs, "writes")


def _resolve_latest_writes(rows: DataFrame) -> DataFrame:
    """Return each key's latest write across all origins."""
    sort_keys = ", ".join(
        f"IF(`{name}` IS NULL, NULL, struct(`{name}`.written_at, {rank}, '{name}' AS origin))"
        for rank, name in enumerate(ORIGINS)
    )
    when_clauses = " ".join(f"WHEN '{name}' THEN `{name}`" for name in ORIGINS)
    latest_write = eval_once(F.expr(f"CASE origin {when_clauses} END")).alias("write")
    version_columns = [f"write.{name}" for name in _VERSION_TYPES]
    return (
        rows.selectExpr("*", f"greatest({sort_keys}).origin AS origin")
        .select("key", latest_write, "origin", "writes")
        .selectExpr("key", "write.value", "origin", *version_columns, "writes")
    )
