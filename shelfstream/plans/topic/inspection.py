"""Inspect published messages without affecting subscribers."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shelfstream.catalog.schema import DOCUMENT_SCHEMA
from shelfstream.functions.json_text import as_object
from shelfstream.functions.text import string_array_literal, decode_utf8
from shelfstream.operators.reshape import eval_once
from shelfstream.operators.skew import repartition_for_cores
from shelfstream.plans.inputs import open_item_topic
from shelfstream.sources.datasets import read_table

_JSON_ROOT = "$"

# The JSON types compatible with each declared Spark type.
_COMPATIBLE_JSON_TYPES = {
    "string": "null string",
    "integer": "null integer",
    "double": "null integer decimal",
    "struct": "null object",
}

# Ambiguous variant types: they can hold either an integer wider than 64 bits or a non-integer.
_WIDE_NUMERIC_TYPE_PATTERN = r"DOUBLE|DECIMAL\((19|[23]\d),0\)"


def inspect_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded messages of all topics with their position, size and UTF-8 validity."""
    utf8_checks = (
        f"coalesce(is_valid_utf8(string({name})), true)" for name in ("key", "value")
    )
    return read_table(spark, data_dir, "topic_messages").select(
        "topic",
        "partition_no",
        "offset_no",
        "sent_at",
        decode_utf8("key").alias("key"),
        decode_utf8("value").alias("value"),
        F.expr("bigint(octet_length(value)) AS value_bytes"),
        F.expr(f"{' AND '.join(utf8_checks)} AS valid_utf8"),
    )


def detect_schema_drift(messages: DataFrame, schema: StructType) -> DataFrame:
    """Check each observed field and JSON type against ``schema`` and report when it was seen.

    ``scope`` is ``$`` or the path of an object that ``schema`` declares. ``status`` is ``ok``,
    ``mismatch``, or ``unknown`` for a field that is not declared in that scope.
    """
    declared_fields = list(_iter_declared_fields(schema))
    scopes = ", ".join(
        f"struct('{scope}' AS scope, '{_json_path(scope)}' AS path)"
        for scope in dict.fromkeys(scope for scope, _ in declared_fields)
    )
    scope_fields = "try_variant_get(document, path, 'map<string,variant>')"
    field_text = "from_json(get_json_object(text, path), 'map<string,string>')[field]"
    json_type = f"""CASE
        WHEN kind = 'VOID' THEN 'null'
        WHEN kind = 'STRING' THEN 'string'
        WHEN kind = 'BOOLEAN' THEN 'boolean'
        WHEN kind = 'BIGINT' THEN 'integer'
        WHEN startswith(kind, 'ARRAY') THEN 'array'
        WHEN startswith(kind, 'OBJECT') THEN 'object'
        WHEN NOT kind RLIKE r'{_WIDE_NUMERIC_TYPE_PATTERN}' THEN 'decimal'
        WHEN {field_text} RLIKE '^-?[0-9]+$' THEN 'integer'
        ELSE 'decimal'
    END AS json_type"""
    observed_fields = (
        _deduplicate_by_json_layout(messages)
        .selectExpr("*", "explode(array(parse_json(text))) AS document")
        .selectExpr("*", f"inline(array({scopes}))")
        .selectExpr("*", f"explode({scope_fields}) AS (field, member)")
        .selectExpr("*", "coalesce(schema_of_variant(member), 'VOID') AS kind")
        .groupBy("scope", "field", F.expr(json_type))
        .agg(
            F.expr("sum(messages) AS messages"),
            F.expr("min(first_seen) AS first_seen"),
            F.expr("max(last_seen) AS last_seen"),
        )
    )
    compatible_types = F.map_from_arrays(
        string_array_literal(
            [f"{scope} {field.name}" for scope, field in declared_fields]
        ),
        string_array_literal(
            [
                _COMPATIBLE_JSON_TYPES[field.dataType.typeName()]
                for _, field in declared_fields
            ]
        ),
    )[F.expr("concat(scope, ' ', field)")]
    status = (
        F.when(compatible_types.isNull(), "unknown")
        .when(compatible_types.contains(F.col("json_type")), "ok")
        .otherwise("mismatch")
    )
    return observed_fields.withColumn("status", status)


def report_message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift between the item topic's messages and the declared document schema."""
    messages = open_item_topic(spark, data_dir).read().select("sent_at", "value")
    return detect_schema_drift(repartition_for_cores(messages), DOCUMENT_SCHEMA)


def _deduplicate_by_json_layout(messages: DataFrame) -> DataFrame:
    """Keep one representative ``text`` per JSON object layout (field names and types).

    Only the representatives need to be exploded. Messages with an ambiguous numeric type are
    grouped by content hash instead.
    """
    layout_key = rf"""IF(
        layout RLIKE r'{_WIDE_NUMERIC_TYPE_PATTERN}', sha2(text, 256), layout
    ) AS layout"""
    return (
        messages.select("sent_at", decode_utf8("value").alias("text"))
        .select(
            "*",
            eval_once(F.schema_of_variant(as_object(F.col("text")))).alias("layout"),
        )
        .filter("layout IS NOT NULL")
        .groupBy(F.expr(layout_key))
        .agg(
            F.expr("min(text) AS text"),
            F.expr("count(*) AS messages"),
            F.expr("min(sent_at) AS first_seen"),
            F.expr("max(sent_at) AS last_seen"),
        )
        .drop("layout")
    )


def _iter_declared_fields(
    schema: StructType, scope: str = _JSON_ROOT
) -> Iterator[tuple[str, StructField]]:
    for field in schema:
        yield scope, field
        if isinstance(field.dataType, StructType):
            nested_scope = (
                field.name if scope == _JSON_ROOT else f"{scope}.{field.name}"
            )
            yield from _iter_declared_fields(field.dataType, nested_scope)


def _json_path(scope: str) -> str:
    return _JSON_ROOT if scope == _JSON_ROOT else f"{_JSON_ROOT}.{scope}"
