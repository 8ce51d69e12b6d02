"""Infer a unified schema for heterogeneous JSON documents and convert them to it losslessly."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from functools import cache

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from shelfstream.functions.json_text import as_object
from shelfstream.operators.reshape import eval_once
from shelfstream.workspace import IterationMaterializer, materialize

MAX_COLUMNS = 10_000
MAX_STRUCT_FIELDS = 500

_RESERVED_COLUMNS = ["key", "_unparsed"]
# Decimals up to this precision round-trip through a double without loss.
_DOUBLE_DIGITS = 15

_Path = tuple[str | None, ...]
"""The field names leading to a value; None is a wildcard for any array element or map value."""


def infer_schema(
    documents: DataFrame,
    max_columns: int = MAX_COLUMNS,
    max_struct_fields: int = MAX_STRUCT_FIELDS,
) -> StructType:
    """Infer a schema covering every JSON object in ``value``, with the most frequent fields first.

    A field with incompatible types becomes a string. A nested object with more than
    ``max_struct_fields`` distinct keys, such as IDs, becomes a typed map. Fields are never dropped:
    a ``ValueError`` is raised if more than ``max_columns`` columns are needed across all levels.

    Each nesting level is summarized by aggregations, so map keys are never collected in one place.
    """
    values = _parse_documents(documents).selectExpr(
        "array() AS path", "document AS value"
    )
    path_stats: dict[_Path, Row] = {}
    materializer = IterationMaterializer()
    while True:
        with materializer.next():
            level = materialize(_unpack_variants(values))
            summary = materialize(_summarize_paths(level, max_struct_fields))
        rows = summary.orderBy(F.desc("uses"), "path").head(max_columns + 1)
        path_stats |= {tuple(row.path): row for row in rows}
        if len(path_stats) - 1 > max_columns:
            raise ValueError(
                f"The documents need more than max_columns = {max_columns} columns."
            )
        if all(row.kind == "leaf" for row in rows):
            break
        # Safe to broadcast: the check above limits this to max_columns rows.
        nested_paths = F.broadcast(
            summary.filter("kind != 'leaf'").select("path", "kind")
        )
        values = (
            level.join(nested_paths, "path")
            .selectExpr("path", "kind", "inline(coalesce(members, elements))")
            .selectExpr(
                "concat(path, array(IF(kind = 'struct', key, NULL))) AS path", "value"
            )
        )
    children = defaultdict(list)
    for path in filter(None, path_stats):
        children[path[:-1]].append(path)
    return _resolve_type((), path_stats, children) if children else StructType()


def to_typed_table(
    documents: DataFrame,
    max_columns: int = MAX_COLUMNS,
    max_struct_fields: int = MAX_STRUCT_FIELDS,
) -> DataFrame:
    """Convert ``key`` and ``value`` rows to ``key`` and one typed column per JSON field.

    Field names are sanitized, and case-insensitive collisions get a numeric suffix. Values that
    are not JSON objects are preserved in ``_unparsed``.
    """
    schema = infer_schema(documents, max_columns, max_struct_fields)
    unparsed = F.expr("IF(document IS NULL, value, NULL) AS _unparsed")
    if not schema.fields:
        return _parse_documents(documents).select("key", unparsed)
    typed = (
        F.col("document")
        .cast(schema)
        .cast(_sanitize_field_names(schema, _RESERVED_COLUMNS))
    )
    converted = _parse_documents(documents).select(
        "key", typed.alias("typed"), unparsed
    )
    return converted.select("key", "typed.*", "_unparsed")


def _parse_documents(documents: DataFrame) -> DataFrame:
    return documents.select("*", eval_once(as_object(F.col("value"))).alias("document"))


def _unpack_variants(values: DataFrame) -> DataFrame:
    """Unpack each variant into object ``members``, array ``elements`` or a ``scalar``."""
    to_entry_sql = "element -> struct(string(NULL) AS key, element AS value)"
    return values.selectExpr(
        "CAST(path AS array<string>)",
        "map_entries(try_cast(value AS map<string,variant>)) AS members",
        f"transform(try_cast(value AS array<variant>), {to_entry_sql}) AS elements",
        "IF(members IS NULL AND elements IS NULL, value, NULL) AS scalar",
    )


def _summarize_paths(level: DataFrame, max_struct_fields: int) -> DataFrame:
    """Return the occurrence count (``uses``), ``kind`` and leaf ``type`` of each ``path``."""
    field_counts = (
        level.selectExpr("path", "explode(members.key)")
        .distinct()
        .groupBy("path")
        .count()
    )
    kind_sql = f"""CASE
        WHEN scalars != 'VOID' OR (objects > 0) = (arrays > 0) THEN 'leaf'
        WHEN arrays > 0 THEN 'array'
        WHEN count IS NULL THEN 'leaf'
        WHEN count > {max_struct_fields} AND size(path) > 0 THEN 'map'
        ELSE 'struct'
    END AS kind"""
    return (
        level.groupBy("path")
        .agg(
            F.expr("count(*) AS uses"),
            F.expr("count(members) AS objects"),
            F.expr("count(elements) AS arrays"),
            F.expr("schema_of_variant_agg(scalar) AS scalars"),
        )
        .join(field_counts, "path", "left")
        .selectExpr(
            "path",
            "uses",
            kind_sql,
            "IF(objects + arrays = 0, scalars, 'STRING') AS type",
        )
    )


def _resolve_type(
    path: _Path, path_stats: dict[_Path, Row], children: dict[_Path, list[_Path]]
) -> DataType:
    """Resolve a path's type, using string for conflicting, all-null or always-empty values."""
    child_types = {
        child[-1]: _resolve_type(child, path_stats, children)
        for child in children.get(path, ())
    }
    if path_stats[path].kind == "struct":
        return StructType(
            [StructField(name, data_type) for name, data_type in child_types.items()]
        )
    if path_stats[path].kind == "array":
        return ArrayType(child_types.get(None, StringType()))
    if path_stats[path].kind == "map":
        return MapType(StringType(), child_types[None])
    return _scalar_type(path_stats[path].type)


@cache
def _scalar_type(name: str) -> DataType:
    data_type = DataType.fromDDL(name)
    if isinstance(data_type, (VariantType, NullType)):
        return StringType()
    if isinstance(data_type, DecimalType) and data_type.precision <= _DOUBLE_DIGITS:
        return DoubleType()
    return data_type


def _sanitize_field_names(
    data_type: DataType, reserved: Iterable[str] = ()
) -> DataType:
    """Replace non-word characters in field names and make the names unique, ignoring case."""
    if isinstance(data_type, ArrayType):
        return ArrayType(_sanitize_field_names(data_type.elementType))
    if isinstance(data_type, MapType):
        return MapType(data_type.keyType, _sanitize_field_names(data_type.valueType))
    if not isinstance(data_type, StructType):
        return data_type
    used_names, fields = set(reserved), []
    for field in data_type:
        name = base_name = re.sub(r"\W", "_", field.name) or "_"
        suffix = 1
        while name.casefold() in used_names:
            suffix += 1
            name = f"{base_name}_{suffix}"
        used_names.add(name.casefold())
        fields.append(StructField(name, _sanitize_field_names(field.dataType)))
    return StructType(fields)
