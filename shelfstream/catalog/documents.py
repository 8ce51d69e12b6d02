"""Serialize flat items to JSON document messages and parse them back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shelfstream.catalog.schema import (
    DOCUMENT_GROUPS,
    DOCUMENT_SCHEMA,
    FEED_FIELDS,
    KEPT_FIELDS,
)
from shelfstream.operators.messages import decode, parse_payload, to_messages
from shelfstream.operators.reshape import flatten, nest

ITEM_MARKER = "_id"
"""The load job treats any message value containing this substring as an item."""


def has_item_marker() -> Column:
    """Check whether ``value`` contains the item marker. It is ASCII, so no decoding is needed."""
    return F.expr(f"contains(string(value), '{ITEM_MARKER}')")


def to_item_documents(items_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Nest flat items into the published document structure, with the ``keep`` columns first."""
    return nest(items_df.selectExpr(*keep, *KEPT_FIELDS), DOCUMENT_GROUPS)


def to_item_messages(items_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Serialize flat items to ``key`` (id) and ``value`` (nested document), retaining ``keep``."""
    return to_messages(to_item_documents(items_df, keep), "_id", keep)


def parse_items(
    documents_df: DataFrame, fields: Sequence[str] = tuple(FEED_FIELDS)
) -> DataFrame:
    """Replace ``value`` with the given feed fields, flattened. Other JSON fields are skipped."""
    passthrough_cols = [name for name in documents_df.columns if name != "value"]
    parsed_df = parse_payload(documents_df, _prune_schema(DOCUMENT_SCHEMA, fields))
    return flatten(parsed_df).selectExpr(*passthrough_cols, *fields)


def filter_item_messages(messages_df: DataFrame) -> DataFrame:
    """Return the decoded messages the load job stores: those with a key and the item marker."""
    return decode(messages_df.filter("key IS NOT NULL").filter(has_item_marker()))


def _prune_schema(schema: StructType, leaf_names: Sequence[str]) -> StructType:
    """Prune a nested schema to the named leaf fields and their parent structs."""
    selected_fields = []
    for field in schema:
        if isinstance(field.dataType, StructType):
            child_schema = _prune_schema(field.dataType, leaf_names)
            if child_schema.fields:
                selected_fields.append(StructField(field.name, child_schema))
        elif field.name in leaf_names:
            selected_fields.append(field)
    return StructType(selected_fields)
