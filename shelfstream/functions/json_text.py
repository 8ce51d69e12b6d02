"""Column expressions for JSON text that may be truncated, wrongly typed or not JSON at all."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, VariantType

_CORRUPT_RECORD_FIELD = StructField("_shelfstream_fault", StringType())
_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_FIELD.name,
}


def encode(row: Column) -> Column:
    """Serialize a struct to compact JSON, preserving field order and omitting nulls."""
    return F.to_json(row, {"ignoreNullFields": "true"})


def as_object(text: Column) -> Column:
    """Parse a valid JSON object into a variant; return null for any other text."""
    starts_with_brace = F.ltrim(text, F.lit(" \t\r\n")).startswith("{")
    return F.when(starts_with_brace, F.try_parse_json(text))


def members(text: Column) -> Column:
    """Parse a valid JSON object into a map of variants; return null for any other text."""
    return as_object(text).cast("map<string,variant>")


def as_string(variant: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(variant) == "STRING", variant.cast("string"))


def parse_partial(text: Column, field_names: Sequence[str] = ()) -> Column:
    """Partially parse JSON text for use with :func:`is_valid_object` and :func:`get_string_field`.

    Only the top-level ``field_names`` are extracted, which is twice as fast as :func:`as_object`.
    """
    fields = [StructField(name, VariantType()) for name in field_names]
    return F.from_json(
        text, StructType([*fields, _CORRUPT_RECORD_FIELD]), _STRICT_OPTIONS
    )


def is_valid_object(parsed: Column) -> Column:
    """Check whether a :func:`parse_partial` result is from a valid JSON object; false for null."""
    return F.exists(
        F.array(parsed),
        lambda row: row.isNotNull() & row[_CORRUPT_RECORD_FIELD.name].isNull(),
    )


def get_string_field(parsed: Column, name: str) -> Column:
    """Return a :func:`parse_partial` field if it is a string in a valid object, otherwise null."""
    return F.when(parsed[_CORRUPT_RECORD_FIELD.name].isNull(), as_string(parsed[name]))


def is_object(text: Column) -> Column:
    """Check whether the text is a valid JSON object; false for null."""
    return is_valid_object(parse_partial(text))


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse a valid JSON object into a struct; return null for any other text.

    Unknown fields are ignored, and a missing value or type mismatch nulls only that field.
    ``from_json`` also returns partial results for some malformed JSON, so records it flags as
    corrupt are revalidated. Documents that parse cleanly are parsed only once.
    """
    # Accept NaN and infinities so that values written by ``encode`` round-trip.
    options = {**_STRICT_OPTIONS, "allowNonNumericNumbers": "true"}
    parsed = F.from_json(
        text, StructType([*schema.fields, _CORRUPT_RECORD_FIELD]), options
    )

    def null_if_malformed(row: Column) -> Column:
        is_valid = (
            row[_CORRUPT_RECORD_FIELD.name].isNull() | as_object(text).isNotNull()
        )
        return F.when(is_valid, row.dropFields(_CORRUPT_RECORD_FIELD.name))

    return F.transform(F.array(parsed), null_if_malformed)[0]
