"""String column expressions."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def string_array_literal(values: Sequence[str]) -> Column:
    """Build a constant string array from one JSON literal, avoiding a call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def decode_utf8(name: str) -> Column:
    """Decode a binary column as UTF-8, replacing invalid byte sequences with U+FFFD."""
    return F.make_valid_utf8(F.col(name).cast("string"))


def entries(text: Column | str, separator: str = ",") -> Column:
    """Split a delimited string into trimmed, non-empty entries; null yields an empty array."""
    trimmed = F.coalesce(F.trim(text), F.lit(""))
    return F.array_remove(F.split(trimmed, rf" *\Q{separator}\E *"), "")


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase text for comparison; return null if the result is empty."""
    return null_if_empty(F.lower(F.trim(text)))


def digest(value: Column | str) -> Column:
    """Return the SHA-256 digest of text or bytes, as a compact key for equality comparisons."""
    return F.unhex(F.sha2(value, 256))
