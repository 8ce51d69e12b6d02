"""Serialize rows to keyed JSON messages and back. Supports streaming and never shuffles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfstream.functions.json_text import encode, parse_object
from shelfstream.functions.text import quoted, decode_utf8
from shelfstream.operators.reshape import expand_struct_once


def to_messages(df: DataFrame, key: str, keep: Sequence[str] = ()) -> DataFrame:
    """Serialize each row to a JSON ``value``, keyed by the ``key`` column cast to string.

    Columns in ``keep`` are passed through and excluded from the payload.
    """
    payload_sql = ", ".join(quoted(name) for name in df.columns if name not in keep)
    return df.select(
        *keep,
        F.col(quoted(key)).cast("string").alias("key"),
        encode(F.expr(f"struct({payload_sql})")).alias("value"),
    )


def decode(messages: DataFrame) -> DataFrame:
    """Decode the binary ``key`` and ``value`` columns as UTF-8."""
    return messages.withColumns(
        {"key": decode_utf8("key"), "value": decode_utf8("value")}
    )


def filter_containing(messages: DataFrame, text: str) -> DataFrame:
    """Keep messages whose decoded value contains ``text``. Null values are dropped."""
    return messages.filter(F.col("value").contains(text))


def parse_payload(messages: DataFrame, schema: StructType) -> DataFrame:
    """Replace ``value`` with the top-level fields of ``schema``; inner structs stay nested."""
    payload = expand_struct_once(parse_object(F.col("value"), schema))
    return messages.select(
        *(quoted(name) for name in messages.columns if name != "value"), payload
    )
