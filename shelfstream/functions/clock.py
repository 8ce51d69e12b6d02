"""Time helpers. All timestamps are ``timestamp_ntz`` in UTC, regardless of session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal in UTC. Naive datetimes are assumed to be UTC."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def time_bucket_index(col_name: str, interval: timedelta) -> Column:
    """Return the number of whole intervals between the Unix epoch and a timestamp column."""
    epoch_micros_sql = (
        f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', {col_name})"
    )
    return F.expr(
        f"{epoch_micros_sql} DIV {max(interval // timedelta(microseconds=1), 1)}"
    )
