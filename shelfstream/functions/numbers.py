"""Numeric column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Valid number formats for CSV fields. A plain cast also accepts NaN, 1d and whitespace padding.
_NUMBER_PATTERNS = {
    "int": r"\A[+-]?[0-9]++\z",
    "double": r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z",
}


def positive_or_null(col_name: str) -> Column:
    """Return the column's value if it is positive and finite, otherwise null."""
    value = F.col(col_name)
    return F.when((value > 0) & (value < math.inf), value)


def safe_cast_sql(expr: str, data_type: DataType) -> str:
    """Build SQL that casts the SQL expression ``expr``; malformed values become null."""
    type_name = data_type.simpleString()
    if type_name == "string":
        return expr
    cast_sql = f"try_cast({expr} AS {type_name})"
    if type_name not in _NUMBER_PATTERNS:
        return cast_sql
    return f"IF({expr} RLIKE r'{_NUMBER_PATTERNS[type_name]}', {cast_sql}, NULL)"
