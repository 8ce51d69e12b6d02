"""Reshape rows: nest columns into structs, flatten structs and flag non-null values.

All operators are plain projections, so they support streaming and never shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import Union

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shelfstream.functions.text import quoted

Groups = Mapping[str, Union[Sequence[str], "Groups"]]
"""Maps each struct name to its columns or to nested groups."""


def nest(df: DataFrame, groups: Groups) -> DataFrame:
    """Move columns into structs, which follow the remaining columns and are never null."""

    def build_field_sql(field: StructField) -> str:
        if field in df.schema.fields:
            return quoted(field.name)
        return f"struct({', '.join(map(build_field_sql, field.dataType))}) AS {quoted(field.name)}"

    return df.selectExpr(*map(build_field_sql, nested_schema(df.schema, groups)))


def nested_schema(flat_schema: StructType, groups: Groups) -> StructType:
    """Return the schema that :func:`nest` produces from ``flat_schema``."""
    nested_columns = set()

    def build_struct_field(name: str, members: Sequence[str] | Groups) -> StructField:
        if isinstance(members, Mapping):
            return StructField(
                name,
                StructType(
                    [build_struct_field(*subgroup) for subgroup in members.items()]
                ),
            )
        nested_columns.update(members)
        return StructField(
            name, StructType([flat_schema[member] for member in members])
        )

    structs = [build_struct_field(name, members) for name, members in groups.items()]
    return StructType(
        [field for field in flat_schema if field.name not in nested_columns] + structs
    )


def flatten(df: DataFrame) -> DataFrame:
    """Recursively flatten structs into top-level columns named after their leaf fields."""

    def iter_leaf_paths(schema: StructType, prefix: str) -> Iterator[str]:
        for field in schema:
            path = prefix + quoted(field.name)
            if isinstance(field.dataType, StructType):
                yield from iter_leaf_paths(field.dataType, path + ".")
            else:
                yield path

    return df.selectExpr(*iter_leaf_paths(df.schema, ""))


def presence_flags(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each of ``columns`` with 0 where it is null and 1 otherwise."""
    flags = {
        name: f"int({quoted(name)} IS NOT NULL) AS {quoted(name)}" for name in columns
    }
    return df.selectExpr(*(flags.get(name, quoted(name)) for name in df.columns))


def eval_once(expr: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated once per row.

    Predicate pushdown moves a filter on a computed column below the projection, duplicating the
    expression for each reference. A single-element generator prevents that.
    """
    return F.explode(F.array(expr))


def expand_struct_once(struct_expr: Column) -> Column:
    """Like :func:`eval_once`, but expand a struct into columns. A null struct yields all nulls."""
    return F.inline(F.array(struct_expr))
