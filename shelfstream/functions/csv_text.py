"""Column expressions for parsing CSV text.

Two dialects are supported. In the *feed* dialect, each record is one line, fields are trimmed
and backslash is the escape character inside quotes. In the *spreadsheet* dialect, quotes are
escaped by doubling, quoted fields may span lines and surrounding whitespace is preserved.

The regexes use possessive quantifiers to run in linear time and constant stack at any field size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfstream.functions.text import quoted

FEED_DIALECT = {
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "true",
}
SPREADSHEET_DIALECT = {
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark's CSV reader fails on lines with more fields than this, even in PERMISSIVE mode.
_READER_MAX_FIELDS = 20480

_FEED_OPEN_QUOTE = r'[ \t]*+"[^"\\]*+(?:\\.[^"\\]*+)*+'
_FEED_FIELD = rf"(?:{_FEED_OPEN_QUOTE})?+[^,]*+"
_FEED_UNCLOSED_QUOTE = rf"(?s)\A((?:{_FEED_FIELD},)*+{_FEED_OPEN_QUOTE})(\\?)\z"
_SPREADSHEET_RECORD = r'(?:[^"\r\n]++|"[^"]*+"?|\r(?!\n))++'
_SPREADSHEET_FIELD = r',("[^"]*+(?:""[^"]*+)*+|[^,]*+)[^,]*+'


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    return F.ltrim(line, F.lit(" \t")) == ""


def split_raw_fields(line: Column) -> Column:
    """Split a feed line into raw fields, preserving quotes and whitespace."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(rf"(?s),({_FEED_FIELD})")
    )


def count_commas(text: Column) -> Column:
    """Count all commas, including those inside quotes."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(",")))


def field_count(line: Column) -> Column:
    """Count the fields in a feed line, including empty ones."""
    without_quoted = F.regexp_replace(
        F.concat(F.lit(","), line), rf"(?s),{_FEED_OPEN_QUOTE}", ","
    )
    return F.size(F.split(without_quoted, ",")) - 1


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the last field of a feed line has an unclosed quote."""
    return line.rlike(_FEED_UNCLOSED_QUOTE)


def close_quote(line: Column) -> Column:
    """Append a closing quote to a feed line if it is missing, preserving the field values."""
    return F.regexp_replace(line, _FEED_UNCLOSED_QUOTE, '$1$2$2"')


def parse_feed_line(line: Column, field_names: Sequence[str]) -> Column:
    """Parse a feed line into a struct of unquoted strings, mapped to ``field_names`` by position.

    Empty and missing fields are null, and extra fields are dropped. Malformed lines never raise.
    """
    schema = ", ".join(f"{quoted(name)} string" for name in field_names)
    line = _truncate_extra_fields(line, len(field_names))
    # Spark misparses a line that is truncated right after an opening quote or a backslash.
    line = F.when(
        line.endswith('"') | line.endswith("\\"), close_quote(line)
    ).otherwise(line)
    # Prepend a space, trimmed during parsing, so the reader does not strip a leading U+FEFF.
    return F.from_csv(F.concat(F.lit(" "), line), schema, FEED_DIALECT)


def _truncate_extra_fields(line: Column, n_fields: int) -> Column:
    """Keep the first ``n_fields`` fields of a line long enough to exceed Spark's field limit."""
    prefix_pattern = rf"(?s)\A(?:{_FEED_FIELD},){{0,{n_fields - 1}}}+{_FEED_FIELD}"
    may_overflow = F.octet_length(line) >= _READER_MAX_FIELDS
    return F.when(may_overflow, F.regexp_extract(line, prefix_pattern, 0)).otherwise(
        line
    )


def split_spreadsheet_records(content: Column) -> Column:
    """Split a spreadsheet file into records, dropping the byte order mark and empty lines."""
    body = F.regexp_replace(content, r"\A\x{FEFF}", "")
    return F.regexp_extract_all(body, F.lit(_SPREADSHEET_RECORD), 0)


def parse_spreadsheet_fields(record: Column) -> Column:
    """Parse a spreadsheet record into unquoted fields; empty fields become null."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(F.substr(field, F.lit(2)), F.lit('""'), F.lit('"'))
        return (
            F.when(field.isin("", '"'), None)
            .when(field.startswith('"'), unescaped)
            .otherwise(field)
        )

    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_SPREADSHEET_FIELD)
    )
    return F.transform(raw_fields, unquote)


def normalize_labels(labels: Column) -> Column:
    """Normalize header labels to lowercase ASCII letters and digits for matching field names."""
    return F.transform(
        labels, lambda label: F.lower(F.regexp_replace(label, "[^A-Za-z0-9]", ""))
    )
