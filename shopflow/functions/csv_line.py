"""Splitting one CSV line into fields with built-in expressions.

Fields follow RFC 4180 quoting: a field starting with ``"`` runs to the matching closing quote,
commas inside it stay in the field and ``""`` stands for one quote. The line is prefixed with a
comma so that every field match starts with one; a match is never empty, which keeps leading
empty fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD_PATTERN = r',("(?:[^"]|"")*+"|[^,]*+)'
BOM = "\ufeff"  # byte-order mark some exporters put before the header


def strip_trailing_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def raw_csv_fields(line: Column) -> Column:
    """ARRAY<STRING> of the line's fields as written (quotes still on quoted fields)."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1)


def unquote_field(field: Column) -> Column:
    """A field's value: outer quotes removed and ``""`` turned into ``"`` for quoted fields."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)


def csv_fields(line: Column) -> Column:
    """ARRAY<STRING> of field values of one CSV line."""
    return F.transform(raw_csv_fields(line), unquote_field)
