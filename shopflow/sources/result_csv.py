"""Headed CSV files of analysis results, written in result order with text kept exactly.

Spark's CSV writer trims surrounding white space and escapes quotes with a backslash by default;
both are switched off here so that leading and trailing spaces, commas and quotes survive
(RFC 4180 quoting: ``"`` quotes, ``""`` escapes). NULL is written as an empty field and the empty
string as ``""``; reading back keeps them apart (see :data:`_NULL_MARKER`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# An unquoted empty field reads as NULL and a quoted empty field as the empty string only when
# the reader's nullValue is something other than the empty string. This control character
# stands in for it; a field whose whole text is U+0001 would read back as NULL.
_NULL_MARKER = "\u0001"

_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": _NULL_MARKER,
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def write_result_csv(result: DataFrame, path: str, single_file: bool = True) -> None:
    """Write ``result`` as headed CSV at ``path``, replacing earlier output.

    With ``single_file`` the rows go to one part file in result order; coalescing keeps the
    order of a sorted result because partitions are concatenated in index order. Use it for
    bounded results (top-k lists, per-day or per-type tables). Otherwise each partition writes
    its own part file, still in order of part number.
    """
    out = result.coalesce(1) if single_file else result
    out.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)


def read_result_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a result written by :func:`write_result_csv` back under ``schema``."""
    return spark.read.schema(schema).options(**_READ_OPTIONS).csv(path)
