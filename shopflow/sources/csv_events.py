"""Raw event files: typed CSV scans and numbered text lines.

Each exported file is a CSV whose first line is a header, whatever it says. Files are read as text lines, so
that a blank first line is the header too and a line of spaces is a row; blank lines yield nothing.
Lines end at a line feed, with or without a carriage return before it.
Fields bind by position under the declared schema. Spark's permissive CSV parser gives the export's rules: an
empty or ``""`` field is NULL, a field that is not a number for a BIGINT or DOUBLE column is NULL
in that field only, short rows are padded with NULL and long rows cut, ``NaN`` is NaN, and the
text ``NULL`` stays text.

Gzip files cannot be split, so one file is decoded by one task; land many files (a folder or a
glob) to read in parallel.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions.csv_line import strip_trailing_cr
from shopflow.schema import RAW_EVENT_SCHEMA

CSV_OPTIONS = {
    "mode": "PERMISSIVE",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
LINE_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}


def without_first_lines(lines: DataFrame) -> DataFrame:
    """``(file_path, line)`` of a text scan, batch or streaming, without line 1 of each file.

    A task reads the lines of a file split in order, so line 1 is where a split at offset 0 begins.
    """

    def later_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_path, last_start = None, -1
        for batch in batches:
            if not batch.num_rows:
                continue
            path = batch.column(0).to_numpy(zero_copy_only=False)
            start = batch.column(1).to_numpy()
            new_path = path != np.concatenate((np.array([last_path], object), path[:-1]))
            new_start = start != np.concatenate(([last_start], start[:-1]))
            first = (start == 0) & (new_path | new_start)
            last_path, last_start = path[-1], start[-1]
            yield batch.select([0, 2]).filter(pa.array(~first.astype(bool)))

    placed = lines.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        strip_trailing_cr(F.col("value")).alias("line"),
    )
    return placed.mapInArrow(later_lines, "file_path string, line string")


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """The raw event columns of a text scan of event files, and ``file_path``, the URI of each row's file."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_EVENT_SCHEMA)
    rows = without_first_lines(lines).where(F.col("line") != "")
    return rows.select(F.from_csv("line", schema, CSV_OPTIONS).alias("event"), "file_path").select(
        "event.*", "file_path"
    )


def read_raw_events(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Typed scan of raw event CSV files (plain or gzip) at ``path``: a file, folder or glob.

    ``event_time`` stays text; see :func:`shopflow.plans.ingest.typed_events`.
    """
    return parse_event_lines(spark.read.options(**LINE_OPTIONS).text(path)).drop("file_path")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file_path, line_no, line)`` for every text line of the files under ``path``.

    The one carriage return that may end a line is removed. Line numbers are exact and 1-based
    per file, also when a plain-text file is split over several tasks: rows of one file split
    get consecutive ids from ``monotonically_increasing_id``, and a small per-split table
    (one row per split) supplies how many lines earlier splits of the same file hold.
    """
    lines = spark.read.options(**LINE_OPTIONS).text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("_id"),
        strip_trailing_cr(F.col("value")).alias("line"),
    )
    splits = lines.groupBy("file_path", "block_start").agg(
        F.min("_id").alias("_first_id"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return lines.join(splits, ["file_path", "block_start"]).select(
        "file_path",
        (F.col("_before") + F.col("_id") - F.col("_first_id") + 1).alias("line_no"),
        "line",
    )


def relative_name(file_path: Column, root: str) -> Column:
    """Path of a scanned file, given as its URI, relative to the scanned ``root``.

    ``root`` may be relative, hold ``./`` or end with a slash; a glob counts from its last plain folder, and a
    single file has its own name. A file outside ``root`` is an error.
    """
    spark = SparkSession.active()
    plain = re.match(r"[^*?\[{]*", root)[0]
    if plain != root:
        plain = plain[: plain.rfind("/") + 1] or "."
    path = spark._jvm.org.apache.hadoop.fs.Path(plain)
    files = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    folder = files.makeQualified(path).toUri().getPath().rstrip("/")
    # A plus sign is itself in a URI's path.
    decoded = F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B")))
    decoded = F.regexp_replace(decoded, "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    return (
        F.when(decoded.startswith(folder + "/"), F.substring(decoded, len(folder) + 2, 1 << 30))
        .when(decoded == folder, F.lit(folder.rsplit("/", 1)[-1]))
        .otherwise(F.raise_error(F.concat(decoded, F.lit(f" is not inside {folder}"))))
    )
