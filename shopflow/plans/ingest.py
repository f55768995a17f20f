"""Ingest: raw CSV event files to the typed Parquet event table.

The job reads with the declared schema, parses ``event_time`` into a UTC wall-clock
TIMESTAMP_NTZ (so the stored table means the same in every session time zone), optionally
rebalances into ``num_partitions`` files, replaces the output and counts what was written by
reading it back. The output may not be the input folder or lie inside it, because replacing it
would delete the input.
"""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions import parse_event_time
from shopflow.schema import EVENT_COLUMNS
from shopflow.sources.csv_events import read_raw_events


def typed_events(raw: DataFrame) -> DataFrame:
    """The nine event columns with ``event_time`` text parsed (NULL when not exact)."""
    return raw.select(
        parse_event_time(F.col("event_time")).alias("event_time"), *EVENT_COLUMNS[1:]
    )


def _local_path(path: str) -> str:
    parsed = urlparse(path)
    if parsed.scheme in ("", "file"):
        return os.path.abspath(parsed.path if parsed.scheme else path)
    return f"{parsed.scheme}://{parsed.netloc}{os.path.normpath(parsed.path)}"


def check_output_location(input_path: str, output_path: str) -> None:
    """Refuse an output equal to the input or inside it (overwrite would destroy the input)."""
    src = _local_path(input_path).rstrip("/")
    dst = _local_path(output_path).rstrip("/")
    if dst == src or dst.startswith(src + "/"):
        raise ValueError(f"output {output_path!r} equals or lies inside input {input_path!r}")


def ingest(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    num_partitions: int | None = None,
) -> int:
    """Ingest the raw CSV files at ``input_path`` into Parquet at ``output_path``.

    With ``num_partitions`` the rows are rebalanced round-robin into that many output files.
    By default the scan's own splits are kept (no shuffle); set it for a few large gzip files, which
    cannot be split. Returns the number of rows written.
    """
    check_output_location(input_path, output_path)
    raw = read_raw_events(spark, input_path)
    if num_partitions is not None:
        # Rebalance before parsing so that the parsing runs on all partitions.
        raw = raw.repartition(num_partitions)
    typed_events(raw).write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path).count()
