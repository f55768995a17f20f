"""Incremental ingest: each landed raw file is ingested exactly once, over any number of runs.

A run lists the landed CSV files, drops those whose name is already in the ingested-files log,
ingests the rest into a new batch folder (``batch_id=<id>``) of the event table and only then
appends the files' names with the batch id to the log. A run stopped before its log rows are
written leaves an uncommitted batch folder that readers ignore; the next run ingests those files
again into a new batch. Rows of committed batches are never rewritten, and a file name that
lands again later is skipped.
"""

from __future__ import annotations

import os
import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.functions import parse_event_time
from shopflow.plans.ingest import check_output_location
from shopflow.schema import EVENT_COLUMNS, EVENT_SCHEMA
from shopflow.sources.csv_events import LINE_OPTIONS, parse_event_lines, relative_name

INGESTED_LOG_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("batch_id", T.StringType())]
)
TABLE_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType())]
    + list(EVENT_SCHEMA.fields)
    + [T.StructField("batch_id", T.StringType())]
)


def _paths(table_path: str) -> tuple[str, str]:
    return os.path.join(table_path, "data"), os.path.join(table_path, "_ingested_files")


def ingested_files(spark: SparkSession, table_path: str) -> DataFrame:
    """``(file_name, batch_id)`` of every committed file."""
    _, log_path = _paths(table_path)
    try:
        return spark.read.schema(INGESTED_LOG_SCHEMA).parquet(log_path)
    except AnalysisException:
        return spark.createDataFrame([], INGESTED_LOG_SCHEMA)


def landed_files(spark: SparkSession, landing_path: str) -> DataFrame:
    """``(path, file_name)`` of the CSV files under ``landing_path`` (contents are not read)."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv*")
        .load(landing_path)
    )
    return files.select("path", relative_name(F.col("_metadata.file_path"), landing_path).alias("file_name"))


def ingest_new_files(spark: SparkSession, landing_path: str, table_path: str) -> int:
    """Ingest the landed files not yet ingested; returns how many files this run committed."""
    check_output_location(landing_path, table_path)
    data_path, log_path = _paths(table_path)
    new = landed_files(spark, landing_path).join(
        ingested_files(spark, table_path), "file_name", "left_anti"
    )
    # One row per landed file: file names, not event rows.
    todo = new.select("path", "file_name").collect()
    if not todo:
        return 0
    batch_id = uuid.uuid4().hex
    # Readers take paths as patterns; each of these names one file.
    names = [re.sub(r"([\\*?\[\]{}])", r"\\\1", r.path) for r in todo]
    raw = parse_event_lines(spark.read.options(**LINE_OPTIONS).text(names))
    out = raw.select(
        relative_name(F.col("file_path"), landing_path).alias("file_name"),
        parse_event_time(F.col("event_time")).alias("event_time"),
        *EVENT_COLUMNS[1:],
    )
    out.write.mode("overwrite").parquet(os.path.join(data_path, f"batch_id={batch_id}"))
    log = spark.createDataFrame([(r.file_name, batch_id) for r in todo], INGESTED_LOG_SCHEMA)
    log.coalesce(1).write.mode("append").parquet(log_path)
    return len(todo)


def read_ingested_events(spark: SparkSession, table_path: str) -> DataFrame:
    """The event table: rows of committed batches only, with their source ``file_name``."""
    data_path, _ = _paths(table_path)
    committed = ingested_files(spark, table_path).select("batch_id").distinct()
    try:
        data = spark.read.schema(TABLE_SCHEMA).parquet(data_path)
    except AnalysisException:
        return spark.createDataFrame([], TABLE_SCHEMA).drop("batch_id")
    return data.join(committed, "batch_id", "left_semi").drop("batch_id")
