"""Continuous ingest of raw CSV event files landing in a folder.

The file source remembers which files it has read in its checkpoint and the Parquet file sink
commits each micro-batch once, so every landed file's rows are written exactly once across stops
and restarts. Files are read with the declared schema and the batch ingest's rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.plans.ingest import typed_events
from shopflow.schema import EVENT_SCHEMA
from shopflow.sources.csv_events import LINE_OPTIONS, parse_event_lines


def stream_ingest_raw_files(
    spark: SparkSession,
    landing_path: str,
    output_path: str,
    checkpoint_path: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest every CSV file that has landed under ``landing_path`` and not been ingested yet;
    returns the event table at ``output_path``."""
    reader = spark.readStream.options(**LINE_OPTIONS)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (
        typed_events(parse_event_lines(reader.text(landing_path)))
        .writeStream.format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(EVENT_SCHEMA).parquet(output_path)
