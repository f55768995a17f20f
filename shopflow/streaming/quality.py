"""Feed hygiene: drop repeated rows as they arrive, and set aside rows that arrive too late.

Both jobs measure lateness on the event time (the parsed UTC wall clock) against a watermark:
the largest event time of earlier micro-batches minus a delay. They track it themselves in a
progress table, one row per batch, because Spark's own watermark would drop late rows and these
jobs must keep every row. Event times still to come when a batch is handled are kept, but do not move it.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.functions import parse_event_time
from shopflow.schema import EVENT_COLUMNS, RAW_EVENT_SCHEMA
from shopflow.streaming.feed import read_feed


def stream_dedup_events(
    spark: SparkSession,
    feed_path: str,
    output_path: str,
    checkpoint_path: str,
    delay_seconds: int = 3 * 24 * 3600,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Publish each feed row once: a row equal to one already published (all nine columns,
    NULL equal to NULL, text exact) is dropped while its event time is within the watermark.

    The watermark is the largest event time of earlier batches minus ``delay_seconds``. Each
    batch is deduplicated within itself, then anti-joined with the rows already published whose
    event time is at or after the watermark (or who have no parseable time); a row behind the
    watermark is still published, only its comparison is limited to its own batch, so no row is
    ever lost. Rows are compared by a digest of all their columns, so of those published only the
    digests and times are read. The published table is the state: batch ``n`` writes
    ``<output>/batch=<n>`` and a progress row, both replaced if the batch is retried.
    """
    data_path = os.path.join(output_path, "rows")
    progress_path = os.path.join(output_path, "_progress")
    feed = read_feed(spark, feed_path, files_per_batch)
    stored_schema = T.StructType(
        list(RAW_EVENT_SCHEMA.fields)
        + [
            T.StructField("event_ts", T.TimestampNTZType()),
            T.StructField("digest", T.BinaryType()),
            T.StructField("batch", T.LongType()),
        ]
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        seen = _progress_before(spark, progress_path, batch_id)
        rows = batch.select(EVENT_COLUMNS).distinct()
        rows = rows.withColumn("event_ts", parse_event_time(F.col("event_time"))).withColumn("digest", _row_digest())
        if seen is not None:
            watermark = _moment(seen - dt.timedelta(seconds=delay_seconds))
            published = spark.read.schema(stored_schema).parquet(data_path).where(
                (F.col("batch") < batch_id)
                & (F.col("event_ts").isNull() | (F.col("event_ts") >= watermark))
            )
            rows = rows.join(published.select("digest"), "digest", "left_anti").select(*rows.columns)
        rows.write.mode("overwrite").parquet(os.path.join(data_path, f"batch={batch_id}"))
        _note_progress(batch, parse_event_time(F.col("event_time")), seen, progress_path, batch_id)

    query = (
        feed.writeStream.foreachBatch(publish)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    try:
        return spark.read.schema(stored_schema).parquet(data_path).select(*EVENT_COLUMNS)
    except AnalysisException:
        return spark.createDataFrame([], RAW_EVENT_SCHEMA)


def _row_digest() -> Column:
    """SHA-256 of an event row, the same for rows that are equal in all columns (NULL equal to NULL, -0.0 to 0.0)."""
    values = [
        F.when(F.col(f.name) == 0, F.lit(0.0)).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.DoubleType)
        else F.col(f.name)
        for f in RAW_EVENT_SCHEMA.fields
    ]
    return F.unhex(F.sha2(F.to_json(F.struct(*values)), 256))


_PROGRESS_SCHEMA = T.StructType(
    [T.StructField("batch", T.LongType()), T.StructField("max_event_time", T.TimestampNTZType())]
)


def _progress_before(spark: SparkSession, progress_path: str, batch: int):
    try:
        progress = spark.read.schema(_PROGRESS_SCHEMA).parquet(progress_path)
    except AnalysisException:
        return None
    # One row per processed micro-batch.
    row = progress.where(F.col("batch") < batch).agg(F.max("max_event_time")).first()
    return row[0] if row else None


def _moment(value: dt.datetime) -> Column:
    """A wall-clock time as a TIMESTAMP_NTZ literal, the same in every session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast(T.TimestampNTZType())


def _note_progress(batch: DataFrame, event_ts: Column, seen, progress_path: str, batch_id: int) -> None:
    """Record the largest event time up to this batch, leaving out times later than now."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    newest = batch.agg(F.max(F.when(event_ts <= _moment(now), event_ts))).first()[0]
    latest = max([t for t in (seen, newest) if t is not None], default=None)
    progress = batch.sparkSession.createDataFrame([(batch_id, latest)], _PROGRESS_SCHEMA)
    progress.coalesce(1).write.mode("overwrite").parquet(os.path.join(progress_path, f"part={batch_id}"))


def stream_late_event_audit(
    spark: SparkSession,
    feed_path: str,
    output_path: str,
    checkpoint_path: str,
    delay_seconds: int = 2 * 3600,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Split the feed into on-time rows and rows whose event time is already behind the
    watermark (largest event time of earlier batches minus ``delay_seconds``) when they arrive.

    Late rows are kept, not dropped: they go to ``<output>/late`` with the watermark they missed
    and their batch (the ``batch=<id>`` folder); all other rows (including those without a parseable time) go to
    ``<output>/on_time``. Each batch writes its own folders and one progress row, all replaced if
    the batch is retried, so a restart neither loses nor repeats rows. Returns ``(batch,
    late_rows, on_time_rows)`` per batch.
    """
    late_path = os.path.join(output_path, "late")
    on_time_path = os.path.join(output_path, "on_time")
    progress_path = os.path.join(output_path, "_progress")
    feed = read_feed(spark, feed_path, files_per_batch).withColumn(
        "event_ts", parse_event_time(F.col("event_time"))
    )

    def split(batch: DataFrame, batch_id: int) -> None:
        seen = _progress_before(spark, progress_path, batch_id)
        if seen is None:
            watermark = F.lit(None).cast(T.TimestampNTZType())
        else:
            watermark = _moment(seen - dt.timedelta(seconds=delay_seconds))
        marked = batch.withColumn("watermark", watermark)
        is_late = F.coalesce(F.col("event_ts") < F.col("watermark"), F.lit(False))
        marked.where(is_late).write.mode("overwrite").parquet(os.path.join(late_path, f"batch={batch_id}"))
        marked.where(~is_late).drop("watermark").write.mode("overwrite").parquet(
            os.path.join(on_time_path, f"batch={batch_id}")
        )
        _note_progress(batch, F.col("event_ts"), seen, progress_path, batch_id)

    query = (
        feed.writeStream.foreachBatch(split)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    late = _read_parts(spark, late_path, "late_rows")
    on_time = _read_parts(spark, on_time_path, "on_time_rows")
    return on_time.join(late, "batch", "full_outer").na.fill(0).select("batch", "late_rows", "on_time_rows")


def _read_parts(spark: SparkSession, path: str, name: str) -> DataFrame:
    schema = T.StructType(
        list(RAW_EVENT_SCHEMA.fields)
        + [T.StructField("event_ts", T.TimestampNTZType()), T.StructField("batch", T.LongType())]
    )
    try:
        rows = spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], f"batch BIGINT, {name} BIGINT")
    return rows.groupBy("batch").agg(F.count(F.lit(1)).alias(name))


def read_late_rows(spark: SparkSession, output_path: str) -> DataFrame:
    """The rows set aside as late, with the watermark they missed and their batch."""
    return spark.read.parquet(os.path.join(output_path, "late"))
