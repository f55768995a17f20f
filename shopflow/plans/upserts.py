"""Tables kept current by batches of events: daily purchases and user profiles.

Each batch is aggregated first (one row per day or per user) and stored in a folder of its own, named after the batch.
A batch that comes again replaces its own folder, so it counts once, also after a stop half-way. The current table is
the aggregate over the folders of all batches; the event history is never read again.
"""

from __future__ import annotations

import os
from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions import day_label, event_timestamp
from shopflow.plans.analyses import EVENT_TS_DUCKDB

DAILY_PURCHASES_SCHEMA = "event_date STRING, purchase_count BIGINT"
PROFILE_SCHEMA = "user_id BIGINT, first_seen TIMESTAMP_NTZ, last_seen TIMESTAMP_NTZ, events BIGINT, purchases BIGINT"


def _store_batch(table_path: str, batch_id: str, rows: DataFrame) -> None:
    rows.write.mode("overwrite").parquet(os.path.join(table_path, f"batch={quote(batch_id, safe='')}"))


def _read_batches(spark: SparkSession, table_path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(table_path)
    except AnalysisException:  # no batch yet
        return spark.createDataFrame([], schema)


def daily_purchases_of(batch: DataFrame) -> DataFrame:
    """Purchases per UTC day of one batch (NULL day for unparseable times)."""
    rows = batch.where(F.col("event_type") == "purchase")
    return rows.groupBy(day_label(event_timestamp(batch)).alias("event_date")).agg(
        F.count(F.lit(1)).alias("purchase_count")
    )


def upsert_daily_purchases(table_path: str, batch_id: str, batch: DataFrame) -> None:
    """Count one batch's purchases per day, in place of what the same batch held before."""
    _store_batch(table_path, batch_id, daily_purchases_of(batch))


def read_daily_purchases(spark: SparkSession, table_path: str) -> DataFrame:
    """``(event_date, purchase_count)`` over all batches."""
    batches = _read_batches(spark, table_path, DAILY_PURCHASES_SCHEMA)
    return batches.groupBy("event_date").agg(F.sum("purchase_count").alias("purchase_count"))


def profiles_of(batch: DataFrame) -> DataFrame:
    """One profile row per user of a batch: first and last event time, events and purchases."""
    ts = event_timestamp(batch)
    rows = batch.where(F.col("user_id").isNotNull() & ts.isNotNull()).select(
        "user_id", ts.alias("ts"), "event_type"
    )
    return rows.groupBy("user_id").agg(
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("event_type") == "purchase", 1)).alias("purchases"),
    )


def upsert_user_profiles(table_path: str, batch_id: str, batch: DataFrame) -> None:
    """Take one batch of events into the user profiles, in place of what the same batch held before."""
    _store_batch(table_path, batch_id, profiles_of(batch))


def read_user_profiles(spark: SparkSession, table_path: str) -> DataFrame:
    """One profile per user over all batches."""
    return _read_batches(spark, table_path, PROFILE_SCHEMA).groupBy("user_id").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("events").alias("events"),
        F.sum("purchases").alias("purchases"),
    )


# DuckDB statement of the profile table after all batches, over a table named shop_events.
PROFILES_FROM_ALL_EVENTS_DUCKDB = f"""
SELECT user_id, min({EVENT_TS_DUCKDB}) AS first_seen, max({EVENT_TS_DUCKDB}) AS last_seen, count(*) AS events,
  count(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM shop_events WHERE user_id IS NOT NULL AND {EVENT_TS_DUCKDB} IS NOT NULL GROUP BY 1
"""
