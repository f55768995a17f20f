"""The cleaned event table, and replacing days of a stored table that were delivered again."""

from __future__ import annotations

import os
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions import day_label, event_timestamp
from shopflow.operators.spread import tasks_for
from shopflow.plans.analyses import EVENT_TS_DUCKDB
from shopflow.plans.ingest import typed_events
from shopflow.plans.store import dealt_by_day
from shopflow.schema import EVENT_COLUMNS
from shopflow.sources.csv_events import read_raw_events

EVENT_TYPES = ["view", "cart", "purchase", "remove_from_cart"]


class Cleaned(NamedTuple):
    """Rows that were kept, rejected, and merged with an equal one."""

    kept: int
    rejected: int
    merged: int


def folded_text(column: str) -> Column:
    """Text in lower case without surrounding white space; NULL if nothing is left."""
    folded = F.lower(F.regexp_replace(column, r"(?U)^\s+|\s+$", ""))
    return F.when(folded != "", folded)


def _most_frequent(kept: DataFrame, column: str) -> DataFrame:
    """The most frequent value of each product, of equally frequent ones the first."""
    counts = kept.where(F.col(column).isNotNull()).groupBy("product_id", column).count()
    best = F.min(F.struct((-F.col("count")).alias("order"), column))
    return counts.groupBy("product_id").agg(best[column].alias(f"usual_{column}"))


def clean_events(spark: SparkSession, events: DataFrame, events_path: str, rejected_path: str) -> Cleaned:
    """Write the cleaned event table to ``events_path`` and the rows it rejects to ``rejected_path``.

    Event types and brands lose surrounding white space and case. Rows are rejected for the first reason that holds:
    ``bad_time`` (unreadable), ``bad_type`` (none of the four event types), ``no_key`` (no product or user); they keep
    their original values. In the other rows, a missing brand or category code takes the product's most frequent one.
    Then equal rows become one. Earlier output is replaced.
    """
    event_type, time = folded_text("event_type"), event_timestamp(events)
    reason = (
        F.when(time.isNull(), "bad_time")
        .when(~F.coalesce(event_type.isin(EVENT_TYPES), F.lit(False)), "bad_type")
        .when(F.col("product_id").isNull() | F.col("user_id").isNull(), "no_key")
    )
    judged = events.withColumn("reason", reason)
    judged.where("reason IS NOT NULL").write.mode("overwrite").parquet(rejected_path)
    kept = judged.where("reason IS NULL").select(
        time.alias("event_time"), event_type.alias("event_type"), "product_id", "category_id", "category_code",
        folded_text("brand").alias("brand"), "price", "user_id", "user_session",
    )
    # Dealt by product once, the rows stay where they are for both joins and for merging equal ones.
    filled = kept.repartition(tasks_for(events), "product_id")
    for column in ("brand", "category_code"):
        filled = filled.join(_most_frequent(kept, column), "product_id", "left")
        filled = filled.withColumn(column, F.coalesce(column, f"usual_{column}"))
    filled.select(EVENT_COLUMNS).distinct().write.mode("overwrite").parquet(events_path)
    rejected = spark.read.parquet(rejected_path).count()
    n_kept = events.count() - rejected
    return Cleaned(n_kept, rejected, n_kept - spark.read.parquet(events_path).count())


def write_day_store(events: DataFrame, store_path: str) -> None:
    """Store typed events in one folder per UTC day of their time."""
    dated = typed_events(events).withColumn("event_date", day_label(F.col("event_time")))
    dealt_by_day(dated, "event_date").write.mode("overwrite").partitionBy("event_date").parquet(store_path)


def read_day_store(spark: SparkSession, store_path: str) -> DataFrame:
    """All events of a store written by :func:`write_day_store`."""
    return spark.read.parquet(store_path).select(EVENT_COLUMNS)


def replace_days(spark: SparkSession, store_path: str, landing_path: str, first: str, last: str) -> None:
    """Replace the days from ``first`` to ``last`` (yyyy-MM-dd) that the raw files at ``landing_path`` hold.

    Only the folders of these days are written. Days without delivered rows stay as they are, and so does all else.
    Running it again with the same files changes nothing.
    """
    delivered = typed_events(read_raw_events(spark, landing_path))
    dated = delivered.withColumn("event_date", day_label(F.col("event_time")))
    days = dated.where(F.col("event_date").between(first, last))
    writer = days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("event_date").parquet(store_path)


def clean_outputs(base: str) -> tuple[str, str]:
    """Default places of the cleaned and the rejected rows under ``base``."""
    return os.path.join(base, "events.parquet"), os.path.join(base, "rejected.parquet")


# DuckDB statement of the cleaned table over a table named shop_events.
_FOLDED = "nullif(lower(regexp_replace({0}, '^\\s+|\\s+$', '', 'g')), '')"
_USUAL = (
    "(SELECT product_id, {0} AS value FROM k WHERE {0} IS NOT NULL GROUP BY product_id, {0} "
    "QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, {0}) = 1)"
)
CLEAN_EVENTS_DUCKDB = f"""
WITH k AS (SELECT {EVENT_TS_DUCKDB} AS ts, {_FOLDED.format("event_type")} AS kind, product_id, category_id, category_code,
    {_FOLDED.format("brand")} AS brand, price, user_id, user_session FROM shop_events
  WHERE ts IS NOT NULL AND kind IN ('view', 'cart', 'purchase', 'remove_from_cart')
    AND product_id IS NOT NULL AND user_id IS NOT NULL)
SELECT DISTINCT ts, kind, k.product_id, category_id, coalesce(category_code, c.value), coalesce(brand, b.value), price,
  user_id, user_session
FROM k LEFT JOIN {_USUAL.format("category_code")} c ON c.product_id = k.product_id
  LEFT JOIN {_USUAL.format("brand")} b ON b.product_id = k.product_id
"""
