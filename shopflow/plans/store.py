"""Rewriting the event table: evenly filled files, or one partition folder per event day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.functions import day_label, event_timestamp
from shopflow.operators.spread import tasks_for
from shopflow.plans.analyses import EVENT_DAY_DUCKDB
from shopflow.sources.tables import fresh_run_dir


def rebalance_event_store(
    spark: SparkSession, events: DataFrame, output_path: str, num_files: int = 16
) -> DataFrame:
    """Rewrite ``events`` into ``num_files`` Parquet files of near-equal row counts.

    A round-robin repartition spreads rows evenly whatever their keys; the output is replaced. As one task writes a
    file, a larger table is first dealt to several pieces for each file. These are stored column by column in the
    shared checkpoint folder, so a task reads several times fewer bytes than if it fetched its rows from a shuffle.
    Returns the rewritten table read back (same multiset of rows).
    """
    pieces_per_file = -(-tasks_for(events, least=num_files) // num_files)
    if pieces_per_file == 1:
        spread_out = events.repartition(num_files)
    else:
        spread_out = _even_pieces(spark, events, num_files * pieces_per_file).coalesce(num_files)
    spread_out.write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def _even_pieces(spark: SparkSession, events: DataFrame, num_pieces: int) -> DataFrame:
    """``events`` stored anew and read in ``num_pieces`` parts that hold about the same number of rows each."""
    staged = fresh_run_dir(spark, "event-pieces")
    events.repartition(num_pieces).write.parquet(staged)
    # Opening a file counts as much as a full part here, so each file is a part of its own. The setting is kept to a
    # session of its own.
    reader = spark.newSession()
    reader.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    reader.conf.set("spark.sql.files.openCostInBytes", "1g")
    return reader.read.schema(events.schema).parquet(staged)


def dealt_by_day(dated: DataFrame, day: str, num_tasks: int | None = None) -> DataFrame:
    """``dated`` range-partitioned on (``day``, row hash), to be written in one folder per day.

    A day holding a large share of the data spans many tasks, small days share one, and each task writes files for one
    or two days. Writers sort a task's rows by folder, so by default there are more tasks the more rows there are.
    """
    spread = F.xxhash64(*[F.col(c) for c in dated.columns if c != day])
    n = num_tasks or tasks_for(dated, least=max(1, dated.rdd.getNumPartitions()))
    return dated.repartitionByRange(n, F.col(day).asc_nulls_first(), spread)


def write_events_by_day(
    spark: SparkSession, events: DataFrame, output_path: str, num_files: int | None = None
) -> DataFrame:
    """Store ``events`` partitioned by ``event_date`` (UTC day of the time text, NULL when the
    text does not parse, stored in Spark's default partition) and return ``(event_date, rows)``
    per stored partition.

    ``num_files`` tasks write the rows (see :func:`dealt_by_day`). The whole store is replaced. Day filters on the
    stored table prune other days' folders.
    """
    dated = events.withColumn("event_date", day_label(event_timestamp(events)))
    dealt_by_day(dated, "event_date", num_files).write.mode("overwrite").partitionBy("event_date").parquet(output_path)
    stored_schema = T.StructType(
        list(events.schema.fields) + [T.StructField("event_date", T.StringType())]
    )
    stored = spark.read.schema(stored_schema).parquet(output_path)
    return stored.groupBy("event_date").agg(F.count(F.lit(1)).alias("rows"))


# DuckDB statements of the same results over a table named shop_events, used in tests.
ALL_EVENT_ROWS_DUCKDB = """
SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session
FROM shop_events
"""
ROWS_PER_EVENT_DAY_DUCKDB = f"""
SELECT {EVENT_DAY_DUCKDB} AS event_date, count(*) AS rows FROM shop_events GROUP BY 1
"""
