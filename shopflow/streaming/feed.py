"""Continuously maintained analyses of the event feed (a folder receiving Parquet files).

Counts per event type and per day run in complete output mode: the state holds one row per group
and each micro-batch replaces the published table. Results with many groups (hourly rankings, visits)
are kept by day, and a micro-batch replaces only the days it touches. Late rows update what is
already published; nothing is dropped for lateness. Re-running a micro-batch after a failure writes
the same rows again, so publishing is idempotent.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.functions import day_label, parse_event_time, seconds_between
from shopflow.operators.ranking import top_k_per_group
from shopflow.plans.sequences import GAP_SECONDS
from shopflow.schema import RAW_EVENT_SCHEMA


TOP_PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("window_end", T.TimestampNTZType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("purchases", T.LongType()),
    ]
)
VISITS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("visit_start", T.TimestampNTZType()),
        T.StructField("visit_end", T.TimestampNTZType()),
        T.StructField("events", T.LongType()),
    ]
)


def read_feed(spark: SparkSession, feed_path: str, files_per_batch: int | None = None) -> DataFrame:
    """The event feed as a stream: Parquet files landing in ``feed_path``, oldest first.

    ``files_per_batch`` caps the files per micro-batch; by default each trigger takes every
    file that has landed.
    """
    reader = spark.readStream.schema(RAW_EVENT_SCHEMA)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(feed_path)


def _publish(output_path: str):
    def write(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(output_path)

    return write


def _run(stream: DataFrame, publish, checkpoint_path: str, mode: str = "complete") -> None:
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_activity_counts(
    spark: SparkSession, feed_path: str, output_path: str, checkpoint_path: str, files_per_batch: int | None = None
) -> DataFrame:
    """``(event_type, event_count)`` over all rows seen so far, republished after every batch."""
    counts = read_feed(spark, feed_path, files_per_batch).groupBy("event_type").agg(
        F.count(F.lit(1)).alias("event_count")
    )
    _run(counts, _publish(output_path), checkpoint_path)
    return spark.read.parquet(output_path)


def stream_daily_purchase_trend(
    spark: SparkSession, feed_path: str, output_path: str, checkpoint_path: str, files_per_batch: int | None = None
) -> DataFrame:
    """``(event_date, purchase_count)`` per UTC day (NULL day for unparseable times); late
    rows update days already published."""
    feed = read_feed(spark, feed_path, files_per_batch)
    per_day = (
        feed.where(F.col("event_type") == "purchase")
        .groupBy(F.to_date(parse_event_time(F.col("event_time"))).alias("day"))
        .agg(F.count(F.lit(1)).alias("purchase_count"))
    )

    def publish(batch: DataFrame, _epoch: int) -> None:
        batch.select(day_label(F.col("day")).alias("event_date"), "purchase_count").write.mode(
            "overwrite"
        ).parquet(output_path)

    _run(per_day, publish, checkpoint_path)
    return spark.read.parquet(output_path)


def _keep_days_current(
    feed: DataFrame,
    counts_of: Callable[[DataFrame], DataFrame],
    result_of: Callable[[DataFrame], DataFrame],
    output_path: str,
    checkpoint_path: str,
) -> None:
    """Keeps a table partitioned by ``day`` equal to ``result_of`` the counts of all batches.

    ``counts_of`` a batch are stored by day in ``<checkpoint>/counts/batch=<n>``. Then only the days that the batch
    touches are derived again, from the counts of all batches, and replaced in the output. So the work of a batch
    doesn't grow with the history, late rows count however late they are, and a retried batch replaces its own counts.
    """
    counts_path = os.path.join(checkpoint_path, "counts")

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark, counts = batch.sparkSession, counts_of(batch)
        batch_path = os.path.join(counts_path, f"batch={batch_id}")
        counts.repartition("day").write.mode("overwrite").partitionBy("day").parquet(batch_path)
        days = [day for (day,) in spark.read.schema(counts.schema).parquet(batch_path).select("day").distinct().collect()]
        stored = spark.read.schema(counts.schema).parquet(counts_path).where(F.col("day").isin(days))
        result = result_of(stored).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        result.partitionBy("day").parquet(output_path)

    _run(feed, publish, os.path.join(checkpoint_path, "progress"), "append")


def stream_hourly_top_products(
    spark: SparkSession,
    feed_path: str,
    output_path: str,
    checkpoint_path: str,
    k: int = 3,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Top ``k`` purchased products per UTC hour window, ties by product id.

    Purchases are counted per hour and product in each batch; late rows always count. A batch ranks only the days anew
    that it has purchases of.
    """

    def purchases_of(batch: DataFrame) -> DataFrame:
        ts = parse_event_time(F.col("event_time"))
        is_counted = (F.col("event_type") == "purchase") & F.col("product_id").isNotNull() & ts.isNotNull()
        hour = F.timestamp_add("HOUR", F.hour(ts), F.to_date(ts).cast(T.TimestampNTZType()))
        keys = [day_label(ts).alias("day"), hour.alias("window_start"), "product_id"]
        return batch.where(is_counted).groupBy(*keys).agg(F.count(F.lit(1)).alias("purchases"))

    def ranked(counts: DataFrame) -> DataFrame:
        counts = counts.groupBy("day", "window_start", "product_id").agg(F.sum("purchases").alias("purchases"))
        top = top_k_per_group(counts, ["day", "window_start"], "purchases", "product_id", k)
        end = F.timestamp_add("HOUR", F.lit(1), F.col("window_start"))
        return top.withColumn("window_end", end).withColumn("rank", F.col("rank").cast("int"))

    _keep_days_current(read_feed(spark, feed_path, files_per_batch), purchases_of, ranked, output_path, checkpoint_path)
    return spark.read.schema(TOP_PRODUCTS_SCHEMA).parquet(output_path).select(*TOP_PRODUCTS_SCHEMA.names)


def _merged_visits(parts: DataFrame, keys: list[str], gap_seconds: int) -> DataFrame:
    """Visits put together from parts that overlap or lie at most ``gap_seconds`` apart."""
    in_order = Window.partitionBy(*keys).orderBy("visit_start", "visit_end")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    pause = seconds_between(F.max("visit_end").over(earlier), F.col("visit_start"))
    parts = parts.withColumn("is_new", F.coalesce(pause > gap_seconds, F.lit(True)).cast("int"))
    parts = parts.withColumn("visit", F.sum("is_new").over(in_order))
    return parts.groupBy(*keys, "visit").agg(
        F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"), F.sum("events").alias("events")
    ).drop("visit")


def stream_session_windows(
    spark: SparkSession,
    feed_path: str,
    output_path: str,
    checkpoint_path: str,
    gap_seconds: int = GAP_SECONDS,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Visits per user from event times with an inactivity gap (events exactly the gap apart share a visit).

    The published table holds the visits within each day; a batch replaces the days that it touches, so late rows can
    extend or merge visits. :func:`read_visits` joins those that go on past midnight. Times are whole seconds and
    equal times are counted first, so one user has at most 86,400 rows in a day, however busy. Each batch is stored as
    the visits that its own events make; these are put together with those of other batches, not the events again.
    """

    def visits_in(batch: DataFrame) -> DataFrame:
        ts = parse_event_time(F.col("event_time"))
        keys = [day_label(ts).alias("day"), "user_id", ts.alias("ts")]
        times = batch.where(F.col("user_id").isNotNull() & ts.isNotNull()).groupBy(*keys).agg(
            F.count(F.lit(1)).alias("events")
        )
        return merged(times.withColumn("visit_end", F.col("ts")).withColumnRenamed("ts", "visit_start"))

    def merged(parts: DataFrame) -> DataFrame:
        return _merged_visits(parts, ["day", "user_id"], gap_seconds)

    _keep_days_current(read_feed(spark, feed_path, files_per_batch), visits_in, merged, output_path, checkpoint_path)
    return read_visits(spark, output_path, gap_seconds)


def read_visits(spark: SparkSession, output_path: str, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """The visits published by :func:`stream_session_windows`, whole across midnight."""
    parts = spark.read.schema(VISITS_SCHEMA).parquet(output_path)
    return _merged_visits(parts, ["user_id"], gap_seconds).select(*VISITS_SCHEMA.names)


# DuckDB statements of the final results over a table named shop_events, used in tests.
HOURLY_TOP_PURCHASED_DUCKDB = """
WITH p AS (SELECT date_trunc('hour', try_strptime(left(event_time, 19), '%Y-%m-%d %H:%M:%S')) AS window_start,
             product_id FROM shop_events
           WHERE event_type = 'purchase' AND product_id IS NOT NULL
             AND regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC')
             AND try_strptime(left(event_time, 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL),
     c AS (SELECT window_start, product_id, count(*) AS purchases FROM p GROUP BY 1, 2)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, CAST(rank AS INTEGER) AS rank, product_id, purchases
FROM (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY purchases DESC, product_id) AS rank FROM c)
WHERE rank <= 3
"""
