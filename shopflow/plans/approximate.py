"""Approximate and sampled estimates: sketches that answer in one pass with bounded error.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``), exact for small groups and within
5% of the exact count for large ones with overwhelming probability; the sketch merges across partitions, so a hot day or product costs one sketch per partition.
Quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``), which returns values that
occur in the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions import day_label, event_timestamp
from shopflow.plans.activity import timed_groups

SKETCH_BITS = 14  # relative error about 0.6 percent, and exact for small groups
QUANTILE_ACCURACY = 10_000  # rank error at most n / accuracy


def approx_daily_unique_users(events: DataFrame) -> DataFrame:
    """``(event_date, approx_users)``: estimated distinct users per UTC day."""
    rows = events.where(F.col("user_id").isNotNull()).withColumn("ts", event_timestamp(events))
    per_day = rows.groupBy(day_label(F.col("ts")).alias("event_date")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS))).cast("double").alias("approx_users"),
        F.count("ts").alias("_timed"),
    )
    return timed_groups(per_day)


def approx_distinct_buyers_per_product(events: DataFrame) -> DataFrame:
    """``(product_id, approx_buyers)``: estimated distinct purchasers per product."""
    rows = events.where(
        (F.col("event_type") == "purchase")
        & F.col("product_id").isNotNull()
        & F.col("user_id").isNotNull()
    )
    return rows.groupBy("product_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS))).cast("double").alias("approx_buyers")
    )


def heavy_hitter_products(events: DataFrame, share: float = 0.01) -> DataFrame:
    """``(product_id, est_events)`` for products holding at least ``share`` of product rows.

    One aggregation pass: per-partition partial counts are merged per product, and the total
    comes from the same partial counts, so the reported counts are exact (zero error) and every
    product at or above the threshold is reported.
    """
    counts = events.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    total = counts.agg(F.sum("n").alias("total"))
    return (
        counts.crossJoin(F.broadcast(total))
        .where(F.col("n") >= F.lit(share) * F.col("total"))
        .select("product_id", F.col("n").cast("double").alias("est_events"))
    )


def approx_price_quantiles_by_category(events: DataFrame) -> DataFrame:
    """``(category_code, p50, p90, p99)`` of observed prices per category code."""
    rows = events.where(
        F.col("category_code").isNotNull() & F.col("price").isNotNull() & ~F.isnan("price")
    )
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return rows.groupBy("category_code").agg(q.alias("q")).select(
        "category_code",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def sampled_activity_estimate(events: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """``(event_type, sampled_rows, est_count)`` from a Bernoulli row sample of ``fraction``.

    Each row is kept or not by a hash of the seed and its place in its file, so the same seed and
    files give the same sample however the scan is split. ``events`` must be read from files.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    drawn = F.pmod(place, F.lit(1 << 30)) < F.lit(fraction * (1 << 30))
    sample = events.where(drawn).select("event_type")
    return sample.groupBy("event_type").agg(F.count(F.lit(1)).alias("sampled_rows")).withColumn(
        "est_count", F.col("sampled_rows") / F.lit(fraction)
    )
