"""Order-dependent analyses: visits rebuilt from gaps, price periods and product transitions.

All three use the bucketed scans of :mod:`shopflow.operators.sequence`, so a user, product or
visit with a very large share of the rows is still processed by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions import event_timestamp, seconds_between
from shopflow.plans.analyses import EVENT_TS_DUCKDB as _TS
from shopflow.operators.sequence import ordered_segments

GAP_SECONDS = 30 * 60


def _hour_bucket(ts_col: str = "ts") -> Column:
    return F.date_trunc("hour", F.col(ts_col))


def sessionize_by_gap(events: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """``(user_id, visit_no, visit_start, visit_end, events)``: visits per user, a new one
    starting after more than ``gap_seconds`` without events (exactly the gap continues)."""
    ts = event_timestamp(events)
    # Rows without a parseable time are dropped inside the ordered scan (see its notes).
    rows = events.where(F.col("user_id").isNotNull()).select("user_id", ts.alias("ts"))
    # Equal times always share a visit: the scan works on one row per (user, time) with a count.
    numbered = ordered_segments(
        rows,
        keys=["user_id"],
        order=["ts"],
        bucket=_hour_bucket(),
        is_start=lambda prev, cur: prev("ts").isNull()
        | (seconds_between(prev("ts"), cur("ts")) > gap_seconds),
        number_col="visit_no",
    )
    return numbered.groupBy("user_id", "visit_no").agg(
        F.min("ts").alias("visit_start"),
        F.max("ts").alias("visit_end"),
        F.sum("n").cast("bigint").alias("events"),
    ).select("user_id", F.col("visit_no").cast("int"), "visit_start", "visit_end", "events")


def price_change_history(events: DataFrame) -> DataFrame:
    """``(product_id, valid_from, price, valid_to, observations)``: maximal runs of equal
    price per product in (time, price) order; ``valid_to`` is the next run's start."""
    ts = event_timestamp(events)
    rows = events.where(F.col("product_id").isNotNull() & F.col("price").isNotNull()).select(
        "product_id", ts.alias("ts"), "price"
    )
    numbered = ordered_segments(
        rows,
        keys=["product_id"],
        order=["ts", "price"],
        carry=["ts", "price"],
        bucket=_hour_bucket(),
        is_start=lambda prev, cur: prev("price").isNull() | (cur("price") != prev("price")),
        number_col="period",
        next_prefix="next_",
    )
    # A period ends where the next row has another price; that row's time closes it. The last
    # period of a product has no next row, so its valid_to stays NULL.
    ends = F.col("next_price").isNotNull() & (F.col("next_price") != F.col("price"))
    periods = numbered.groupBy("product_id", "period").agg(
        F.min("ts").alias("valid_from"),
        F.max("price").alias("price"),
        F.max(F.when(ends, F.col("next_ts"))).alias("valid_to"),
        F.sum("n").cast("bigint").alias("observations"),
    )
    return periods.select("product_id", "valid_from", "price", "valid_to", "observations")


def product_next_view_transitions(events: DataFrame) -> DataFrame:
    """``(from_product, to_product, transitions)``: consecutive different products within a
    visit, over the visit's distinct (time, product) pairs in (time, product) order."""
    ts = event_timestamp(events)
    rows = events.where(F.col("user_session").isNotNull() & F.col("product_id").isNotNull()).select(
        "user_session", ts.alias("ts"), "product_id"
    )
    steps = ordered_segments(
        rows,
        keys=["user_session"],
        order=["ts", "product_id"],
        carry=["product_id"],
        bucket=_hour_bucket(),
        is_start=lambda prev, cur: prev("product_id").isNull()
        | (cur("product_id") != prev("product_id")),
    )
    moves = steps.where(
        F.col("prev_product_id").isNotNull() & (F.col("prev_product_id") != F.col("product_id"))
    )
    return moves.groupBy(
        F.col("prev_product_id").alias("from_product"), F.col("product_id").alias("to_product")
    ).agg(F.count(F.lit(1)).alias("transitions"))


# DuckDB statements of the same results over a table named shop_events, used in tests.
GAP_VISITS_DUCKDB = f"""
WITH r AS (SELECT user_id, {_TS} AS ts FROM shop_events WHERE user_id IS NOT NULL AND {_TS} IS NOT NULL),
     g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR date_diff('second', lag(ts) OVER w, ts) > 1800
           THEN 1 ELSE 0 END AS s FROM r WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
     n AS (SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY ts, s DESC ROWS UNBOUNDED PRECEDING) AS visit_no FROM g)
SELECT user_id, CAST(visit_no AS INTEGER) AS visit_no, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS events
FROM n GROUP BY 1, 2
"""
PRICE_PERIODS_DUCKDB = f"""
WITH r AS (SELECT product_id, {_TS} AS ts, price FROM shop_events
           WHERE product_id IS NOT NULL AND price IS NOT NULL AND {_TS} IS NOT NULL),
     g AS (SELECT *, CASE WHEN lag(price) OVER w IS DISTINCT FROM price THEN 1 ELSE 0 END AS s
           FROM r WINDOW w AS (PARTITION BY product_id ORDER BY ts, price)),
     n AS (SELECT *, sum(s) OVER (PARTITION BY product_id ORDER BY ts, price, s DESC ROWS UNBOUNDED PRECEDING) AS p FROM g),
     q AS (SELECT product_id, p, min(ts) AS valid_from, max(price) AS price, count(*) AS observations FROM n GROUP BY 1, 2)
SELECT product_id, valid_from, price, lead(valid_from) OVER (PARTITION BY product_id ORDER BY p) AS valid_to, observations
FROM q
"""
PRODUCT_TRANSITIONS_DUCKDB = f"""
WITH r AS (SELECT DISTINCT user_session, {_TS} AS ts, product_id FROM shop_events
           WHERE user_session IS NOT NULL AND product_id IS NOT NULL AND {_TS} IS NOT NULL),
     l AS (SELECT lag(product_id) OVER (PARTITION BY user_session ORDER BY ts, product_id) AS from_product,
           product_id AS to_product FROM r)
SELECT from_product, to_product, count(*) AS transitions FROM l
WHERE from_product IS NOT NULL AND from_product <> to_product GROUP BY 1, 2
"""

# The same visits without their numbers, as a continuously maintained stream publishes them.
GAP_VISIT_SPANS_DUCKDB = f"""
SELECT user_id, visit_start, visit_end, events FROM ({GAP_VISITS_DUCKDB})
"""
