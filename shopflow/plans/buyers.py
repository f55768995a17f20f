"""Buyer and user cohort analyses over purchase days.

Work is first reduced to one row per (user, day) by a partially aggregated distinct, so a hot
user contributes at most one row per day from then on. A user's first day is a window minimum
over those rows, which needs no second scan or join.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions import day_label, event_timestamp
from shopflow.plans.analyses import EVENT_TS_DUCKDB as _TS


def _count() -> Column:
    return F.count(F.lit(1))


def _purchase_days(events: DataFrame) -> DataFrame:
    """Distinct (user, purchase day); the day is NULL for rows whose time does not parse.

    NULL days are kept here and skipped later by NULL-ignoring aggregates or a filter above a
    window: a filter on the parsed day at this point would be pushed into the scan and parse
    the time text a second time.
    """
    ts = event_timestamp(events)
    return (
        events.where((F.col("event_type") == "purchase") & F.col("user_id").isNotNull())
        .select("user_id", F.to_date(ts).alias("day"))
        .distinct()
    )


def repeat_buyers(events: DataFrame) -> DataFrame:
    """Users who purchased on two or more UTC days, with their first and last purchase days."""
    days = _purchase_days(events)
    out = days.groupBy("user_id").agg(
        F.count("day").alias("purchase_days"), F.min("day").alias("first"), F.max("day").alias("last")
    )
    return out.where(F.col("purchase_days") >= 2).select(
        "user_id",
        "purchase_days",
        day_label(F.col("first")).alias("first_purchase_date"),
        day_label(F.col("last")).alias("last_purchase_date"),
    )


def new_vs_returning_buyers(events: DataFrame) -> DataFrame:
    """Per purchase day: buyers whose first purchase day it is, and buyers who bought before."""
    days = _purchase_days(events)
    joined = days.withColumn("first_day", F.min("day").over(Window.partitionBy("user_id")))
    joined = joined.where(F.col("day").isNotNull())
    out = joined.groupBy("day").agg(
        F.count(F.when(F.col("day") == F.col("first_day"), 1)).alias("new_buyers"),
        F.count(F.when(F.col("day") > F.col("first_day"), 1)).alias("returning_buyers"),
    )
    return out.select(day_label(F.col("day")).alias("event_date"), "new_buyers", "returning_buyers")


def retention_cohorts(events: DataFrame) -> DataFrame:
    """``(cohort_date, day_offset, active_users, cohort_size)`` by each user's first active day."""
    ts = event_timestamp(events)
    # NULL days stay until after the window (see _purchase_days for why).
    days = (
        events.where(F.col("user_id").isNotNull())
        .select("user_id", F.to_date(ts).alias("day"))
        .distinct()
    )
    activity = (
        days.select("user_id", "day", F.min("day").over(Window.partitionBy("user_id")).alias("cohort"))
        .where(F.col("day").isNotNull())
        .select("cohort", F.datediff(F.col("day"), F.col("cohort")).alias("day_offset"))
    )
    active = activity.groupBy("cohort", "day_offset").agg(_count().alias("active_users"))
    # Every user of a cohort is active on the cohort day, so offset 0 gives the cohort size.
    size = F.max(F.when(F.col("day_offset") == 0, F.col("active_users"))).over(
        Window.partitionBy("cohort")
    )
    return active.withColumn("cohort_size", size).select(
        day_label(F.col("cohort")).alias("cohort_date"),
        F.col("day_offset").cast("int"),
        "active_users",
        "cohort_size",
    )


def user_rfm(events: DataFrame, as_of: str = "2024-11-01") -> DataFrame:
    """Per buyer: last purchase day, days from it to ``as_of``, purchase rows and spend."""
    _dt.date.fromisoformat(as_of)
    ts = event_timestamp(events)
    rows = events.where((F.col("event_type") == "purchase") & F.col("user_id").isNotNull())
    out = rows.groupBy("user_id").agg(
        F.max(F.to_date(ts)).alias("last_day"),
        _count().alias("frequency"),
        F.coalesce(F.sum("price"), F.lit(0.0)).alias("monetary"),
    )
    return out.select(
        "user_id",
        day_label(F.col("last_day")).alias("last_purchase_date"),
        F.datediff(F.lit(as_of).cast("date"), F.col("last_day")).cast("int").alias("recency_days"),
        "frequency",
        "monetary",
    )


def open_cart_items(events: DataFrame) -> DataFrame:
    """``(user_id, product_id, last_carted)``: what each user still has in the cart, over all visits.

    An item has left the cart if it was bought or removed at or after the time it was last put in. Events without a
    user, a product or a readable time are left out.
    """
    rows = events.withColumn("time", event_timestamp(events)).where("user_id IS NOT NULL AND product_id IS NOT NULL")
    last = rows.groupBy("user_id", "product_id").agg(
        F.max(F.when(F.col("event_type") == "cart", F.col("time"))).alias("last_carted"),
        F.max(F.when(F.col("event_type").isin("purchase", "remove_from_cart"), F.col("time"))).alias("last_out"),
    )
    still_in = F.col("last_out").isNull() | (F.col("last_out") < F.col("last_carted"))
    return last.where(F.col("last_carted").isNotNull() & still_in).drop("last_out")


# DuckDB statements of the same results over a table named shop_events, used in tests.
_PURCHASE_DAYS = f"""SELECT DISTINCT user_id, CAST({_TS} AS DATE) AS day FROM shop_events
  WHERE event_type = 'purchase' AND user_id IS NOT NULL AND {_TS} IS NOT NULL"""
MULTI_DAY_BUYERS_DUCKDB = f"""
SELECT user_id, count(*) AS purchase_days, strftime(min(day), '%Y-%m-%d') AS first_purchase_date,
  strftime(max(day), '%Y-%m-%d') AS last_purchase_date
FROM ({_PURCHASE_DAYS}) GROUP BY 1 HAVING count(*) >= 2
"""
NEW_AND_RETURNING_BUYERS_DUCKDB = f"""
WITH d AS ({_PURCHASE_DAYS}), f AS (SELECT user_id, min(day) AS fd FROM d GROUP BY 1)
SELECT strftime(day, '%Y-%m-%d') AS event_date, count(*) FILTER (WHERE day = fd) AS new_buyers,
  count(*) FILTER (WHERE day > fd) AS returning_buyers
FROM d JOIN f USING (user_id) GROUP BY 1
"""
ACTIVITY_COHORTS_DUCKDB = f"""
WITH d AS (SELECT DISTINCT user_id, CAST({_TS} AS DATE) AS day FROM shop_events
           WHERE user_id IS NOT NULL AND {_TS} IS NOT NULL),
     f AS (SELECT user_id, min(day) AS cohort FROM d GROUP BY 1),
     s AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT strftime(cohort, '%Y-%m-%d') AS cohort_date, CAST(day - cohort AS INTEGER) AS day_offset,
  count(*) AS active_users, any_value(cohort_size) AS cohort_size
FROM d JOIN f USING (user_id) JOIN s USING (cohort) GROUP BY cohort, day - cohort
"""
BUYER_RFM_DUCKDB = f"""
SELECT user_id, strftime(max(CAST({_TS} AS DATE)), '%Y-%m-%d') AS last_purchase_date,
  CAST(DATE '2024-11-01' - max(CAST({_TS} AS DATE)) AS INTEGER) AS recency_days,
  count(*) AS frequency, coalesce(sum(price), 0.0) AS monetary
FROM shop_events WHERE event_type = 'purchase' AND user_id IS NOT NULL GROUP BY 1
"""

OPEN_CART_ITEMS_DUCKDB = f"""
WITH t AS (SELECT user_id, product_id, event_type, {_TS} AS ts FROM shop_events),
carted AS (SELECT user_id, product_id, max(ts) AS last_carted FROM t WHERE event_type = 'cart' AND ts IS NOT NULL
  AND user_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL)
SELECT * FROM carted c WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.user_id = c.user_id AND t.product_id = c.product_id
  AND event_type IN ('purchase', 'remove_from_cart') AND ts >= last_carted)
"""
