"""Visit (``user_session``) analyses: summaries, funnels, abandonment and time to purchase.

Each visit is reduced to one row by a hash aggregation (partial aggregation absorbs a visit or
category that holds many rows), and the visit rows are then aggregated again where needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions import day_label, event_timestamp, seconds_between
from shopflow.plans.analyses import EVENT_TS_DUCKDB as _TS


def _count() -> Column:
    return F.count(F.lit(1))


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, 1))


def _is_type(name: str) -> Column:
    return F.col("event_type") == name


def _min_time_if(cond: Column) -> Column:
    return F.min(F.when(cond, F.col("ts")))


def session_summary(events: DataFrame) -> DataFrame:
    """One row per visit: user, first/last time, duration, counts by type, products, revenue."""
    rows = events.where(F.col("user_session").isNotNull()).withColumn("ts", event_timestamp(events))
    out = rows.groupBy("user_session").agg(
        F.min("user_id").alias("user_id"),
        F.min("ts").alias("first_time"),
        F.max("ts").alias("last_time"),
        _count().alias("events"),
        _count_if(_is_type("view")).alias("views"),
        _count_if(_is_type("cart")).alias("carts"),
        _count_if(_is_type("purchase")).alias("purchases"),
        F.count_distinct("product_id").alias("products"),
        F.coalesce(F.sum(F.when(_is_type("purchase"), F.col("price"))), F.lit(0.0)).alias("revenue"),
    )
    return out.select(
        "user_session",
        "user_id",
        "first_time",
        "last_time",
        seconds_between(F.col("first_time"), F.col("last_time")).alias("duration_seconds"),
        "events",
        "views",
        "carts",
        "purchases",
        "products",
        "revenue",
    )


def session_length_distribution(events: DataFrame) -> DataFrame:
    """``(events, sessions)``: how many visits have each number of rows."""
    lengths = events.where(F.col("user_session").isNotNull()).groupBy("user_session").agg(
        _count().alias("events")
    )
    return lengths.groupBy("events").agg(_count().alias("sessions"))


def funnel_by_category(events: DataFrame) -> DataFrame:
    """Per category: visits that viewed, carted and purchased it, and purchase/view visits.

    First one row per (category, visit) with three flags, then a plain count per category; this
    avoids three separate distinct aggregations over the raw rows.
    """
    rows = events.where(F.col("category_code").isNotNull() & F.col("user_session").isNotNull())
    per_visit = rows.groupBy("category_code", "user_session").agg(
        F.bool_or(_is_type("view")).alias("v"),
        F.bool_or(_is_type("cart")).alias("c"),
        F.bool_or(_is_type("purchase")).alias("p"),
    )
    out = per_visit.groupBy("category_code").agg(
        _count_if(F.col("v")).alias("view_sessions"),
        _count_if(F.col("c")).alias("cart_sessions"),
        _count_if(F.col("p")).alias("purchase_sessions"),
    )
    rate = F.try_divide(F.col("purchase_sessions"), F.col("view_sessions")).cast("double")
    return out.withColumn("view_to_purchase", rate)


def cart_abandonment_by_day(events: DataFrame) -> DataFrame:
    """Per visit day: visits with a cart, how many bought nothing, and the abandonment rate."""
    rows = events.where(F.col("user_session").isNotNull()).withColumn("ts", event_timestamp(events))
    per_visit = rows.groupBy("user_session").agg(
        F.min("ts").alias("first_ts"),
        F.bool_or(_is_type("cart")).alias("carted"),
        F.bool_or(_is_type("purchase")).alias("bought"),
    )
    carted = per_visit.where(F.col("carted") & F.col("first_ts").isNotNull())
    out = carted.groupBy(day_label(F.col("first_ts")).alias("event_date")).agg(
        _count().alias("cart_sessions"), _count_if(~F.col("bought")).alias("abandoned")
    )
    return out.withColumn("abandonment_rate", F.col("abandoned") / F.col("cart_sessions"))


def time_to_first_purchase(events: DataFrame) -> DataFrame:
    """Per visit with a timed view and a timed purchase: both first times and seconds between."""
    rows = events.where(
        F.col("user_session").isNotNull() & F.col("event_type").isin("view", "purchase")
    ).withColumn("ts", event_timestamp(events))
    # The minimums skip NULL times, so no separate filter (which would parse the text twice).
    per_visit = rows.groupBy("user_session").agg(
        _min_time_if(_is_type("view")).alias("first_view"),
        _min_time_if(_is_type("purchase")).alias("first_purchase"),
    )
    done = per_visit.where(F.col("first_view").isNotNull() & F.col("first_purchase").isNotNull())
    return done.withColumn(
        "seconds_to_purchase", seconds_between(F.col("first_view"), F.col("first_purchase"))
    )


def ordered_product_funnel(events: DataFrame) -> DataFrame:
    """Per product: visits that viewed it, then carted it at or after a view, then bought it at
    or after such a cart.

    Per (product, visit): the earliest view, the earliest cart at or after it, and whether a
    purchase is at or after that cart. Rows are exchanged once on (product, visit); the two
    window minimums and the per-visit aggregate reuse that partitioning, so a hot product is
    spread over its visits and no second scan or join is needed.
    """
    ts = event_timestamp(events)
    # Rows without a parseable time never satisfy a time comparison and are skipped by the
    # minimums, so they need no filter of their own (which would parse the text twice).
    rows = events.where(
        F.col("user_session").isNotNull()
        & F.col("product_id").isNotNull()
        & F.col("event_type").isin("view", "cart", "purchase")
    ).select("product_id", "user_session", "event_type", ts.alias("ts"))
    visit = Window.partitionBy("product_id", "user_session")
    rows = rows.withColumn("first_view", F.min(F.when(_is_type("view"), F.col("ts"))).over(visit))
    rows = rows.where(F.col("first_view").isNotNull())
    valid_cart = _is_type("cart") & (F.col("ts") >= F.col("first_view"))
    rows = rows.withColumn("first_cart", F.min(F.when(valid_cart, F.col("ts"))).over(visit))
    bought = _is_type("purchase") & (F.col("ts") >= F.col("first_cart"))
    flags = rows.groupBy("product_id", "user_session").agg(
        F.max(F.col("first_cart").isNotNull()).alias("carted"),
        F.coalesce(F.bool_or(bought), F.lit(False)).alias("bought"),
    )
    return flags.groupBy("product_id").agg(
        _count().alias("viewed_sessions"),
        _count_if(F.col("carted")).alias("carted_sessions"),
        _count_if(F.col("bought")).alias("purchased_sessions"),
    )


# DuckDB statements of the same results over a table named shop_events, used in tests.
VISIT_SUMMARIES_DUCKDB = f"""
SELECT user_session, min(user_id) AS user_id, min({_TS}) AS first_time, max({_TS}) AS last_time,
  date_diff('second', min({_TS}), max({_TS})) AS duration_seconds, count(*) AS events,
  count(*) FILTER (WHERE event_type = 'view') AS views,
  count(*) FILTER (WHERE event_type = 'cart') AS carts,
  count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
  count(DISTINCT product_id) AS products,
  coalesce(sum(price) FILTER (WHERE event_type = 'purchase'), 0.0) AS revenue
FROM shop_events WHERE user_session IS NOT NULL GROUP BY 1
"""
VISIT_LENGTH_HISTOGRAM_DUCKDB = """
SELECT events, count(*) AS sessions FROM (SELECT user_session, count(*) AS events FROM shop_events
  WHERE user_session IS NOT NULL GROUP BY 1) GROUP BY 1
"""
CATEGORY_VISIT_FUNNEL_DUCKDB = """
SELECT category_code,
  count(DISTINCT user_session) FILTER (WHERE event_type = 'view') AS view_sessions,
  count(DISTINCT user_session) FILTER (WHERE event_type = 'cart') AS cart_sessions,
  count(DISTINCT user_session) FILTER (WHERE event_type = 'purchase') AS purchase_sessions,
  CASE WHEN view_sessions = 0 THEN NULL ELSE purchase_sessions / view_sessions END AS view_to_purchase
FROM shop_events WHERE category_code IS NOT NULL AND user_session IS NOT NULL GROUP BY 1
"""
DAILY_CART_ABANDONMENT_DUCKDB = f"""
WITH v AS (SELECT user_session, min({_TS}) AS first_ts, bool_or(event_type = 'cart') AS carted,
  coalesce(bool_or(event_type = 'purchase'), false) AS bought
  FROM shop_events WHERE user_session IS NOT NULL GROUP BY 1)
SELECT strftime(first_ts, '%Y-%m-%d') AS event_date, count(*) AS cart_sessions,
  count(*) FILTER (WHERE NOT bought) AS abandoned,
  count(*) FILTER (WHERE NOT bought) / count(*) AS abandonment_rate
FROM v WHERE carted AND first_ts IS NOT NULL GROUP BY 1
"""
FIRST_VIEW_TO_PURCHASE_DUCKDB = f"""
SELECT * FROM (SELECT user_session, min({_TS}) FILTER (WHERE event_type = 'view') AS first_view,
  min({_TS}) FILTER (WHERE event_type = 'purchase') AS first_purchase,
  date_diff('second', first_view, first_purchase) AS seconds_to_purchase
  FROM shop_events WHERE user_session IS NOT NULL AND {_TS} IS NOT NULL GROUP BY 1)
WHERE first_view IS NOT NULL AND first_purchase IS NOT NULL
"""
ORDERED_FUNNEL_DUCKDB = f"""
WITH r AS (SELECT product_id, user_session, event_type, {_TS} AS ts FROM shop_events
           WHERE user_session IS NOT NULL AND product_id IS NOT NULL AND {_TS} IS NOT NULL),
     v AS (SELECT product_id, user_session, min(ts) AS fv FROM r WHERE event_type = 'view' GROUP BY 1, 2),
     c AS (SELECT r.product_id, r.user_session, min(r.ts) AS fc FROM r JOIN v USING (product_id, user_session)
           WHERE r.event_type = 'cart' AND r.ts >= v.fv GROUP BY 1, 2),
     p AS (SELECT product_id, user_session, max(ts) AS lp FROM r WHERE event_type = 'purchase' GROUP BY 1, 2)
SELECT v.product_id, count(*) AS viewed_sessions, count(c.fc) AS carted_sessions,
  count(*) FILTER (WHERE p.lp >= c.fc) AS purchased_sessions
FROM v LEFT JOIN c USING (product_id, user_session) LEFT JOIN p USING (product_id, user_session)
GROUP BY 1
"""


def product_cart_abandonment(events: DataFrame) -> DataFrame:
    """Per product: visits that carted it, how many of those never bought it in the visit, and
    the share abandoned. One row per (product, visit) first, then a count per product."""
    rows = events.where(
        F.col("user_session").isNotNull()
        & F.col("product_id").isNotNull()
        & F.col("event_type").isin("cart", "purchase")
    )
    per_visit = rows.groupBy("product_id", "user_session").agg(
        F.bool_or(_is_type("cart")).alias("carted"), F.bool_or(_is_type("purchase")).alias("bought")
    )
    carted = per_visit.where(F.col("carted"))
    out = carted.groupBy("product_id").agg(
        _count().alias("cart_sessions"), _count_if(~F.col("bought")).alias("abandoned_sessions")
    )
    return out.withColumn("abandonment_rate", F.col("abandoned_sessions") / F.col("cart_sessions"))


PRODUCT_CART_ABANDONMENT_DUCKDB = """
WITH v AS (SELECT product_id, user_session, bool_or(event_type = 'cart') AS carted,
             bool_or(event_type = 'purchase') AS bought
           FROM shop_events WHERE user_session IS NOT NULL AND product_id IS NOT NULL
             AND event_type IN ('cart', 'purchase') GROUP BY 1, 2)
SELECT product_id, count(*) AS cart_sessions, count(*) FILTER (WHERE NOT bought) AS abandoned_sessions,
  count(*) FILTER (WHERE NOT bought) / count(*) AS abandonment_rate
FROM v WHERE carted GROUP BY 1
"""
