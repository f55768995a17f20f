"""The five count analyses of the event table, in DataFrame form.

Each takes the event table with ``event_time`` either as exported text or already parsed (see
:func:`shopflow.functions.event_timestamp`) and returns a lazy, ordered result. Keys are compared
exactly as stored: ``Purchase``, ``purchase `` and ``purchase`` are different event types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions import day_label, event_timestamp
from shopflow.operators.ranking import count_by, order_by_count, sort_aggregated, top_k

PURCHASE = "purchase"

# Result names used for saved files and timing logs, in report order.
ANALYSIS_NAMES = [
    "1_activity_distribution",
    "2_top_10_purchased_products",
    "3_top_categories",
    "4_top_brands",
    "5_daily_purchase_trend",
]
RESULT_FILES = {
    "1_activity_distribution": "01_activity_distribution.csv",
    "2_top_10_purchased_products": "02_top_10_purchased_products.csv",
    "3_top_categories": "03_top_categories.csv",
    "4_top_brands": "04_top_brands.csv",
    "5_daily_purchase_trend": "05_daily_purchase_trend.csv",
}


def activity_distribution(events: DataFrame) -> DataFrame:
    """``(event_type, event_count)``: events per type, largest first, ties by type, NULL last."""
    return order_by_count(count_by(events, "event_type", "event_count"), "event_count", "event_type")


def top_purchased_products(events: DataFrame, k: int = 10) -> DataFrame:
    """``(product_id, purchase_count)``: the ``k`` products with the most ``purchase`` events.

    Counts events, not buyers; a NULL product is a group and ranks after equal counts.
    """
    purchases = events.where(F.col("event_type") == PURCHASE)
    return top_k(count_by(purchases, "product_id", "purchase_count"), "purchase_count", "product_id", k)


def top_categories(events: DataFrame, k: int = 15) -> DataFrame:
    """``(category_code, interaction_count)``: the ``k`` non-NULL codes with the most events."""
    coded = events.where(F.col("category_code").isNotNull())
    counts = count_by(coded, "category_code", "interaction_count")
    return top_k(counts, "interaction_count", "category_code", k)


def top_brands(events: DataFrame, k: int = 15) -> DataFrame:
    """``(brand, interaction_count)``: the ``k`` non-NULL brands with the most events."""
    branded = events.where(F.col("brand").isNotNull())
    return top_k(count_by(branded, "brand", "interaction_count"), "interaction_count", "brand", k)


def daily_purchase_trend(events: DataFrame) -> DataFrame:
    """``(event_date, purchase_count)``: purchases per UTC day, NULL day first, then oldest first.

    Groups on the DATE and formats it once per group rather than once per row. There is no date
    filter and no gap filling: days without purchases are absent.
    """
    purchases = events.where(F.col("event_type") == PURCHASE)
    per_day = purchases.groupBy(F.to_date(event_timestamp(events)).alias("day")).agg(
        F.count(F.lit(1)).alias("purchase_count")
    )
    return sort_aggregated(per_day, F.col("day").asc_nulls_first()).select(
        day_label(F.col("day")).alias("event_date"), "purchase_count"
    )


# The five analyses in report order, as callables of the event table.
ANALYSES = {
    "1_activity_distribution": activity_distribution,
    "2_top_10_purchased_products": top_purchased_products,
    "3_top_categories": top_categories,
    "4_top_brands": top_brands,
    "5_daily_purchase_trend": daily_purchase_trend,
}


# DuckDB statements of the same results over a table named shop_events, used to test the jobs.
# The day is read only from text of exactly the form 'yyyy-MM-dd HH:mm:ss UTC'.
EVENT_TS_DUCKDB = (
    "(CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} "
    "[0-9]{2}:[0-9]{2}:[0-9]{2} UTC') "
    "THEN try_strptime(left(event_time, 19), '%Y-%m-%d %H:%M:%S') END)"
)
EVENT_DAY_DUCKDB = f"strftime({EVENT_TS_DUCKDB}, '%Y-%m-%d')"

EVENTS_PER_TYPE_DUCKDB = """
SELECT event_type, count(*) AS event_count
FROM shop_events
GROUP BY event_type
ORDER BY event_count DESC, event_type ASC NULLS LAST
"""

TOP_PURCHASED_PRODUCTS_DUCKDB = """
SELECT product_id, count(*) AS purchase_count
FROM shop_events
WHERE event_type = 'purchase'
GROUP BY product_id
ORDER BY purchase_count DESC, product_id ASC NULLS LAST
LIMIT 10
"""

TOP_CATEGORIES_DUCKDB = """
SELECT category_code, count(*) AS interaction_count
FROM shop_events
WHERE category_code IS NOT NULL
GROUP BY category_code
ORDER BY interaction_count DESC, category_code ASC
LIMIT 15
"""

TOP_BRANDS_DUCKDB = """
SELECT brand, count(*) AS interaction_count
FROM shop_events
WHERE brand IS NOT NULL
GROUP BY brand
ORDER BY interaction_count DESC, brand ASC
LIMIT 15
"""

DAILY_PURCHASES_DUCKDB = f"""
SELECT {EVENT_DAY_DUCKDB} AS event_date, count(*) AS purchase_count
FROM shop_events
WHERE event_type = 'purchase'
GROUP BY 1
ORDER BY event_date ASC NULLS FIRST
"""
