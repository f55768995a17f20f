"""Product, brand, category and price analyses of the event table.

Keys are exact text unless a job says otherwise. Rankings within a group count first (a hash
aggregate with partial counts) and rank the aggregated rows, so a window never sees raw events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions import day_label, event_timestamp
from shopflow.operators.ranking import top_k_per_group
from shopflow.plans.activity import timed_groups
from shopflow.plans.analyses import EVENT_DAY_DUCKDB


def _count() -> Column:
    return F.count(F.lit(1))


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, 1))


def _is_type(name: str) -> Column:
    return F.col("event_type") == name


def category_code_id_conflicts(events: DataFrame) -> DataFrame:
    """Codes seen with two or more distinct category ids: ``(category_code, category_ids, events)``."""
    rows = events.where(F.col("category_code").isNotNull() & F.col("category_id").isNotNull())
    per_id = rows.groupBy("category_code", "category_id").agg(_count().alias("n"))
    return (
        per_id.groupBy("category_code")
        .agg(_count().alias("category_ids"), F.sum("n").cast("bigint").alias("events"))
        .where(F.col("category_ids") >= 2)
    )


def product_attribute_conflicts(events: DataFrame) -> DataFrame:
    """Products whose rows carry two or more category ids, brands or prices."""
    rows = events.where(F.col("product_id").isNotNull())
    # Few combinations are left of many events before the three distinct counts multiply them.
    rows = rows.select("product_id", "category_id", "brand", "price").distinct()
    out = rows.groupBy("product_id").agg(
        F.count_distinct("category_id").alias("categories"),
        F.count_distinct("brand").alias("brands"),
        F.count_distinct("price").alias("prices"),
    )
    return out.where(
        (F.col("categories") >= 2) | (F.col("brands") >= 2) | (F.col("prices") >= 2)
    )


def brand_share_normalized(events: DataFrame) -> DataFrame:
    """``(brand_key, events, share)`` with brands trimmed of white space and lower-cased.

    The total is a one-row aggregate joined back as a broadcast scalar.
    """
    key = F.lower(F.regexp_replace(F.col("brand"), r"(?U)^\s+|\s+$", ""))
    rows = events.where(F.col("brand").isNotNull()).select(key.alias("brand_key"))
    rows = rows.where(F.col("brand_key") != "")
    counts = rows.groupBy("brand_key").agg(_count().alias("events"))
    total = counts.agg(F.sum("events").alias("total"))
    return counts.crossJoin(F.broadcast(total)).select(
        "brand_key", "events", (F.col("events") / F.col("total")).alias("share")
    )


def category_level_rollup(events: DataFrame) -> DataFrame:
    """``(level, path, events)`` for every prefix of every dotted category code.

    Counts whole codes first, then expands each distinct code into its prefixes, so the
    expansion runs over distinct codes with their counts rather than over every event.
    """
    codes = events.where(F.col("category_code").isNotNull()).groupBy("category_code").agg(
        _count().alias("n")
    )
    parts = F.split(F.col("category_code"), r"\.", -1)
    prefixes = codes.select(
        F.col("n"),
        F.posexplode(parts).alias("i", "segment"),
        parts.alias("parts"),
    ).select(
        (F.col("i") + 1).cast("int").alias("level"),
        F.array_join(F.slice(F.col("parts"), 1, F.col("i") + 1), ".").alias("path"),
        "n",
    )
    return prefixes.groupBy("level", "path").agg(F.sum("n").cast("bigint").alias("events"))


def price_stats_by_category(events: DataFrame) -> DataFrame:
    """Exact ``prices, min_price, max_price, avg_price, median_price`` per category code.

    ``median`` keeps a map of distinct prices with their counts per group, merged across
    partitions, so its memory follows the distinct prices of a category, not its rows.
    """
    rows = events.where(
        F.col("category_code").isNotNull() & F.col("price").isNotNull() & ~F.isnan("price")
    )
    return rows.groupBy("category_code").agg(
        _count().alias("prices"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price"),
        F.median("price").alias("median_price"),
    )


# Price bands: label and lower bound, each band up to the next bound.
PRICE_BANDS = [("0-10", 0.0), ("10-50", 10.0), ("50-200", 50.0), ("200-1000", 200.0), ("1000+", 1000.0)]


def price_band(price: Column) -> Column:
    """``unknown`` (NULL or NaN), ``non_positive`` (<= 0), else the band holding the price."""
    band = F.when(price.isNull() | F.isnan(price), "unknown").when(price <= 0, "non_positive")
    for (label, _low), (_next, high) in zip(PRICE_BANDS, PRICE_BANDS[1:]):
        band = band.when(price < high, label)
    return band.otherwise(PRICE_BANDS[-1][0])


def price_band_conversion(events: DataFrame) -> DataFrame:
    """``(band, views, carts, purchases, conversion)`` per price band that has rows."""
    out = events.groupBy(price_band(F.col("price")).alias("band")).agg(
        _count_if(_is_type("view")).alias("views"),
        _count_if(_is_type("cart")).alias("carts"),
        _count_if(_is_type("purchase")).alias("purchases"),
    )
    return out.withColumn("conversion", F.try_divide(F.col("purchases"), F.col("views")).cast("double"))


def product_conversion_rates(events: DataFrame) -> DataFrame:
    """``(product_id, views, carts, removals, purchases, conversion)`` per product."""
    out = events.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        _count_if(_is_type("view")).alias("views"),
        _count_if(_is_type("cart")).alias("carts"),
        _count_if(_is_type("remove_from_cart")).alias("removals"),
        _count_if(_is_type("purchase")).alias("purchases"),
    )
    return out.withColumn("conversion", F.try_divide(F.col("purchases"), F.col("views")).cast("double"))


def top_products_per_category(events: DataFrame, k: int = 3) -> DataFrame:
    """``(category_code, rank, product_id, events)``: the ``k`` busiest products per category."""
    rows = events.where(F.col("category_code").isNotNull() & F.col("product_id").isNotNull())
    counts = rows.groupBy("category_code", "product_id").agg(_count().alias("events"))
    ranked = top_k_per_group(counts, ["category_code"], "events", "product_id", k)
    return ranked.select("category_code", F.col("rank").cast("int"), "product_id", "events")


def top_brands_per_day(events: DataFrame, k: int = 5) -> DataFrame:
    """``(event_date, rank, brand, events)``: the ``k`` busiest brands per UTC day."""
    ts = event_timestamp(events)
    rows = events.where(F.col("brand").isNotNull()).select(day_label(ts).alias("event_date"), "brand")
    counts = timed_groups(
        rows.groupBy("event_date", "brand").agg(
            _count().alias("events"), F.count("event_date").alias("_timed")
        )
    )
    ranked = top_k_per_group(counts, ["event_date"], "events", "brand", k)
    return ranked.select("event_date", F.col("rank").cast("int"), "brand", "events")


def revenue_by_brand(events: DataFrame) -> DataFrame:
    """``(brand, purchases, revenue)``, highest revenue first, ties by brand."""
    rows = events.where(_is_type("purchase") & F.col("brand").isNotNull())
    out = rows.groupBy("brand").agg(
        _count().alias("purchases"),
        F.coalesce(F.sum("price"), F.lit(0.0)).alias("revenue"),
    )
    return out.orderBy(F.col("revenue").desc(), F.col("brand").asc())


def revenue_by_day(events: DataFrame) -> DataFrame:
    """``(event_date, purchases, revenue, avg_price, buyers)`` per UTC day, NULL day included."""
    ts = event_timestamp(events)
    rows = events.where(_is_type("purchase"))
    return rows.groupBy(day_label(ts).alias("event_date")).agg(
        _count().alias("purchases"),
        F.coalesce(F.sum("price"), F.lit(0.0)).alias("revenue"),
        F.avg("price").alias("avg_price"),
        F.count_distinct("user_id").alias("buyers"),
    )


# DuckDB statements of the same results over a table named shop_events, used in tests.
CODES_WITH_SEVERAL_IDS_DUCKDB = """
SELECT category_code, count(DISTINCT category_id) AS category_ids, count(*) AS events
FROM shop_events WHERE category_code IS NOT NULL AND category_id IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT category_id) >= 2
"""
PRODUCTS_WITH_CONFLICTS_DUCKDB = """
SELECT * FROM (SELECT product_id, count(DISTINCT category_id) AS categories,
  count(DISTINCT brand) AS brands, count(DISTINCT price) AS prices
  FROM shop_events WHERE product_id IS NOT NULL GROUP BY 1)
WHERE categories >= 2 OR brands >= 2 OR prices >= 2
"""
NORMALIZED_BRAND_SHARES_DUCKDB = """
WITH k AS (SELECT lower(regexp_replace(brand, '^\\s+|\\s+$', '', 'g')) AS brand_key
           FROM shop_events WHERE brand IS NOT NULL),
     c AS (SELECT brand_key, count(*) AS events FROM k WHERE brand_key <> '' GROUP BY 1)
SELECT brand_key, events, events / sum(events) OVER () AS share FROM c
"""
CATEGORY_PREFIX_COUNTS_DUCKDB = """
WITH c AS (SELECT string_split(category_code, '.') AS parts FROM shop_events WHERE category_code IS NOT NULL)
SELECT CAST(i AS INTEGER) AS level, array_to_string(parts[1:i], '.') AS path, count(*) AS events
FROM c, range(1, len(parts) + 1) r(i) GROUP BY ALL
"""
PRICE_STATS_DUCKDB = """
SELECT category_code, count(*) AS prices, min(price) AS min_price, max(price) AS max_price,
  avg(price) AS avg_price, median(price) AS median_price
FROM shop_events WHERE category_code IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) GROUP BY 1
"""
PRICE_BAND_COUNTS_DUCKDB = """
WITH b AS (SELECT event_type, CASE WHEN price IS NULL OR isnan(price) THEN 'unknown'
  WHEN price <= 0 THEN 'non_positive' WHEN price < 10 THEN '0-10' WHEN price < 50 THEN '10-50'
  WHEN price < 200 THEN '50-200' WHEN price < 1000 THEN '200-1000' ELSE '1000+' END AS band FROM shop_events)
SELECT band, count(*) FILTER (WHERE event_type = 'view') AS views,
  count(*) FILTER (WHERE event_type = 'cart') AS carts,
  count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
  CASE WHEN views = 0 THEN NULL ELSE purchases / views END AS conversion
FROM b GROUP BY band
"""
PRODUCT_TYPE_COUNTS_DUCKDB = """
SELECT product_id, count(*) FILTER (WHERE event_type = 'view') AS views,
  count(*) FILTER (WHERE event_type = 'cart') AS carts,
  count(*) FILTER (WHERE event_type = 'remove_from_cart') AS removals,
  count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
  CASE WHEN views = 0 THEN NULL ELSE purchases / views END AS conversion
FROM shop_events WHERE product_id IS NOT NULL GROUP BY 1
"""
TOP_PRODUCTS_PER_CATEGORY_DUCKDB = """
SELECT * FROM (SELECT category_code, CAST(row_number() OVER (PARTITION BY category_code
  ORDER BY count(*) DESC, product_id) AS INTEGER) AS rank, product_id, count(*) AS events
  FROM shop_events WHERE category_code IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 3)
WHERE rank <= 3
"""
TOP_BRANDS_PER_DAY_DUCKDB = f"""
SELECT * FROM (SELECT {EVENT_DAY_DUCKDB} AS event_date, CAST(row_number() OVER (PARTITION BY
  {EVENT_DAY_DUCKDB} ORDER BY count(*) DESC, brand) AS INTEGER) AS rank, brand, count(*) AS events
  FROM shop_events WHERE brand IS NOT NULL AND {EVENT_DAY_DUCKDB} IS NOT NULL GROUP BY 1, 3)
WHERE rank <= 5
"""
BRAND_REVENUE_DUCKDB = """
SELECT brand, count(*) AS purchases, coalesce(sum(price), 0.0) AS revenue
FROM shop_events WHERE event_type = 'purchase' AND brand IS NOT NULL
GROUP BY 1 ORDER BY revenue DESC, brand
"""
DAILY_REVENUE_DUCKDB = f"""
SELECT {EVENT_DAY_DUCKDB} AS event_date, count(*) AS purchases, coalesce(sum(price), 0.0) AS revenue,
  avg(price) AS avg_price, count(DISTINCT user_id) AS buyers
FROM shop_events WHERE event_type = 'purchase' GROUP BY 1
"""
