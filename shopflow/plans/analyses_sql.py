"""The five count analyses as Spark SQL text.

The event table is handed to ``spark.sql`` as a DataFrame argument bound to ``{events}``, so no
temporary view is registered and no existing table name is shadowed. The limits are named
parameters (``:k``), never spliced into the text. Results equal the DataFrame forms in
:mod:`shopflow.plans.analyses` row for row and in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shopflow.functions.event_time import EXACT_TIME_LENGTH, EXACT_TIME_PATTERN

# The REPARTITION(1) hints move the aggregated rows (one per type or day) to one partition, so
# the final sort needs no range-partitioning sample; the aggregation itself stays parallel.
EVENTS_PER_TYPE_SQL = """
SELECT /*+ REPARTITION(1) */ event_type, event_count
FROM (
  SELECT event_type, count(*) AS event_count
  FROM {events}
  GROUP BY event_type
)
ORDER BY event_count DESC, event_type ASC NULLS LAST
"""

TOP_PURCHASED_PRODUCTS_SQL = """
SELECT product_id, count(*) AS purchase_count
FROM {events}
WHERE event_type = 'purchase'
GROUP BY product_id
ORDER BY purchase_count DESC, product_id ASC NULLS LAST
LIMIT :k
"""

TOP_CATEGORIES_SQL = """
SELECT category_code, count(*) AS interaction_count
FROM {events}
WHERE category_code IS NOT NULL
GROUP BY category_code
ORDER BY interaction_count DESC, category_code ASC NULLS LAST
LIMIT :k
"""

TOP_BRANDS_SQL = """
SELECT brand, count(*) AS interaction_count
FROM {events}
WHERE brand IS NOT NULL
GROUP BY brand
ORDER BY interaction_count DESC, brand ASC NULLS LAST
LIMIT :k
"""

# {event_day} is one of the two day expressions below, chosen by the stored type of event_time.
DAILY_PURCHASES_SQL = """
SELECT /*+ REPARTITION(1) */ CAST(day AS STRING) AS event_date, purchase_count
FROM (
  SELECT {event_day} AS day, count(*) AS purchase_count
  FROM {events}
  WHERE event_type = 'purchase'
  GROUP BY 1
)
ORDER BY day ASC NULLS FIRST
"""

# Day of exported time text: only exact 'yyyy-MM-dd HH:mm:ss UTC' text naming a real moment.
DAY_FROM_TEXT_SQL = (
    f"CAST(CASE WHEN length(event_time) = {EXACT_TIME_LENGTH} "
    f"AND event_time RLIKE '{EXACT_TIME_PATTERN}' "
    "THEN try_cast(substr(event_time, 1, 19) AS TIMESTAMP_NTZ) END AS DATE)"
)
# Day of an already parsed UTC wall-clock TIMESTAMP_NTZ.
DAY_FROM_TIMESTAMP_SQL = "CAST(event_time AS DATE)"


def _day_expression(events: DataFrame) -> str:
    dtype = events.schema["event_time"].dataType
    if isinstance(dtype, T.StringType):
        return DAY_FROM_TEXT_SQL
    if isinstance(dtype, T.TimestampNTZType):
        return DAY_FROM_TIMESTAMP_SQL
    raise TypeError("event_time must be exported text or TIMESTAMP_NTZ for the SQL form")


def activity_distribution_sql(spark: SparkSession, events: DataFrame) -> DataFrame:
    return spark.sql(EVENTS_PER_TYPE_SQL, events=events)


def top_purchased_products_sql(spark: SparkSession, events: DataFrame, k: int = 10) -> DataFrame:
    return spark.sql(TOP_PURCHASED_PRODUCTS_SQL, args={"k": k}, events=events)


def top_categories_sql(spark: SparkSession, events: DataFrame, k: int = 15) -> DataFrame:
    return spark.sql(TOP_CATEGORIES_SQL, args={"k": k}, events=events)


def top_brands_sql(spark: SparkSession, events: DataFrame, k: int = 15) -> DataFrame:
    return spark.sql(TOP_BRANDS_SQL, args={"k": k}, events=events)


def daily_purchase_trend_sql(spark: SparkSession, events: DataFrame) -> DataFrame:
    # The day expression is fixed code, not data; its regex braces are escaped for the formatter.
    day = _day_expression(events).replace("{", "{{").replace("}", "}}")
    return spark.sql(DAILY_PURCHASES_SQL.replace("{event_day}", day), events=events)


# The five SQL analyses in report order, as callables of (spark, events).
SQL_ANALYSES = {
    "1_activity_distribution": activity_distribution_sql,
    "2_top_10_purchased_products": top_purchased_products_sql,
    "3_top_categories": top_categories_sql,
    "4_top_brands": top_brands_sql,
    "5_daily_purchase_trend": daily_purchase_trend_sql,
}
