"""Reports that compare periods: days with too few purchases, and rankings month over month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions import day_label, event_timestamp
from shopflow.plans.analyses import EVENT_DAY_DUCKDB, daily_purchase_trend


def purchase_drop_days(events: DataFrame, month: str = "2024-10", days_around: int = 7) -> DataFrame:
    """Days of ``month`` with fewer than half the purchases that are typical of the days around them.

    ``typical`` is the median of the month's other days at most ``days_around`` days away. Days without purchases
    count 0, so that an outage of a whole day is found too.
    """
    first = F.to_date(F.lit(f"{month}-01"))
    calendar = events.sparkSession.range(1).select(F.explode(F.sequence(first, F.last_day(first))).alias("day"))
    counts = daily_purchase_trend(events).select(F.to_date("event_date").alias("day"), "purchase_count")
    daily = calendar.join(counts, "day", "left").select("day", F.coalesce("purchase_count", F.lit(0)).alias("purchases"))
    # At most 31 rows, each given to the days around it.
    near = F.filter(F.sequence(F.lit(-days_around), F.lit(days_around)), lambda k: k != 0)
    spread = daily.select(F.explode(near).alias("k"), "day", "purchases").select(
        F.date_add("day", F.col("k")).alias("day"), F.col("purchases").alias("other")
    )
    typical = spread.groupBy("day").agg(F.median("other").alias("typical"))
    found = daily.join(typical, "day").where(2 * F.col("purchases") < F.col("typical"))
    return found.select(F.col("day").cast("string").alias("event_date"), "purchases", "typical")


def month_over_month_report(events: DataFrame, products: int = 10, categories: int = 15, brands: int = 15) -> DataFrame:
    """The activity, product, category and brand rankings of every month, with each item's place the month before.

    Rankings follow :mod:`shopflow.plans.analyses`, ties included. ``previous_place`` counts all items of the calendar
    month before, not only the listed ones; it and ``previous_events`` are NULL if the item has none there.
    """
    dated = events.withColumn("month", F.left(day_label(event_timestamp(events)), F.lit(7))).where("month IS NOT NULL")
    lists = {
        "activity_distribution": (dated, "event_type", None),
        "top_purchased_products": (dated.where("event_type = 'purchase'"), "product_id", products),
        "top_categories": (dated.where("category_code IS NOT NULL"), "category_code", categories),
        "top_brands": (dated.where("brand IS NOT NULL"), "brand", brands),
    }
    reports = []
    for name, (rows, key, size) in lists.items():
        counts = rows.groupBy("month", F.col(key).alias("key")).agg(F.count("*").alias("events"))
        order = Window.partitionBy("month").orderBy(F.desc("events"), F.asc_nulls_last("key"))
        listed = counts.withColumn("place", F.row_number().over(order))
        if size is not None:
            listed = listed.where(F.col("place") <= size)
        before = F.left(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), -1).cast("string"), F.lit(7))
        # A few items a month, which all of the month before are held against: its places need no full ranking.
        wanted = listed.select(before.alias("month"), F.col("key").alias("wanted"))
        earlier = counts.join(F.broadcast(wanted), "month")
        own = earlier.where("key <=> wanted").select("month", "wanted", F.col("events").alias("previous_events"))
        ahead = counts.join(F.broadcast(own), "month").where(
            "events > previous_events OR events = previous_events AND (key <= wanted OR wanted IS NULL)"
        )
        places = ahead.groupBy("month", "wanted", "previous_events").agg(F.count("*").cast("int").alias("previous_place"))
        places = places.withColumnRenamed("month", "month_before")
        found = listed.withColumn("before", before).join(
            places, F.expr("before = month_before AND key <=> wanted"), "left"
        )
        reports.append(
            found.select(
                "month", F.lit(name).alias("analysis"), F.col("key").cast("string").alias("item"), "place", "events",
                "previous_place", "previous_events",
            )
        )
    report = reports[0]
    for part in reports[1:]:
        report = report.unionByName(part)
    return report


# DuckDB statements of the same reports, over tables named shop_events and shop_history.
PURCHASE_DROP_DAYS_DUCKDB = f"""
WITH d AS (SELECT CAST(unnest(generate_series(DATE '2024-10-01', DATE '2024-10-31', INTERVAL 1 DAY)) AS DATE) AS day),
n AS (SELECT day, count(e.day_text) AS purchases FROM d LEFT JOIN
    (SELECT {EVENT_DAY_DUCKDB} AS day_text FROM shop_events WHERE event_type = 'purchase') e
    ON e.day_text = CAST(day AS VARCHAR) GROUP BY day),
t AS (SELECT a.day, any_value(a.purchases) AS purchases, median(b.purchases) AS typical
  FROM n a JOIN n b ON a.day <> b.day AND abs(date_diff('day', a.day, b.day)) <= 7 GROUP BY a.day)
SELECT CAST(day AS VARCHAR), purchases, typical FROM t WHERE purchases < typical / 2
"""
MONTH_OVER_MONTH_DUCKDB = """
WITH h AS (SELECT strftime(event_time AT TIME ZONE 'UTC', '%Y-%m') AS month, * FROM shop_history),
c AS (SELECT month, 'activity_distribution' AS analysis, event_type AS item, NULL AS number, count(*) AS n FROM h GROUP BY ALL
  UNION ALL SELECT month, 'top_purchased_products', CAST(product_id AS VARCHAR), product_id, count(*) FROM h
    WHERE event_type = 'purchase' GROUP BY ALL
  UNION ALL SELECT month, 'top_categories', category_code, NULL, count(*) FROM h WHERE category_code IS NOT NULL GROUP BY ALL
  UNION ALL SELECT month, 'top_brands', brand, NULL, count(*) FROM h WHERE brand IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY month, analysis ORDER BY n DESC, number, item) AS INTEGER) AS place FROM c)
SELECT r.month, r.analysis, r.item, r.place, r.n, p.place, p.n
FROM r LEFT JOIN r p ON p.analysis = r.analysis AND p.item = r.item
  AND p.month = strftime(CAST(r.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
WHERE r.place <= CASE r.analysis WHEN 'activity_distribution' THEN r.place WHEN 'top_purchased_products' THEN 10 ELSE 15 END
"""
