"""Activity profiles of the event table: by day, type, hour and weekday; data-quality profiles.

Every job here is one or two hash aggregations. All but the merging of equal rows aggregate each input
partition first, so a hot key (one product or user holding a large share of rows) costs one row of each.
Days and hours come from the exported time text only when it is exactly
``yyyy-MM-dd HH:mm:ss UTC`` naming a real moment (see :mod:`shopflow.functions.event_time`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions import day_label, event_timestamp, hour_of_day, iso_weekday
from shopflow.operators.spread import tasks_for
from shopflow.plans.analyses import EVENT_DAY_DUCKDB as _DAY
from shopflow.plans.analyses import EVENT_TS_DUCKDB as _TS
from shopflow.schema import EVENT_COLUMNS

EVENT_TYPES = ["view", "cart", "remove_from_cart", "purchase"]


def _count() -> Column:
    return F.count(F.lit(1))


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, 1))


def with_time(events: DataFrame) -> DataFrame:
    """``events`` plus ``ts``, the parsed UTC wall-clock time (NULL when not exact)."""
    return events.withColumn("ts", event_timestamp(events))


def parse_event_time(events: DataFrame) -> DataFrame:
    """``(event_time_text, event_time, event_date)`` for every row, unparseable ones kept."""
    ts = event_timestamp(events)
    return events.select(
        F.col("event_time").alias("event_time_text"),
        ts.alias("event_time"),
        day_label(ts).alias("event_date"),
    )


def activity_by_day_and_type(events: DataFrame) -> DataFrame:
    """``(event_date, event_type, events)`` for every pair that occurs, NULLs as groups."""
    return events.groupBy(
        day_label(event_timestamp(events)).alias("event_date"), "event_type"
    ).agg(_count().alias("events"))


def daily_activity_pivot(events: DataFrame) -> DataFrame:
    """One row per day (NULL day included): counts per known type and ``other`` for the rest.

    The type columns are fixed, so this is conditional counting in one aggregate rather than a
    ``pivot`` that would first scan for the distinct values.
    """
    et = F.col("event_type")
    known = et.isin(*EVENT_TYPES)
    return events.groupBy(day_label(event_timestamp(events)).alias("event_date")).agg(
        *[_count_if(et == t).alias(t) for t in EVENT_TYPES],
        _count_if(~known | et.isNull()).alias("other"),
    )


def event_time_quality(events: DataFrame, month_start: str = "2024-10-01", month_end: str = "2024-10-31") -> DataFrame:
    """Exactly four rows ``(kind, rows)``: in_month, outside_month, invalid, missing.

    The kind of each row is computed once in a projection (the parsed time is referenced by
    several conditions, so Catalyst keeps it a separate, once-evaluated column) and counted by
    condition in one global aggregate.
    """
    parsed = events.select(F.col("event_time").alias("raw"), event_timestamp(events).alias("ts"))
    day = F.to_date(F.col("ts"))
    in_month = day.between(F.lit(month_start).cast("date"), F.lit(month_end).cast("date"))
    kind = (
        F.when(F.col("raw").isNull(), "missing")
        .when(F.col("ts").isNull(), "invalid")
        .when(in_month, "in_month")
        .otherwise("outside_month")
    )
    kinds = ["in_month", "outside_month", "invalid", "missing"]
    counts = parsed.select(kind.alias("kind")).agg(*[_count_if(F.col("kind") == k).alias(k) for k in kinds])
    return counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("rows")) for k in kinds])
        ).alias("r")
    ).select("r.kind", "r.rows")


def column_null_profile(events: DataFrame) -> DataFrame:
    """Nine rows ``(column_name, null_count, non_null_count, distinct_values)``.

    Each column is counted by its own aggregation over a one-column scan (columnar reads make
    the nine scans cost about one full read), so no row is multiplied by the column count and
    values keep their type: doubles group by value with every NaN one value and -0.0 equal to
    0.0 (Spark normalises floating grouping keys). The nine small results are stacked.
    """
    columns = [c for c in EVENT_COLUMNS if c in events.columns]
    parts = []
    for pos, c in enumerate(columns):
        per_value = events.groupBy(F.col(c).alias("v")).agg(_count().alias("n"))
        parts.append(
            per_value.agg(
                F.lit(pos).alias("pos"),
                F.lit(c).alias("column_name"),
                F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
                F.coalesce(F.sum(F.when(F.col("v").isNotNull(), F.col("n"))), F.lit(0)).alias(
                    "non_null_count"
                ),
                _count_if(F.col("v").isNotNull()).alias("distinct_values"),
            )
        )
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.orderBy("pos").select(
        "column_name",
        F.col("null_count").cast("bigint"),
        F.col("non_null_count").cast("bigint"),
        "distinct_values",
    )


def timed_groups(grouped: DataFrame) -> DataFrame:
    """Drop the group of rows without a parseable time from an aggregate that counted them in
    ``_timed`` (``count(ts)``).

    Filtering on the NULL-ignoring count, which Catalyst cannot push below the aggregation,
    keeps the time text parsed once per row; a filter on the time itself would be pushed into
    the scan and parse it again.
    """
    return grouped.where(F.col("_timed") > 0).drop("_timed")


def hourly_activity_profile(events: DataFrame) -> DataFrame:
    """``(hour, events, purchases, users)`` per UTC hour over rows with a parseable time."""
    timed = with_time(events)
    return timed_groups(
        timed.groupBy(hour_of_day(F.col("ts")).alias("hour")).agg(
            _count().alias("events"),
            _count_if(F.col("event_type") == "purchase").alias("purchases"),
            F.count_distinct("user_id").alias("users"),
            F.count("ts").alias("_timed"),
        )
    )


def daily_active_users(events: DataFrame) -> DataFrame:
    """``(event_date, active_users, buyers)``: distinct users and distinct purchasers per day.

    Deduplicates to one row per (day, user) first, so the second aggregation counts plain rows.
    """
    timed = with_time(events).where(F.col("user_id").isNotNull())
    per_user_day = timed_groups(
        timed.groupBy(day_label(F.col("ts")).alias("event_date"), "user_id").agg(
            F.bool_or(F.col("event_type") == "purchase").alias("bought"),
            F.count("ts").alias("_timed"),
        )
    )
    return per_user_day.groupBy("event_date").agg(
        _count().alias("active_users"), _count_if(F.col("bought")).alias("buyers")
    )


def weekday_hour_purchase_matrix(events: DataFrame) -> DataFrame:
    """One row per ISO weekday with purchases; ``h00`` .. ``h23`` purchases per UTC hour."""
    timed = with_time(events.where(F.col("event_type") == "purchase"))
    hour = hour_of_day(F.col("ts"))
    return timed_groups(
        timed.groupBy(iso_weekday(F.col("ts")).cast("int").alias("weekday")).agg(
            *[_count_if(hour == h).alias(f"h{h:02d}") for h in range(24)],
            F.count("ts").alias("_timed"),
        )
    )


def dedup_events(events: DataFrame) -> DataFrame:
    """Each distinct row once, nine columns unchanged, with ``copies``; NULL equals NULL."""
    # Most rows are distinct, so counting within each scanned part first would only hold all of its rows in memory.
    dealt = events.repartition(tasks_for(events), *EVENT_COLUMNS)
    return dealt.groupBy(*EVENT_COLUMNS).agg(_count().alias("copies"))


# DuckDB statements of the same results over a table named shop_events, used in tests.

PARSED_EVENT_TIMES_DUCKDB = f"""
SELECT event_time AS event_time_text, {_TS} AS event_time, {_DAY} AS event_date FROM shop_events
"""
EVENTS_PER_DAY_AND_TYPE_DUCKDB = f"""
SELECT {_DAY} AS event_date, event_type, count(*) AS events FROM shop_events GROUP BY ALL
"""
DAILY_TYPE_COLUMNS_DUCKDB = f"""
SELECT {_DAY} AS event_date,
  count(*) FILTER (WHERE event_type = 'view') AS view,
  count(*) FILTER (WHERE event_type = 'cart') AS cart,
  count(*) FILTER (WHERE event_type = 'remove_from_cart') AS remove_from_cart,
  count(*) FILTER (WHERE event_type = 'purchase') AS purchase,
  count(*) FILTER (WHERE event_type IS NULL OR event_type NOT IN ('view', 'cart', 'remove_from_cart', 'purchase')) AS other
FROM shop_events GROUP BY 1
"""
EVENT_TIME_KINDS_DUCKDB = f"""
WITH k AS (SELECT CASE WHEN event_time IS NULL THEN 'missing'
                       WHEN {_TS} IS NULL THEN 'invalid'
                       WHEN CAST({_TS} AS DATE) BETWEEN DATE '2024-10-01' AND DATE '2024-10-31' THEN 'in_month'
                       ELSE 'outside_month' END AS kind FROM shop_events),
     kinds AS (SELECT * FROM (VALUES ('in_month'), ('outside_month'), ('invalid'), ('missing')) v(kind))
SELECT kinds.kind, count(k.kind) AS rows FROM kinds LEFT JOIN k USING (kind) GROUP BY kinds.kind
"""
COLUMN_PROFILE_DUCKDB = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS null_count, count({c}) AS non_null_count, "
    f"count(DISTINCT {c}) AS distinct_values FROM shop_events"
    for c in EVENT_COLUMNS
)
HOURLY_PROFILE_DUCKDB = f"""
SELECT CAST(hour({_TS}) AS INTEGER) AS hour, count(*) AS events,
  count(*) FILTER (WHERE event_type = 'purchase') AS purchases, count(DISTINCT user_id) AS users
FROM shop_events WHERE {_TS} IS NOT NULL GROUP BY 1
"""
DAILY_USERS_AND_BUYERS_DUCKDB = f"""
SELECT {_DAY} AS event_date, count(DISTINCT user_id) AS active_users,
  count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS buyers
FROM shop_events WHERE user_id IS NOT NULL AND {_TS} IS NOT NULL GROUP BY 1
"""
WEEKDAY_HOUR_PURCHASES_DUCKDB = f"""
SELECT CAST(isodow({_TS}) AS INTEGER) AS weekday,
  {", ".join(f"count(*) FILTER (WHERE hour({_TS}) = {h}) AS h{h:02d}" for h in range(24))}
FROM shop_events WHERE event_type = 'purchase' AND {_TS} IS NOT NULL GROUP BY 1
"""
DISTINCT_ROWS_WITH_COPIES_DUCKDB = f"""
SELECT {", ".join(EVENT_COLUMNS)}, count(*) AS copies FROM shop_events GROUP BY ALL
"""
