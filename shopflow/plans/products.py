"""The product table that follows from the events, and how a new delivery differs from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions import event_timestamp
from shopflow.functions.event_time import utc_instant
from shopflow.plans.analyses import EVENT_TS_DUCKDB
from shopflow.plans.cleaning import folded_text


def product_catalog(events: DataFrame) -> DataFrame:
    """One row per product: its current category, brand and price, and when it was first and last seen.

    Each attribute is taken on its own, from the latest event with a usable value (of several at one time the smallest):
    not NULL, a price also finite and above 0, a brand also not blank. Brands are compared without case and surrounding
    white space. Events without a product or a readable time are left out.
    """
    price, brand = F.col("price"), folded_text("brand")
    usable_price = F.when((price > 0) & (price < float("inf")), price)  # NaN is above infinity
    rows = events.withColumn("time", event_timestamp(events)).where("product_id IS NOT NULL AND time IS NOT NULL")
    # A product has few combinations of values, so a best-seller is reduced before the shuffle.
    attributes = {"category_id": F.col("category_id"), "category_code": F.col("category_code"), "brand": brand, "price": usable_price}
    seen = rows.groupBy("product_id", *(value.alias(name) for name, value in attributes.items())).agg(
        F.min("time").alias("first"), F.max("time").alias("last")
    )

    def latest(name: str) -> Column:
        age = -F.unix_micros(utc_instant(F.col("last")))
        return F.min(F.when(F.col(name).isNotNull(), F.struct(age.alias("age"), F.col(name).alias("value"))))["value"].alias(name)

    return seen.groupBy("product_id").agg(
        *map(latest, attributes), F.min("first").alias("first_seen"), F.max("last").alias("last_seen")
    )


def catalog_changes(delivery: DataFrame, stored: DataFrame) -> DataFrame:
    """Products of a delivery's events that the stored events lack (``new``) or describe otherwise (``changed``).

    Compared are category id, brand and price of :func:`product_catalog`, NULL equal to NULL.
    """
    compared = ["category_id", "brand", "price"]
    new, old = (
        product_catalog(events).select("product_id", *(F.col(c).alias(f"{side}_{c}") for c in compared))
        for side, events in (("new", delivery), ("stored", stored))
    )
    both = new.join(old.withColumn("known", F.lit(True)), "product_id", "left")
    differs = F.lit(False)
    for name in compared:
        differs |= ~F.col(f"new_{name}").eqNullSafe(F.col(f"stored_{name}"))
    status = F.when(F.col("known").isNull(), "new").when(differs, "changed")
    columns = [f"{side}_{name}" for name in compared for side in ("new", "stored")]
    return both.withColumn("status", status).where("status IS NOT NULL").select("product_id", "status", *columns)


# DuckDB statement of the product table over a table named shop_events.
_LATEST = "(SELECT {0} FROM t WHERE t.product_id = p.product_id AND {0} IS NOT NULL ORDER BY ts DESC, {0} LIMIT 1)"
PRODUCT_CATALOG_DUCKDB = f"""
WITH t AS MATERIALIZED (SELECT DISTINCT product_id, {EVENT_TS_DUCKDB} AS ts, category_id, category_code,
    nullif(lower(regexp_replace(brand, '^\\s+|\\s+$', '', 'g')), '') AS brand,
    CASE WHEN price > 0 AND isfinite(price) THEN price END AS price
  FROM shop_events WHERE product_id IS NOT NULL AND {EVENT_TS_DUCKDB} IS NOT NULL)
SELECT product_id, {", ".join(_LATEST.format(c) for c in ("category_id", "category_code", "brand", "price"))},
  min(ts), max(ts)
FROM t AS p GROUP BY product_id
"""
