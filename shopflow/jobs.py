"""Ready-to-run jobs over a folder of input tables.

Each job takes ``(spark, tables_dir)``, reads the tables it needs from ``tables_dir`` (see
:func:`shopflow.sources.tables.read_table`) and returns a lazy DataFrame. Jobs that write files
put them in a fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shopflow.plans import (
    activity,
    analyses,
    analyses_sql,
    approximate,
    buyers,
    catalog,
    cleaning,
    graph,
    models,
    monitoring,
    products,
    raw_lines,
    report,
    sequences,
    store,
    timings,
    visits,
)
from shopflow.sources.result_csv import read_result_csv, write_result_csv
from shopflow.sources.tables import fresh_run_dir, read_table

SHOP_EVENTS = "shop_events"
RAW_EVENT_LINES = "raw_event_lines"
TIMING_LOGS = "timing_logs"


def _over(table: str, plan: Callable[[DataFrame], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """The job that applies ``plan`` to one table."""

    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return plan(read_table(spark, tables_dir, table))

    job.__name__ = job.__qualname__ = plan.__name__
    job.__doc__ = plan.__doc__
    return job


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SHOP_EVENTS)


# The five count analyses, DataFrame form.
activity_distribution = _over(SHOP_EVENTS, analyses.activity_distribution)
top_purchased_products = _over(SHOP_EVENTS, analyses.top_purchased_products)
top_categories = _over(SHOP_EVENTS, analyses.top_categories)
top_brands = _over(SHOP_EVENTS, analyses.top_brands)
daily_purchase_trend = _over(SHOP_EVENTS, analyses.daily_purchase_trend)


# The same analyses as SQL text.
def activity_distribution_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses_sql.activity_distribution_sql(spark, _events(spark, tables_dir))


def top_purchased_products_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses_sql.top_purchased_products_sql(spark, _events(spark, tables_dir))


def top_categories_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses_sql.top_categories_sql(spark, _events(spark, tables_dir))


def top_brands_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses_sql.top_brands_sql(spark, _events(spark, tables_dir))


def daily_purchase_trend_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses_sql.daily_purchase_trend_sql(spark, _events(spark, tables_dir))


# Reports.
def analysis_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_run_dir(spark, "analysis_report")
    return report.analysis_report(spark, _events(spark, tables_dir), out)


def analysis_report_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_run_dir(spark, "analysis_report_sql")
    return report.analysis_report_sql(spark, _events(spark, tables_dir), out)


def result_parity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.result_parity(spark, _events(spark, tables_dir))


def export_result_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """top_brands saved as a headed CSV and read back, text and order unchanged."""
    path = os.path.join(fresh_run_dir(spark, "export_result_csv"), "04_top_brands.csv")
    write_result_csv(analyses.top_brands(_events(spark, tables_dir)), path)
    return read_result_csv(spark, path, "brand STRING, interaction_count BIGINT")


# Raw-line checks.
validate_raw_lines = _over(RAW_EVENT_LINES, raw_lines.validate_raw_lines)
file_header_audit = _over(RAW_EVENT_LINES, raw_lines.file_header_audit)


# Activity and quality profiles.
parse_event_time = _over(SHOP_EVENTS, activity.parse_event_time)
activity_by_day_and_type = _over(SHOP_EVENTS, activity.activity_by_day_and_type)
daily_activity_pivot = _over(SHOP_EVENTS, activity.daily_activity_pivot)
event_time_quality = _over(SHOP_EVENTS, activity.event_time_quality)
column_null_profile = _over(SHOP_EVENTS, activity.column_null_profile)
hourly_activity_profile = _over(SHOP_EVENTS, activity.hourly_activity_profile)
daily_active_users = _over(SHOP_EVENTS, activity.daily_active_users)
weekday_hour_purchase_matrix = _over(SHOP_EVENTS, activity.weekday_hour_purchase_matrix)
dedup_events = _over(SHOP_EVENTS, activity.dedup_events)


# Products, brands, categories and prices.
category_code_id_conflicts = _over(SHOP_EVENTS, catalog.category_code_id_conflicts)
product_attribute_conflicts = _over(SHOP_EVENTS, catalog.product_attribute_conflicts)
brand_share_normalized = _over(SHOP_EVENTS, catalog.brand_share_normalized)
category_level_rollup = _over(SHOP_EVENTS, catalog.category_level_rollup)
price_stats_by_category = _over(SHOP_EVENTS, catalog.price_stats_by_category)
price_band_conversion = _over(SHOP_EVENTS, catalog.price_band_conversion)
product_conversion_rates = _over(SHOP_EVENTS, catalog.product_conversion_rates)
top_products_per_category = _over(SHOP_EVENTS, catalog.top_products_per_category)
top_brands_per_day = _over(SHOP_EVENTS, catalog.top_brands_per_day)
revenue_by_brand = _over(SHOP_EVENTS, catalog.revenue_by_brand)
revenue_by_day = _over(SHOP_EVENTS, catalog.revenue_by_day)


# Visits.
session_summary = _over(SHOP_EVENTS, visits.session_summary)
session_length_distribution = _over(SHOP_EVENTS, visits.session_length_distribution)
funnel_by_category = _over(SHOP_EVENTS, visits.funnel_by_category)
cart_abandonment_by_day = _over(SHOP_EVENTS, visits.cart_abandonment_by_day)
time_to_first_purchase = _over(SHOP_EVENTS, visits.time_to_first_purchase)
ordered_product_funnel = _over(SHOP_EVENTS, visits.ordered_product_funnel)


# Buyers and cohorts.
repeat_buyers = _over(SHOP_EVENTS, buyers.repeat_buyers)
new_vs_returning_buyers = _over(SHOP_EVENTS, buyers.new_vs_returning_buyers)
retention_cohorts = _over(SHOP_EVENTS, buyers.retention_cohorts)
user_rfm = _over(SHOP_EVENTS, buyers.user_rfm)


# Ordered scans.
sessionize_by_gap = _over(SHOP_EVENTS, sequences.sessionize_by_gap)
price_change_history = _over(SHOP_EVENTS, sequences.price_change_history)
product_next_view_transitions = _over(SHOP_EVENTS, sequences.product_next_view_transitions)


# Sketches and samples.
approx_daily_unique_users = _over(SHOP_EVENTS, approximate.approx_daily_unique_users)
approx_distinct_buyers_per_product = _over(SHOP_EVENTS, approximate.approx_distinct_buyers_per_product)
approx_heavy_hitter_products = _over(SHOP_EVENTS, approximate.heavy_hitter_products)
approx_price_quantiles_by_category = _over(SHOP_EVENTS, approximate.approx_price_quantiles_by_category)
sampled_activity_estimate = _over(SHOP_EVENTS, approximate.sampled_activity_estimate)


# Timing logs and comparisons.
best_label_per_analysis = _over(TIMING_LOGS, timings.best_label_per_analysis)
suite_speedup_summary = _over(TIMING_LOGS, timings.suite_speedup_summary)
timing_log_audit = _over(TIMING_LOGS, timings.timing_log_audit)
timing_summary_by_label = _over(TIMING_LOGS, timings.timing_summary_by_label)
daily_conversion_comparison = _over(SHOP_EVENTS, timings.daily_conversion_comparison)


# Rewrites of the event table.
def rebalance_event_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = os.path.join(fresh_run_dir(spark, "rebalance"), "events.parquet")
    return store.rebalance_event_store(spark, _events(spark, tables_dir), out)


def write_events_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = os.path.join(fresh_run_dir(spark, "events_by_day"), "events.parquet")
    return store.write_events_by_day(spark, _events(spark, tables_dir), out)


# Product graph and item sets.
def product_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.product_pagerank(spark, _events(spark, tables_dir))


frequent_purchase_itemsets = _over(SHOP_EVENTS, graph.frequent_purchase_itemsets)


# Learned analyses.
user_segments_kmeans = _over(SHOP_EVENTS, models.user_segments_kmeans)
session_purchase_propensity = _over(SHOP_EVENTS, models.session_purchase_propensity)
daily_purchase_forecast = _over(SHOP_EVENTS, models.daily_purchase_forecast)
product_recommendations = _over(SHOP_EVENTS, models.product_recommendations)
suite_comparison_table = _over(TIMING_LOGS, timings.suite_comparison_table)
product_cart_abandonment = _over(SHOP_EVENTS, visits.product_cart_abandonment)


# Products, carts and reports over periods.
product_catalog = _over(SHOP_EVENTS, products.product_catalog)
open_cart_items = _over(SHOP_EVENTS, buyers.open_cart_items)
purchase_drop_days = _over(SHOP_EVENTS, monitoring.purchase_drop_days)
month_over_month_report = _over("shop_history", monitoring.month_over_month_report)
cluster_break_even_rows = _over("scaling_logs", timings.cluster_break_even_rows)


def clean_event_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned event table; rejected rows lie beside it."""
    events_path, rejected_path = cleaning.clean_outputs(fresh_run_dir(spark, "clean_events"))
    cleaning.clean_events(spark, _events(spark, tables_dir), events_path, rejected_path)
    return spark.read.parquet(events_path)
