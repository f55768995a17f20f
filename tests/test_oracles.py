"""Each job against a DuckDB statement of the same result over the same tables."""

import os

import pytest

from shopflow import jobs
from shopflow.plans import activity, buyers, catalog, cleaning, monitoring, products, raw_lines, sequences, timings, visits
from tests.helpers import assert_same, duck, rows

UNORDERED = [
    (jobs.parse_event_time, activity.PARSED_EVENT_TIMES_DUCKDB),
    (jobs.activity_by_day_and_type, activity.EVENTS_PER_DAY_AND_TYPE_DUCKDB),
    (jobs.daily_activity_pivot, activity.DAILY_TYPE_COLUMNS_DUCKDB),
    (jobs.event_time_quality, activity.EVENT_TIME_KINDS_DUCKDB),
    (jobs.column_null_profile, activity.COLUMN_PROFILE_DUCKDB),
    (jobs.hourly_activity_profile, activity.HOURLY_PROFILE_DUCKDB),
    (jobs.daily_active_users, activity.DAILY_USERS_AND_BUYERS_DUCKDB),
    (jobs.weekday_hour_purchase_matrix, activity.WEEKDAY_HOUR_PURCHASES_DUCKDB),
    (jobs.dedup_events, activity.DISTINCT_ROWS_WITH_COPIES_DUCKDB),
    (jobs.category_code_id_conflicts, catalog.CODES_WITH_SEVERAL_IDS_DUCKDB),
    (jobs.product_attribute_conflicts, catalog.PRODUCTS_WITH_CONFLICTS_DUCKDB),
    (jobs.brand_share_normalized, catalog.NORMALIZED_BRAND_SHARES_DUCKDB),
    (jobs.category_level_rollup, catalog.CATEGORY_PREFIX_COUNTS_DUCKDB),
    (jobs.price_stats_by_category, catalog.PRICE_STATS_DUCKDB),
    (jobs.price_band_conversion, catalog.PRICE_BAND_COUNTS_DUCKDB),
    (jobs.product_conversion_rates, catalog.PRODUCT_TYPE_COUNTS_DUCKDB),
    (jobs.top_products_per_category, catalog.TOP_PRODUCTS_PER_CATEGORY_DUCKDB),
    (jobs.top_brands_per_day, catalog.TOP_BRANDS_PER_DAY_DUCKDB),
    (jobs.revenue_by_day, catalog.DAILY_REVENUE_DUCKDB),
    (jobs.session_summary, visits.VISIT_SUMMARIES_DUCKDB),
    (jobs.session_length_distribution, visits.VISIT_LENGTH_HISTOGRAM_DUCKDB),
    (jobs.funnel_by_category, visits.CATEGORY_VISIT_FUNNEL_DUCKDB),
    (jobs.cart_abandonment_by_day, visits.DAILY_CART_ABANDONMENT_DUCKDB),
    (jobs.time_to_first_purchase, visits.FIRST_VIEW_TO_PURCHASE_DUCKDB),
    (jobs.ordered_product_funnel, visits.ORDERED_FUNNEL_DUCKDB),
    (jobs.product_cart_abandonment, visits.PRODUCT_CART_ABANDONMENT_DUCKDB),
    (jobs.repeat_buyers, buyers.MULTI_DAY_BUYERS_DUCKDB),
    (jobs.new_vs_returning_buyers, buyers.NEW_AND_RETURNING_BUYERS_DUCKDB),
    (jobs.retention_cohorts, buyers.ACTIVITY_COHORTS_DUCKDB),
    (jobs.user_rfm, buyers.BUYER_RFM_DUCKDB),
    (jobs.sessionize_by_gap, sequences.GAP_VISITS_DUCKDB),
    (jobs.price_change_history, sequences.PRICE_PERIODS_DUCKDB),
    (jobs.product_next_view_transitions, sequences.PRODUCT_TRANSITIONS_DUCKDB),
    (jobs.best_label_per_analysis, timings.FASTEST_LABELS_DUCKDB),
    (jobs.suite_speedup_summary, timings.CLUSTER_SPEEDUPS_DUCKDB),
    (jobs.timing_log_audit, timings.SUITE_AUDIT_DUCKDB),
    (jobs.timing_summary_by_label, timings.LABEL_TIMING_SUMMARY_DUCKDB),
    (jobs.file_header_audit, raw_lines.FILE_HEADER_AUDIT_DUCKDB),
    (jobs.product_catalog, products.PRODUCT_CATALOG_DUCKDB),
    (jobs.open_cart_items, buyers.OPEN_CART_ITEMS_DUCKDB),
    (jobs.purchase_drop_days, monitoring.PURCHASE_DROP_DAYS_DUCKDB),
    (jobs.month_over_month_report, monitoring.MONTH_OVER_MONTH_DUCKDB),
    (jobs.cluster_break_even_rows, timings.BREAK_EVEN_ROWS_DUCKDB),
    (jobs.clean_event_table, cleaning.CLEAN_EVENTS_DUCKDB),
]
ORDERED = [
    (jobs.revenue_by_brand, catalog.BRAND_REVENUE_DUCKDB),
    (jobs.daily_conversion_comparison, timings.DAILY_CONVERSION_DUCKDB),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", UNORDERED, ids=[c[0].__name__ for c in UNORDERED])
def test_matches_duckdb(spark, data_dir, sf, job, sql):
    tables = os.path.join(data_dir, sf)
    assert_same(rows(job(spark, tables)), duck(tables, sql))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", ORDERED, ids=[c[0].__name__ for c in ORDERED])
def test_matches_duckdb_in_order(spark, data_dir, sf, job, sql):
    tables = os.path.join(data_dir, sf)
    assert_same(rows(job(spark, tables)), duck(tables, sql), ordered=True)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_suite_comparison_table(spark, data_dir, sf):
    tables = os.path.join(data_dir, sf)
    got = jobs.suite_comparison_table(spark, tables)
    assert got.columns[2:6] == ["cluster - dataframe", "cluster - sql", "local - dataframe", "local - sql"]
    assert_same(rows(got), duck(tables, timings.SUITE_COMPARISON_DUCKDB), ordered=True)
