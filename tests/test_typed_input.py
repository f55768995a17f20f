"""Every analysis gives the same result on the ingested table (event_time as TIMESTAMP_NTZ) as on
the exported text, except for rows whose text does not parse (NULL either way)."""

import os

import pytest
from pyspark.sql import functions as F

from shopflow.functions import parse_event_time
from shopflow.plans import activity, analyses, approximate, buyers, catalog, sequences, visits
from tests.helpers import assert_same, rows

ANALYSES = [
    analyses.activity_distribution, analyses.top_purchased_products, analyses.top_categories,
    analyses.top_brands, analyses.daily_purchase_trend, activity.activity_by_day_and_type,
    activity.daily_activity_pivot, activity.hourly_activity_profile, activity.daily_active_users,
    activity.weekday_hour_purchase_matrix, catalog.top_brands_per_day, catalog.revenue_by_day,
    visits.session_summary, visits.cart_abandonment_by_day, visits.time_to_first_purchase,
    visits.ordered_product_funnel, buyers.repeat_buyers, buyers.new_vs_returning_buyers,
    buyers.retention_cohorts, buyers.user_rfm, sequences.sessionize_by_gap,
    sequences.price_change_history, sequences.product_next_view_transitions,
    approximate.approx_daily_unique_users,
]


@pytest.fixture(scope="module")
def both(spark, data_dir):
    text = spark.read.parquet(os.path.join(data_dir, "odd", "shop_events.parquet"))
    typed = text.withColumn("event_time", parse_event_time(F.col("event_time")))
    return text, typed


@pytest.mark.parametrize("analysis", ANALYSES, ids=[f.__name__ for f in ANALYSES])
def test_same_result_on_typed_table(both, analysis):
    text, typed = both
    assert_same(rows(analysis(typed)), rows(analysis(text)))
