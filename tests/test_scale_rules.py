"""Plans of every job: no cartesian products except with a one-row or bounded broadcast side."""

import os

import pytest

from shopflow import jobs

SKIP = {"analysis_report", "analysis_report_sql", "export_result_csv", "rebalance_event_store",
        "write_events_by_day", "product_pagerank", "frequent_purchase_itemsets", "user_segments_kmeans",
        "session_purchase_propensity", "daily_purchase_forecast", "clean_event_table"}
JOBS = sorted(
    name for name, fn in vars(jobs).items()
    if callable(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__ and name not in SKIP
)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_unbounded_cartesian_product(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert "CartesianProduct" not in plan


def test_cross_join_sides_are_bounded(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    for name in ("brand_share_normalized", "approx_heavy_hitter_products"):
        plan = _plan(getattr(jobs, name)(spark, tables))
        # the broadcast side is a global aggregate without grouping keys: exactly one row
        assert "HashAggregate(keys=[]" in plan, name
