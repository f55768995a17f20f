"""Physical plans: filters and columns reach the scan, top-k avoids a global sort, no Python."""

import os
import re

import pytest

from shopflow import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_top_k_pushes_filter_and_prunes_columns(spark, tables):
    plan = _plan(jobs.top_purchased_products(spark, tables))
    assert "EqualTo(event_type,purchase)" in plan
    assert "ReadSchema: struct<event_type:string,product_id:bigint>" in plan
    assert "TakeOrderedAndProject" in plan


def test_sql_form_plans_like_the_frame_form(spark, tables):
    frame = jobs.top_brands(spark, tables)
    sql = jobs.top_brands_sql(spark, tables)
    assert frame.sameSemantics(sql)


@pytest.mark.parametrize(
    "job",
    [jobs.activity_distribution, jobs.daily_purchase_trend, jobs.session_summary, jobs.sessionize_by_gap,
     jobs.column_null_profile, jobs.price_change_history, jobs.validate_raw_lines],
)
def test_no_python_in_plans(spark, tables, job):
    plan = _plan(job(spark, tables))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_ordered_scan_does_not_partition_by_key_alone(spark, tables):
    plan = _plan(jobs.sessionize_by_gap(spark, tables))
    # the row-level window is partitioned by user and hour bucket, never by user alone
    assert "hashpartitioning(user_id" in plan
    assert "Window [row_number()" not in plan or "_bucket" in plan


READS = {
    "activity_distribution": {"event_type"},
    "top_categories": {"category_code"},
    "top_brands": {"brand"},
    "daily_purchase_trend": {"event_type", "event_time"},
    "hourly_activity_profile": {"event_time", "event_type", "user_id"},
    "daily_active_users": {"event_time", "event_type", "user_id"},
    "category_code_id_conflicts": {"category_code", "category_id"},
    "price_stats_by_category": {"category_code", "price"},
    "revenue_by_brand": {"event_type", "brand", "price"},
    "session_length_distribution": {"user_session"},
    "sessionize_by_gap": {"event_time", "user_id"},
    "price_change_history": {"event_time", "product_id", "price"},
    "repeat_buyers": {"event_time", "event_type", "user_id"},
    "approx_daily_unique_users": {"event_time", "user_id"},
    "best_label_per_analysis": {"run_id", "suite_id", "label", "analysis", "seconds", "logged_at"},
}


@pytest.mark.parametrize("name", sorted(READS))
def test_scans_read_only_needed_columns(spark, tables, name):
    plan = _plan(getattr(jobs, name)(spark, tables))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas
    for schema in schemas:
        columns = {field.split(":")[0] for field in schema.split(",")}
        assert columns <= READS[name], (name, columns)
