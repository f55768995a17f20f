import os

import pytest

from shopflow import jobs
from shopflow.plans import analyses
from tests.helpers import assert_same, duck, rows

CASES = [
    (jobs.activity_distribution, analyses.EVENTS_PER_TYPE_DUCKDB),
    (jobs.top_purchased_products, analyses.TOP_PURCHASED_PRODUCTS_DUCKDB),
    (jobs.top_categories, analyses.TOP_CATEGORIES_DUCKDB),
    (jobs.top_brands, analyses.TOP_BRANDS_DUCKDB),
    (jobs.daily_purchase_trend, analyses.DAILY_PURCHASES_DUCKDB),
    (jobs.activity_distribution_sql, analyses.EVENTS_PER_TYPE_DUCKDB),
    (jobs.top_purchased_products_sql, analyses.TOP_PURCHASED_PRODUCTS_DUCKDB),
    (jobs.top_categories_sql, analyses.TOP_CATEGORIES_DUCKDB),
    (jobs.top_brands_sql, analyses.TOP_BRANDS_DUCKDB),
    (jobs.daily_purchase_trend_sql, analyses.DAILY_PURCHASES_DUCKDB),
    (jobs.export_result_csv, analyses.TOP_BRANDS_DUCKDB),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_in_order(spark, data_dir, sf, job, sql):
    tables = os.path.join(data_dir, sf)
    assert_same(rows(job(spark, tables)), duck(tables, sql), ordered=True)
