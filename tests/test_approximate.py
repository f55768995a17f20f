"""Sketch and sample estimates against exact counts computed by DuckDB."""

import math
import os

import pytest

from shopflow.plans import approximate
from shopflow import jobs
from shopflow.plans import activity
from tests.helpers import duck, rows


@pytest.mark.parametrize("sf", ["sf0.1", "odd"])
def test_daily_unique_users_within_five_percent(spark, data_dir, sf):
    tables = os.path.join(data_dir, sf)
    exact = {d: n for d, n, _ in duck(tables, activity.DAILY_USERS_AND_BUYERS_DUCKDB)}
    approx = dict(rows(jobs.approx_daily_unique_users(spark, tables)))
    assert set(approx) == set(exact)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n


@pytest.mark.parametrize("sf", ["sf0.1", "odd"])
def test_distinct_buyers_within_five_percent(spark, data_dir, sf):
    tables = os.path.join(data_dir, sf)
    exact = dict(duck(tables, """
        SELECT product_id, count(DISTINCT user_id) FROM shop_events
        WHERE event_type = 'purchase' AND product_id IS NOT NULL AND user_id IS NOT NULL GROUP BY 1"""))
    approx = dict(rows(jobs.approx_distinct_buyers_per_product(spark, tables)))
    assert set(approx) == set(exact)
    assert all(abs(approx[p] - n) <= 0.05 * n for p, n in exact.items())


@pytest.mark.parametrize("sf", ["sf0.1", "odd"])
def test_heavy_hitters_bounds(spark, data_dir, sf):
    tables = os.path.join(data_dir, sf)
    counts = dict(duck(tables, "SELECT product_id, count(*) FROM shop_events WHERE product_id IS NOT NULL GROUP BY 1"))
    total = sum(counts.values())
    got = dict(rows(jobs.approx_heavy_hitter_products(spark, tables)))
    assert {p for p, n in counts.items() if n >= 0.01 * total} <= set(got)
    assert all(counts[p] >= 0.005 * total for p in got)
    assert all(abs(got[p] - counts[p]) <= 0.05 * counts[p] for p in got)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_price_quantiles_rank_bounds(spark, data_dir, sf):
    tables = os.path.join(data_dir, sf)
    prices = {}
    for code, price in duck(tables, """SELECT category_code, price FROM shop_events
            WHERE category_code IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)"""):
        prices.setdefault(code, []).append(price)
    got = {r[0]: r[1:] for r in rows(jobs.approx_price_quantiles_by_category(spark, tables))}
    assert set(got) == set(prices)
    for code, values in prices.items():
        values.sort()
        n = len(values)
        p50, p90, p99 = got[code]
        assert p50 <= p90 <= p99
        for q, v in zip((0.5, 0.9, 0.99), got[code]):
            assert v in values
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            # some rank r of v (lo < r <= hi) lies within 0.01 * n of q * n
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


@pytest.mark.parametrize("sf", ["sf0.1", "odd"])
def test_sampled_estimate_is_deterministic_and_bounded(spark, data_dir, sf):
    tables = os.path.join(data_dir, sf)
    exact = dict(duck(tables, "SELECT event_type, count(*) FROM shop_events GROUP BY 1"))
    first = rows(jobs.sampled_activity_estimate(spark, tables))
    assert sorted(first, key=str) == sorted(rows(jobs.sampled_activity_estimate(spark, tables)), key=str)
    f = 0.01
    for event_type, sampled, est in first:
        assert est == sampled / f
        n = exact[event_type]
        assert abs(est - n) <= 4 * math.sqrt(n * (1 - f) / f) + 1 / f


def test_small_groups_are_estimated_within_five_percent(spark):
    events = spark.range(300_000).selectExpr("id % 20000 AS product_id", "id AS user_id", "'purchase' AS event_type")
    found = approximate.approx_distinct_buyers_per_product(events)
    assert found.where("abs(approx_buyers - 15) > 0.75").count() == 0


def test_sample_does_not_depend_on_file_splits(spark, scratch):
    path = f"{scratch}/events"
    spark.range(200_000, numPartitions=2).selectExpr("'view' AS event_type", "id").write.parquet(path)
    samples = set()
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in ("128m", "100k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        samples.add(approximate.sampled_activity_estimate(spark.read.parquet(path)).first().sampled_rows)
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(samples) == 1
