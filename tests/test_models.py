"""Learned analyses: structure of the outputs and held-out quality of the propensity model."""

import datetime as dt
import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from shopflow import jobs
from shopflow.plans import models
from shopflow.plans.analyses import daily_purchase_trend
from tests.helpers import rows


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_segments_cover_every_buyer_once(spark, tables):
    seg = jobs.user_segments_kmeans(spark, tables)
    rfm = jobs.user_rfm(spark, tables)
    assert seg.count() == rfm.count() == seg.select("user_id").distinct().count()
    assert {r[0] for r in seg.select("segment").distinct().collect()} <= {0, 1, 2, 3}


def test_propensity_ranks_later_visits_better_than_chance(spark, tables):
    scored = jobs.session_purchase_propensity(spark, tables)
    later = scored.where(F.col("first_time") >= F.lit(dt.datetime(2024, 10, 22)).cast("timestamp_ntz"))
    later = later.select(F.col("propensity").alias("rawPrediction"), F.col("bought").cast("double").alias("label"))
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(later)
    assert auc > 0.55
    assert all(0.0 <= p <= 1.0 for (p,) in scored.select("propensity").collect())


def test_events_after_a_purchase_change_no_feature(spark):
    schema = "event_time string, event_type string, product_id long, price double, user_session string"
    visit = [("10:00:00", "view", 1), ("10:01:00", "cart", 1), ("10:02:00", "purchase", 1)]
    later = [("10:03:00", "view", 2), ("10:04:00", "cart", 3), ("10:05:00", "purchase", 3), ("10:06:00", "remove_from_cart", 3)]

    def features(events):
        table = [(f"2024-10-01 {time} UTC", kind, product, 9.0 * product, "s") for time, kind, product in events]
        return rows(models.visit_features(spark.createDataFrame(table, schema)))

    assert features(visit) == features(visit + later) and features(visit)[0][2:6] == (1.0, 1.0, 0.0, 1.0)


def test_forecast_of_the_last_week_beats_the_week_before(spark, data_dir):
    events = spark.read.parquet(os.path.join(data_dir, "sf0.1", "shop_events.parquet"))
    daily = {d: n for d, n in rows(daily_purchase_trend(events)) if d is not None}
    known = events.where("event_time < '2024-10-25'")
    error = naive = 0
    for day, forecast in rows(models.daily_purchase_forecast(known, horizon_days=7)):
        week_ago = str(dt.date.fromisoformat(day) - dt.timedelta(days=7))
        error += abs(daily.get(day, 0) - forecast)
        naive += abs(daily.get(day, 0) - daily.get(week_ago, 0))
    assert error < naive


def test_forecast_covers_the_next_two_weeks(spark, tables):
    got = rows(jobs.daily_purchase_forecast(spark, tables))
    last = max(d for d, _ in rows(jobs.daily_purchase_trend(spark, tables)) if d is not None)
    start = dt.date.fromisoformat(last)
    assert [d for d, _ in got] == [str(start + dt.timedelta(days=i)) for i in range(1, 15)]
    assert all(v >= 0 for _, v in got)


def test_recommendations_are_ranked_and_not_yet_bought(spark, tables):
    recs = rows(jobs.product_recommendations(spark, tables))
    events = spark.read.parquet(os.path.join(tables, "shop_events.parquet"))
    bought = {(r[0], r[1]) for r in events.where("event_type = 'purchase'").select("user_id", "product_id").collect()}
    per_user = {}
    for user, rank, product, score in recs:
        per_user.setdefault(user, []).append((rank, product, score))
        assert (user, product) not in bought
    assert set(per_user) == {u for (u,) in events.where("user_id IS NOT NULL").select("user_id").distinct().collect()}
    for items in per_user.values():
        items.sort()
        assert [r for r, _, _ in items] == list(range(1, 11)) and len({p for _, p, _ in items}) == 10
        assert all(a[2] >= b[2] for a, b in zip(items, items[1:]))
    assert len({product for _, _, product, _ in recs}) > 1000  # not only the popular ones


def test_short_recommendations_are_filled_up(spark):
    schema = "event_time string, event_type string, product_id long, user_id long, user_session string"
    table = [
        # Made-up visits: user 1 moves between products 1 and 2, and 3 and 4; users 2 and 3 are alone with theirs.
        *[(f"2024-10-01 10:0{p}:00 UTC", "view", p, 1, f"s{(p - 1) // 2}") for p in (1, 2, 3, 4)],
        ("2024-10-01 11:00:00 UTC", "purchase", 3, 1, "s5"),
        ("2024-10-01 11:00:00 UTC", "purchase", 5, 2, "s6"),
        ("2024-10-01 11:00:00 UTC", "remove_from_cart", None, 3, "s7"),
    ]
    events = spark.createDataFrame(table, schema)
    recs = sorted(rows(models.product_recommendations(events, k=3)))
    # User 1 last touched product 3, next to 4; then come neighbours of the other products.
    assert recs == [
        (1, 1, 4, 1.0), (1, 2, 1, 0.0), (1, 3, 2, 0.0),
        (2, 1, 3, 0.0), (2, 2, 1, 0.0), (2, 3, 2, 0.0),
        (3, 1, 3, 0.0), (3, 2, 1, 0.0), (3, 3, 2, 0.0),
    ]
    assert models.product_recommendations(events, k=9).count() == 4 + 4 + 5
    assert models.product_recommendations(events.limit(0)).count() == 0
