"""Eleven made-up raw events covering midnight, duplicates, a daylight-saving gap, bad values,
a short row, NULL keys, mixed case and ties; results must not depend on the session zone."""

import gzip
import os

import pytest

from shopflow.plans import analyses, analyses_sql
from shopflow.plans.ingest import check_output_location, ingest
from tests.helpers import rows

# Made-up export lines for the test.
LINES = """event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session
2020-04-01 00:00:00 UTC,view,1,9000000000000000001,home.lamp,acme,10.50,7,s1
2020-04-01 23:59:59 UTC,purchase,1,9000000000000000001,home.lamp,acme,10.50,7,s1
2020-04-01 23:59:59 UTC,purchase,1,9000000000000000001,home.lamp,acme,10.50,7,s1
2020-04-02 00:00:00 UTC,purchase,3,20,,zeta,5.00,8,s2
2020-04-04 12:00:00 UTC,purchase,2,30,home.lamp.led,,7.25,8,s2
2020-03-08 02:30:00 UTC,purchase,,30,home.lamp.led,Acme,7.25,9,s3
not a time,purchase,1,9000000000000000001,home.lamp,acme,10.50,9,s3
2020-04-02 08:00:00 UTC,Purchase,3,20,"",zeta,5.00,8,s2
2020-04-02 09:00:00 UTC,cart,3,20,,zeta,oops,8,s2
2020-04-02 10:00:00 UTC,,2,30,home.lamp.led,,7.25,8,s2
2020-04-02 11:00:00 UTC,view,2
"""

EXPECTED = {
    "1_activity_distribution": [("purchase", 6), ("view", 2), ("Purchase", 1), ("cart", 1), (None, 1)],
    "2_top_10_purchased_products": [(1, 3), (2, 1), (3, 1), (None, 1)],
    "3_top_categories": [("home.lamp", 4), ("home.lamp.led", 3)],
    "4_top_brands": [("acme", 4), ("zeta", 3), ("Acme", 1)],
    "5_daily_purchase_trend": [(None, 1), ("2020-03-08", 1), ("2020-04-01", 2), ("2020-04-02", 1), ("2020-04-04", 1)],
}


def _land(folder, text):
    os.makedirs(folder, exist_ok=True)
    with gzip.open(os.path.join(folder, "events.csv.gz"), "wt", encoding="utf-8") as f:
        f.write(text)


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/New_York"])
def test_ingest_and_analyses_in_any_zone(spark, scratch, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        landing, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
        _land(landing, LINES)
        assert ingest(spark, landing, out) == 11
        assert ingest(spark, landing, out) == 11  # replaced, not appended
        events = spark.read.parquet(out)
        assert events.where("event_time IS NULL").count() == 1
        assert events.where("price IS NULL").count() == 2
        assert events.where("category_id = 9000000000000000001").count() == 4
        for name, expected in EXPECTED.items():
            assert rows(analyses.ANALYSES[name](events)) == expected, name
            assert rows(analyses_sql.SQL_ANALYSES[name](spark, events)) == expected, name
        assert rows(analyses.top_purchased_products(events, k=2)) == [(1, 3), (2, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_text_times_give_same_days_in_any_zone(spark, scratch):
    landing = os.path.join(scratch, "in")
    _land(landing, LINES)
    raw = spark.read.csv(landing, header=True, schema="event_time STRING, event_type STRING, product_id BIGINT, "
                         "category_id BIGINT, category_code STRING, brand STRING, price DOUBLE, user_id BIGINT, user_session STRING")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert rows(analyses.daily_purchase_trend(raw)) == EXPECTED["5_daily_purchase_trend"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_header_only_file_gives_empty_results(spark, scratch):
    landing, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    _land(landing, LINES.splitlines()[0] + "\n")
    assert ingest(spark, landing, out) == 0
    events = spark.read.parquet(out)
    for name, fn in analyses.ANALYSES.items():
        result = fn(events)
        assert rows(result) == []
        assert result.schema == analyses_sql.SQL_ANALYSES[name](spark, events).schema


def test_refuses_output_inside_input(scratch):
    with pytest.raises(ValueError):
        check_output_location(scratch, os.path.join(scratch, "out"))
    with pytest.raises(ValueError):
        check_output_location(scratch, scratch + "/")
    check_output_location(os.path.join(scratch, "in"), os.path.join(scratch, "in2"))


def test_top_k_is_prefix_of_top_k_plus_one(spark, data_dir):
    events = spark.read.parquet(os.path.join(data_dir, "sf0.1", "shop_events.parquet"))
    for k in (3, 10):
        assert rows(analyses.top_purchased_products(events, k)) == rows(analyses.top_purchased_products(events, k + 1))[:k]
        assert rows(analyses.top_brands(events, k)) == rows(analyses.top_brands(events, k + 1))[:k]


def test_invariants(spark, data_dir):
    events = spark.read.parquet(os.path.join(data_dir, "odd", "shop_events.parquet"))
    dist = dict(rows(analyses.activity_distribution(events)))
    assert sum(dist.values()) == events.count()
    assert sum(n for _, n in rows(analyses.daily_purchase_trend(events))) == dist["purchase"]
    repartitioned = events.repartition(13)
    assert rows(analyses.activity_distribution(repartitioned)) == rows(analyses.activity_distribution(events))
