"""The bucketed ordered scan against a plain per-key Python scan, on made-up skewed times."""

import datetime as dt
import random

from pyspark.sql import functions as F

from shopflow.functions import seconds_between
from shopflow.operators.sequence import ordered_segments
from tests.helpers import rows

BASE = dt.datetime(2024, 10, 1)


def _made_up_times(seed):
    rng = random.Random(seed)
    out = []
    for key, n in ((1, 1500), (2, 40), (3, 5), (4, 1)):  # key 1 holds most rows
        t = BASE
        for _ in range(n):
            step = rng.choice([0, 30, 600, 1799, 1800, 1801, 3600, 5400, 86400])
            t = t + dt.timedelta(seconds=step)
            out.append((key, t))
            if rng.random() < 0.1:
                out.append((key, t))  # a repeated row
    rng.shuffle(out)
    return out


def _python_visits(data, gap=1800):
    visits = {}
    for key in {k for k, _ in data}:
        times = sorted(t for k, t in data if k == key)
        number, prev = 0, None
        for t in times:
            if prev is None or (t - prev).total_seconds() > gap:
                number += 1
            visits.setdefault((key, number), []).append(t)
            prev = t
    return sorted((k, n, min(ts), max(ts), len(ts)) for (k, n), ts in visits.items())


def test_gap_visits_match_python(spark):
    for seed in (1, 2, 3):
        data = _made_up_times(seed)
        df = spark.createDataFrame(data, "k BIGINT, ts TIMESTAMP_NTZ").repartition(5)
        numbered = ordered_segments(
            df,
            keys=["k"],
            order=["ts"],
            bucket=F.date_trunc("hour", F.col("ts")),
            is_start=lambda prev, cur: prev("ts").isNull() | (seconds_between(prev("ts"), cur("ts")) > 1800),
            number_col="visit",
        )
        got = numbered.groupBy("k", "visit").agg(
            F.min("ts").alias("a"), F.max("ts").alias("b"), F.sum("n").alias("n")
        )
        assert sorted(rows(got)) == _python_visits(data)


def test_previous_values_cross_empty_buckets(spark):
    # made-up prices for one product, hours apart, with equal prices across empty hours
    data = [(7, BASE + dt.timedelta(hours=h), p) for h, p in [(0, 1.0), (5, 1.0), (5, 2.0), (30, 2.0), (31, 1.0)]]
    df = spark.createDataFrame(data, "k BIGINT, ts TIMESTAMP_NTZ, price DOUBLE")
    out = ordered_segments(
        df, keys=["k"], order=["ts", "price"], carry=["price"], bucket=F.date_trunc("hour", F.col("ts")),
        is_start=lambda prev, cur: prev("price").isNull() | (cur("price") != prev("price")), number_col="period",
    )
    got = sorted((r.ts, r.price, r.prev_price, r.period) for r in out.collect())
    assert [(p, q, n) for _, p, q, n in got] == [(1.0, None, 1), (1.0, 1.0, 1), (2.0, 1.0, 2), (2.0, 2.0, 2), (1.0, 2.0, 3)]


def test_next_values_cross_empty_buckets(spark):
    # made-up times for two keys, with empty hours between rows
    data = [(1, BASE + dt.timedelta(hours=h)) for h in (0, 0.5, 7, 30)] + [(2, BASE)]
    df = spark.createDataFrame(data, "k BIGINT, ts TIMESTAMP_NTZ")
    out = ordered_segments(
        df, keys=["k"], order=["ts"], bucket=F.date_trunc("hour", F.col("ts")),
        is_start=lambda prev, cur: prev("ts").isNull(), next_prefix="next_",
    )
    got = sorted((r.k, r.ts, r.prev_ts, r.next_ts) for r in out.collect())
    times = [t for _, t in data[:4]]
    assert got == [
        (1, times[0], None, times[1]), (1, times[1], times[0], times[2]),
        (1, times[2], times[1], times[3]), (1, times[3], times[2], None), (2, BASE, None, None),
    ]
