"""PageRank against a NumPy power iteration, and item sets against a brute-force Apriori."""

import math
import os
from itertools import combinations

import numpy as np
import pytest

from shopflow import jobs
from shopflow.plans import graph, sequences
from tests.helpers import duck, rows


def _numpy_pagerank(edges, d=0.85, iterations=2000):
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    index = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    src = np.array([index[u] for u, _, _ in edges])
    dst = np.array([index[v] for _, v, _ in edges])
    w = np.array([float(x) for _, _, x in edges])
    out = np.zeros(n)
    np.add.at(out, src, w)
    p = w / out[src]
    dangling = out == 0
    r = np.full(n, 1.0 / n)
    for _ in range(iterations):
        inflow = np.zeros(n)
        np.add.at(inflow, dst, r[src] * p)
        r = (1 - d) / n + d * (inflow + r[dangling].sum() / n)
    return dict(zip(nodes, r))


def test_pagerank_within_a_tenth_of_a_percent(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    expected = _numpy_pagerank(duck(tables, sequences.PRODUCT_TRANSITIONS_DUCKDB))
    got = dict(rows(jobs.product_pagerank(spark, tables)))
    assert set(got) == set(expected)
    assert abs(sum(got.values()) - 1) < 1e-9
    assert all(abs(got[v] - r) <= 1e-3 * r for v, r in expected.items())


def test_pagerank_small_graph_with_dangling_node(spark):
    # a -> b (2), a -> c (1), b -> c (1); c has no out-edges
    edges = spark.createDataFrame([(1, 2, 2), (1, 3, 1), (2, 3, 1)], "src BIGINT, dst BIGINT, weight BIGINT")
    got = dict(rows(graph.pagerank(spark, edges)))
    expected = _numpy_pagerank([(1, 2, 2), (1, 3, 1), (2, 3, 1)])
    assert all(abs(got[v] - r) <= 1e-4 * r for v, r in expected.items())


def _apriori(baskets, min_count):
    counts = {}
    level = {frozenset([i]) for b in baskets for i in b}
    while level:
        found = {s: sum(1 for b in baskets if s <= b) for s in level}
        found = {s: c for s, c in found.items() if c >= min_count}
        counts.update(found)
        keys = list(found)
        level = {a | b for a, b in combinations(keys, 2) if len(a | b) == len(a) + 1}
    return {tuple(sorted(s)): c for s, c in counts.items()}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_frequent_itemsets_match_apriori(spark, data_dir, sf):
    tables = os.path.join(data_dir, sf)
    baskets = [frozenset(b) for (b,) in duck(tables, """
        SELECT list(DISTINCT product_id) FROM shop_events WHERE user_session IS NOT NULL
        AND product_id IS NOT NULL AND event_type IN ('cart', 'purchase') GROUP BY user_session""")]
    min_count = max(2, math.ceil(0.002 * len(baskets)))
    expected = _apriori(baskets, min_count)
    got = {tuple(items): freq for items, freq in rows(jobs.frequent_purchase_itemsets(spark, tables))}
    assert got == expected


def test_frequent_itemsets_find_larger_sets(spark):
    # made-up baskets where a pair and a triple are frequent
    data = [(f"s{i}", p, "cart") for i in range(6) for p in (1, 2, 3)] + [("s9", 4, "purchase"), ("s9", 1, "cart")]
    events = spark.createDataFrame(data, "user_session STRING, product_id BIGINT, event_type STRING")
    got = {tuple(items): freq for items, freq in rows(graph.frequent_purchase_itemsets(events))}
    assert got[(1, 2, 3)] == 6 and got[(1,)] == 7 and (4,) not in got
