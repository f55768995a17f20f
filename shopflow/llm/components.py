"""Connected components of a graph given as a table of links, and joins that no frequent key holds up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.intermediate import checkpointed

#: A key is frequent if it holds more than this share of the rows, and more than so many rows.
FREQUENT_SHARE, FREQUENT_ROWS = 1 / 1000, 1000


def join_facts(rows: DataFrame, facts: DataFrame, key: str, total: int, how: str = "inner") -> DataFrame:
    """``rows`` with the facts of their key.

    ``facts`` has one row per key, with ``members``, how many of the ``total`` rows have it. The facts of frequent keys
    are broadcast, so that their rows stay where they are; there are at most a thousand such keys. All others are
    joined by a shuffle.
    """
    frequent = F.col("members") > max(FREQUENT_ROWS, int(total * FREQUENT_SHARE))
    few = F.broadcast(facts.where(frequent))
    others = rows.join(few.select(key), key, "left_anti").join(facts.where(~frequent), key, how)
    return rows.join(few, key).unionByName(others)


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``links`` (columns a, b, numbers); the component is
    its smallest node.

    Alternates two steps until nothing changes: every node hands its larger neighbours, then its
    smaller ones, to the smallest node it knows. The number of rounds grows with the logarithm of
    the graph's size. Each round is checkpointed. Neighbours of a hub stay spread over all tasks.
    """
    links = links.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct()
    links = checkpointed(links)
    total, known = links.count(), None
    while True:
        both = links.unionByName(links.selectExpr("b AS a", "a AS b"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"), F.count("*").alias("members"))
        larger = join_facts(links.selectExpr("b AS a", "a AS b"), checkpointed(smallest), "a", total)
        larger = checkpointed(larger.select(F.col("b").alias("a"), F.col("m").alias("b")))
        smallest = checkpointed(larger.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("members")))
        smaller = join_facts(larger, smallest, "a", total).where("b <> m")
        smaller = smaller.select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = checkpointed(smaller.unionByName(smallest.select("a", F.col("m").alias("b"))).distinct())
        # Sums of hashes tell whether the set of links changed.
        total, *state = links.agg(F.count("*"), F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == known:
            break
        known = state
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(links.selectExpr("b AS node", "b AS component").distinct())
