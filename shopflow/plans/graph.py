"""Product graph analyses: importance of products in the graph of visitor moves, and sets of
products carted or bought together.

PageRank iterates a join and an aggregation over the edge table, chaining several steps per
Spark job and checkpointing the rank vector between jobs into the session's shared folder. Frequent item sets use Spark ML's FP-Growth, which
distributes conditional pattern bases by item instead of listing every subset of each basket.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.plans.sequences import product_next_view_transitions
from shopflow.sources.tables import shared_work_dir

DAMPING = 0.85


def pagerank(
    spark: SparkSession,
    edges: DataFrame,
    damping: float = DAMPING,
    relative_error: float = 1e-3,
    max_iterations: int = 1000,
    iterations_per_job: int = 10,
) -> DataFrame:
    """``(product_id, rank)`` of a weighted directed graph given as ``(src, dst, weight)``.

    rank(v) = (1 - d) / N + d * (sum over u->v of rank(u) * w(u, v) / W(u) + D / N), where W(u) is
    u's total out-weight and D the total rank of nodes without out-edges. Ranks sum to 1.

    The job iterates x(v) <- (1 - d) / N + d * sum over u->v of x(u) * w(u, v) / W(u), which lets
    the rank of dangling nodes leak away; because that rank is redistributed uniformly, just like
    the teleport, the PageRank is exactly x / sum(x) at the fixed point. Each step reads the
    previous vector once (a join with the edge table plus a zero-weight self edge per node, then
    a sum per destination), so ``iterations_per_job`` steps are chained in one plan and then
    checkpointed into the shared checkpoint folder.

    x's update is a contraction by ``d`` in L1: after a step that changed x by c, x is within
    e = c * d / (1 - d) of its fixed point. Every x(v) is at least (1 - d) / N and sum(x) at
    least 1 - d, so stopping once e <= ``relative_error`` * (1 - d) / (N + 1) keeps every rank
    within ``relative_error`` (relative) of the exact PageRank.
    """
    shared_work_dir(spark)  # makes sure a checkpoint folder is set
    edges = edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight")).checkpoint()
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    moves = edges.join(out_weight, "src").select(
        "src", "dst", (F.col("weight") / F.col("out_w")).alias("p"), F.lit(False).alias("self")
    )
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    selfs = nodes.select(
        F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("p"), F.lit(True).alias("self")
    )
    transitions = moves.unionByName(selfs).checkpoint()
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "product_id BIGINT, rank DOUBLE")
    base = F.lit((1 - damping) / n)
    threshold = relative_error * (1 - damping) / (n + 1) * (1 - damping) / damping

    def step(x: DataFrame) -> DataFrame:
        messages = transitions.join(x.select(F.col("node").alias("src"), "x"), "src")
        return messages.groupBy(F.col("dst").alias("node")).agg(
            (base + F.lit(damping) * F.sum(F.col("x") * F.col("p"))).alias("x"),
            F.max(F.when(F.col("self"), F.col("x"))).alias("old"),
        )

    x = nodes.select("node", F.lit(1.0 / n).alias("x"))
    done = 0
    while done < max_iterations:
        for _ in range(min(iterations_per_job, max_iterations - done)):
            x = step(x.select("node", "x"))
            done += 1
        x = x.checkpoint()
        change = x.agg(F.sum(F.abs(F.col("x") - F.col("old")))).first()[0]
        if change <= threshold:
            break
    else:
        raise RuntimeError(f"PageRank has not converged after {max_iterations} iterations")
    total = x.agg(F.sum("x").alias("total"))
    return x.crossJoin(F.broadcast(total)).select(
        F.col("node").alias("product_id"), (F.col("x") / F.col("total")).alias("rank")
    )


def product_pagerank(spark: SparkSession, events: DataFrame, damping: float = DAMPING) -> DataFrame:
    """``(product_id, rank)`` over the graph of within-visit product transitions."""
    moves = product_next_view_transitions(events).select(
        F.col("from_product").alias("src"), F.col("to_product").alias("dst"), F.col("transitions").alias("weight")
    )
    return pagerank(spark, moves, damping)


def frequent_purchase_itemsets(events: DataFrame, min_share: float = 0.002, floor: int = 2) -> DataFrame:
    """``(items, freq)``: product sets in at least max(floor, ceil(min_share * B)) of the B
    visit baskets of carted or purchased products; items ascending."""
    rows = events.where(
        F.col("user_session").isNotNull()
        & F.col("product_id").isNotNull()
        & F.col("event_type").isin("cart", "purchase")
    )
    baskets = rows.groupBy("user_session").agg(F.collect_set("product_id").alias("items")).checkpoint()
    b = baskets.count()
    if b == 0:
        return events.sparkSession.createDataFrame([], "items ARRAY<BIGINT>, freq BIGINT")
    min_count = max(floor, math.ceil(min_share * b))
    # FP-Growth keeps sets with count >= ceil(minSupport * B); half a basket below min_count
    # makes that ceiling exactly min_count.
    model = FPGrowth(itemsCol="items", minSupport=(min_count - 0.5) / b).fit(baskets)
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint"))
