"""Nearest vectors by largest inner product, with cross-polytope hashing.

Each hash table turns the vectors by a fast pseudo-random rotation (sign flips and Hadamard transforms)
and assigns each to its nearest signed axis. A query looks into the buckets of its nearest few axes
in every table; what it meets there is ranked by exact inner products.

Stored vectors are kept apart in bands of similar length, in which the nearest directions have the largest
inner products; a query searches every band. Queries that meet too few vectors are compared with all of
them. Equal vectors are searched once, whatever their number, and large buckets are split over tasks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from shopflow.llm.intermediate import checkpointed

TABLES, PROBES = 16, 8
#: Vectors, and queries, of one bucket that meet in one task.
PORTION = 20_000
#: How much longer the vectors of a band are than those of the one before.
BAND = 1.25


def _rotations(size: int) -> np.ndarray:
    """The sign flips of every table's three transforms."""
    return np.random.default_rng(11).choice([-1.0, 1.0], (TABLES, 3, size))


def _hadamard(vectors: np.ndarray) -> np.ndarray:
    """The Hadamard transform of each row, in place of a product with the full matrix."""
    step = 1
    while step < vectors.shape[1]:
        pairs = vectors.reshape(len(vectors), -1, 2, step)
        vectors = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2)
        vectors = vectors.reshape(len(pairs), -1)
        step *= 2
    return vectors


def buckets(vectors: np.ndarray, probes: int) -> np.ndarray:
    """For each vector the nearest signed axes of every table, numbered over all tables."""
    size = 1 << max(1, vectors.shape[1] - 1).bit_length()
    padded = np.zeros((len(vectors), size))
    padded[:, : vectors.shape[1]] = vectors
    found = []
    for table, flips in enumerate(_rotations(size)):
        turned = padded
        for signs in flips:
            turned = _hadamard(turned * signs)
        axes = np.argsort(np.hstack((-turned, turned)), axis=1)[:, :probes]
        found.append(axes + table * 2 * size)
    return np.hstack(found)


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    values = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(flat), -1)


def _bucket_column(vector: Column, probes: int) -> Column:
    """Buckets of stored vectors (one probe) or of queries (several)."""

    def hashed(vectors: pa.Array) -> pa.Array:
        if not len(vectors):
            return pa.array([], pa.list_(pa.int32()))
        found = buckets(_matrix(vectors), probes).astype(np.int32)
        offsets = np.arange(0, found.size + 1, found.shape[1], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.ravel()))

    hashed.__annotations__ = {"vectors": pa.Array, "return": pa.Array}
    return arrow_udf(hashed, "array<int>")(vector)


def _best_of(k: int):
    """The k best vectors of a bucket for each of its queries."""

    def best(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out = {"query": [], "id": [], "score": []}
        if len(queries) and len(vectors):
            ids = vectors["id"].to_numpy()
            order = np.argsort(ids, kind="stable")
            ids, stored = ids[order], _matrix(vectors["vector"])[order]
            asked, names = _matrix(queries["vector"]), queries["query"].to_numpy()
            for start in range(0, len(asked), 256):
                some = asked[start : start + 256]
                # Rounding makes equal vectors tie, so that the stable sort prefers smaller ids.
                rough = some @ stored.T
                largest = np.abs(rough).max(axis=1, keepdims=True)
                rough = np.round(rough / np.where(largest > 0, largest, 1), 12)
                top = np.argsort(-rough, axis=1, kind="stable")[:, :k]
                out["query"].append(np.repeat(names[start : start + 256], top.shape[1]))
                out["id"].append(ids[top].ravel())
                out["score"].append(np.einsum("qd,qkd->qk", some, stored[top]).ravel())
        joined = {name: np.concatenate(parts) if parts else [] for name, parts in out.items()}
        return pa.table({n: pa.array(v, pa.float64() if n == "score" else pa.int64()) for n, v in joined.items()})

    return best


def _best_met(asked: DataFrame, stored: DataFrame, k: int) -> DataFrame:
    """For each query the k best of the vectors in its buckets, of all bands: query, id, score."""

    def portions(rows: DataFrame, name: str, *places: str) -> DataFrame:
        return rows.groupBy(*places).agg(F.ceil(F.count("*") / PORTION).cast("int").alias(name))

    # One row for each band and signed axis of each table.
    split = portions(stored, "stored_in", "bucket", "band").join(portions(asked, "asked_in", "bucket"), "bucket")

    def dealt(rows: DataFrame, key: str, own: str, other: str, *places: str) -> DataFrame:
        rows = rows.join(F.broadcast(split.toDF(*split.columns)), [*places])
        rows = rows.withColumn(own, F.pmod(F.xxhash64(key), F.col(own)).cast("int"))
        return rows.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))

    keys = ("bucket", "band", "stored_in", "asked_in")
    met = (
        dealt(asked, "query", "asked_in", "stored_in", "bucket")
        .groupBy(*keys)
        .cogroup(dealt(stored, "id", "stored_in", "asked_in", "bucket", "band").groupBy(*keys))
        .applyInArrow(_best_of(k), "query long, id long, score double")
    )
    ranked = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    met = met.groupBy("query", "id").agg(F.max("score").alias("score"))
    return met.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).drop("rank")


def nearest(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """The k nearest other rows found for each query row: query_id, rank (from 1), id, score.

    ``is_query`` is a condition on the input's columns. The score is the exact inner product; ties go
    to the smaller id. Vectors that are NULL, zero, of another than the usual length, or that hold
    NULLs or non-finite numbers take no part, nor do rows with a NULL id. Ids are whole numbers; repeated rows of one id count once.
    """
    number = F.col("vector")
    usable = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"), is_query.alias("is_query")
    ).where(
        F.col("id").isNotNull()
        & number.isNotNull()
        & F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(number, lambda x: x != 0)
    )
    usual = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = usual["size"] if usual else 0
    usable = usable.where(F.size("vector") == size).dropDuplicates(["id"])

    # Of equal vectors, k and one more suffice: any query's own row is left out later.
    copies = Window.partitionBy("vector").orderBy("id")
    stored = usable.select("id", "vector").withColumn("copy", F.row_number().over(copies))
    stored = stored.where(F.col("copy") <= k + 1).drop("copy")
    asked = usable.where("is_query").groupBy("vector").agg(F.min("id").alias("query"))

    squares = F.aggregate(number, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    band = F.round(F.log(squares) / (2 * math.log(BAND))).cast("int")
    stored = stored.withColumn("band", band).withColumn("bucket", _bucket_column(number, 1))
    stored = checkpointed(stored.withColumn("bucket", F.explode("bucket")))
    asked = asked.withColumn("bucket", _bucket_column(number, PROBES))
    asked = checkpointed(asked.withColumn("bucket", F.explode("bucket")))
    asked = asked.toDF(*asked.columns)  # columns of its own, apart from those of the stored vectors

    found = checkpointed(_best_met(asked, stored, k + 1))
    enough = found.groupBy("query").count().where(F.col("count") > k)
    short = checkpointed(asked.dropDuplicates(["query"]).join(enough, "query", "left_anti"))
    if not short.isEmpty():
        one = {"bucket": F.lit(0), "band": F.lit(0)}
        everything = stored.dropDuplicates(["id"]).withColumns(one)
        rest = _best_met(short.withColumn("bucket", F.lit(0)), everything, k + 1)
        found = found.join(short.select("query"), "query", "left_anti").unionByName(rest)

    queries = usable.where("is_query").select(F.col("id").alias("query_id"), "vector")
    first = asked.select("vector", "query").distinct()
    answers = queries.join(first, "vector").select("query_id", "query").join(found, "query")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        answers.where("id <> query_id")
        .select("query_id", F.row_number().over(ranked).alias("rank"), F.col("id").alias(id_column), "score")
        .where(F.col("rank") <= k)
    )
