"""Near-duplicate documents by an LSH forest over MinHash signatures.

1. A document is the set of its word shingles. Documents with equal word sequences form a class, of which only
   the smallest id goes on.
2. A signature of 64 MinHash values is sorted in 32 orders of these values. Documents that agree in the first values of
   an order form a region; similar documents share a region in almost every case.
3. The member with the most company, counted over all of its regions, is a region's centre. Each other member is
   compared with it, which joins the copies of one original without comparing them to each other.
4. Where a region still holds several groups, each member is compared with those after it in the sorted order, which
   share the longest prefix with it. So the depth of comparison follows the size of the region, and the number of
   comparisons grows with the number of documents.
5. Compared pairs first need similar signatures and are then confirmed on their full sets. Confirmed links are
   joined to groups; a group is named after its smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from shopflow.llm.components import connected_components, join_facts
from shopflow.llm.intermediate import checkpointed
from shopflow.llm.text_functions import per_text

#: MinHash values of a signature, one byte each.
SKETCH = 64
#: How far below the wanted similarity a signature's estimate may lie: five standard deviations.
MARGIN = 0.25
#: Sorted orders, and the values at their start that make a region. Of two documents with similarity 0.8, four values
#: agree in about 40 % of the orders; that none of 32 does is as good as impossible.
ORDERS, REGION_VALUES = 32, 4
#: Followers in a sorted order that a document is compared with.
FOLLOWERS = 3

_random = np.random.default_rng(7)
MULTIPLIERS = _random.integers(0, 2**64, SKETCH, np.uint64) | np.uint64(1)
FACTORS = _random.integers(0, 2**64, 16, np.uint64) | np.uint64(1)
#: For each order, the values that it sorts by: those of the region, then eight more.
SORTED_BY = np.array([_random.permutation(SKETCH)[: REGION_VALUES + 8] for _ in range(ORDERS)])


def _words(text: str) -> list[bytes]:
    """Words between ASCII white space, A to Z in lower case."""
    return text.encode("utf-8", "surrogatepass").lower().split()


def shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    """Hashes of the distinct runs of ``size`` words; fewer words count as one run."""
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < size:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        runs = (runs ^ hashed[k : k + len(runs)]) * FACTORS[k % len(FACTORS)]
        runs ^= runs >> np.uint64(32)
    return np.unique(runs)


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The low byte of each MinHash value."""
    least = np.full(SKETCH, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 4096):
        mixed = shingles[start : start + 4096, None] * MULTIPLIERS
        np.minimum(least, mixed.min(axis=0), out=least)
    # The least products all begin with zeros; mixing makes their low bits usable.
    return ((least * FACTORS[0]) >> np.uint64(48)).astype(np.uint8)


def _signature(size: int):
    fields = [("n", pa.int64()), ("content", pa.binary()), ("sketch", pa.binary())]

    def signature(text: str) -> dict:
        words = _words(text)
        if not words:
            return {"n": 0}
        shingles = shingle_hashes(words, size)
        content = xxhash.xxh3_128_digest(b" ".join(words))
        return {"n": len(shingles), "content": content, "sketch": minhash(shingles).tobytes()}

    return per_text(lambda: signature, "struct<n:bigint,content:binary,sketch:binary>", pa.struct(fields))


def _signatures(sketches: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), np.uint8).reshape(-1, SKETCH)


def _as_number(values: np.ndarray) -> np.ndarray:
    """The bytes of the last axis as one number, the first byte the highest."""
    number = np.zeros(values.shape[:-1], np.int64)
    for k in range(values.shape[-1]):
        number = number << 8 | values[..., k]
    return number


def _regions(sketches: pa.Array) -> pa.Array:
    """The region of each signature in every order."""
    values = _signatures(sketches)[:, SORTED_BY[:, :REGION_VALUES]]
    regions = _as_number(values) | np.arange(ORDERS) << 8 * REGION_VALUES
    ends = np.arange(len(regions) + 1, dtype=np.int32) * ORDERS
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(regions.ravel()))


def _later_values(regions: pa.Array, sketches: pa.Array) -> pa.Array:
    """What sorts each signature within its region."""
    order = regions.to_numpy() >> 8 * REGION_VALUES
    return pa.array(_as_number(np.take_along_axis(_signatures(sketches), SORTED_BY[order, REGION_VALUES:], 1)))


def _followers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of near neighbours in sorted rows (region, id, component) of one region but different components.

    A pair on two tasks is passed over, as each task reads an unbroken part of an order; other orders show it.
    """
    last = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.concatenate((last, [column.to_numpy() for column in batch.columns]), axis=1)
        region, ids, component = rows
        for step in range(1, FOLLOWERS + 1):
            apart = (region[step:] == region[:-step]) & (component[step:] != component[:-step])
            apart[: max(0, last.shape[1] - step)] = False  # already given with the last batch
            a, b = ids[:-step][apart], ids[step:][apart]
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])
        last = rows[:, -FOLLOWERS:]


def _sketch_similarity(x: pa.Array, y: pa.Array) -> pa.Array:
    """The share of equal values in pairs of sketches."""
    return pa.array((_signatures(x) == _signatures(y)).mean(axis=1), pa.float64())


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    shared = F.size(F.array_intersect("x", "y"))
    union = F.size("x") + F.size("y") - shared
    percent = round(100 * similarity)
    both = pairs.join(left, "a").join(right, "b")
    return both.where(100 * shared >= percent * union).select(pairs.columns)


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 5,
    similarity: float = 0.8,
) -> DataFrame:
    """One row per input row: the id, ``n_shingles`` and ``group_id``, the smallest id of its group.

    Two documents are linked if their sets of ``shingle_words`` words in a row have at least that
    Jaccard similarity; groups are the connected components. Words end at ASCII white space; A to Z count as
    lower case. Texts without words, NULL included, form groups of their own. Ids are whole numbers;
    rows with a NULL id take the group of equal texts, if there is one with an id.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    shingles = per_text(
        lambda: lambda text: shingle_hashes(_words(text), shingle_words).view(np.int64),
        "array<bigint>",
        pa.list_(pa.int64()),
    )
    sign = _signature(shingle_words)
    signed = checkpointed(texts.select("id", sign("text").alias("s")).select("id", "s.*"))
    total = signed.count()
    classes = (
        signed.where("content IS NOT NULL AND id IS NOT NULL")
        .groupBy("content")
        .agg(F.min("id").alias("class_id"), F.first("sketch").alias("sketch"), F.count("*").alias("members"))
    )
    classes = checkpointed(classes)
    firsts = checkpointed(classes.select(F.col("class_id").alias("id"), "sketch").dropDuplicates(["id"]))
    classes = classes.drop("sketch")

    entries = firsts.select("id", F.explode(arrow_udf(_regions, "array<bigint>")("sketch")).alias("region"))
    regions = checkpointed(entries.groupBy("region").agg(F.count("*").alias("members")).where("members > 1"))
    shared = checkpointed(join_facts(entries, regions, "region", total))
    company = shared.groupBy("id").agg(F.sum("members").alias("company"))
    centre = F.max(F.struct("company", (-F.col("id")).alias("id")))
    centres = shared.join(company, "id").groupBy("region").agg(centre.alias("c"), F.first("members").alias("members"))
    to_centre = join_facts(shared.drop("members"), checkpointed(centres), "region", total)
    to_centre = to_centre.selectExpr("id AS a", "-c.id AS b", "c.company").where("a <> b")
    alike = arrow_udf(_sketch_similarity, "double")

    def confirmed(pairs: DataFrame) -> DataFrame:
        a, b = firsts.toDF("a", "x"), firsts.toDF("b", "y")
        both = pairs.distinct().join(a, "a").join(b, "b")
        pairs = checkpointed(both.where(alike("x", "y") >= similarity - MARGIN).select(pairs.columns))
        wanted = pairs.selectExpr("explode(array(a, b)) AS id").distinct()
        sets = texts.join(wanted, "id").dropDuplicates(["id"]).select("id", shingles("text").alias("shingles"))
        return checkpointed(_confirmed(pairs, checkpointed(sets), similarity))

    links = confirmed(to_centre)
    # For now, a document's group is its linked centre with the most company, itself included.
    ends = links.select(F.explode(F.array("a", "b")).alias("id"), F.struct("company", "b").alias("centre"))
    nearest = ends.groupBy("id").agg(F.max("centre")["b"].alias("component"))
    grouped = shared.drop("members").join(nearest, "id", "left")
    grouped = checkpointed(grouped.select("region", "id", F.coalesce("component", "id").alias("component")))
    mixed = grouped.groupBy("region").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("members")
    )
    mixed = checkpointed(mixed.where("low < high").select("region", "members"))
    later = arrow_udf(_later_values, "bigint")("region", "sketch")
    sorted_by = ["region", "later", "id"]
    apart = join_facts(grouped, mixed, "region", total).join(firsts, "id").withColumn("later", later)
    apart = apart.select(*sorted_by, "component").repartitionByRange(*sorted_by).sortWithinPartitions(*sorted_by)
    more = confirmed(apart.select("region", "id", "component").mapInArrow(_followers, "a long, b long"))
    groups = connected_components(links.select("a", "b").unionByName(more))
    groups = groups.select(F.col("node").alias("class_id"), "component")
    named = classes.join(groups, "class_id", "left").select(
        "content", F.coalesce("component", "class_id").alias("group_id"), "members"
    )
    return join_facts(signed, checkpointed(named), "content", total, "left").select(
        F.col("id").alias(id_column),
        F.col("n").alias("n_shingles"),
        F.coalesce("group_id", "id").alias("group_id"),
    )
