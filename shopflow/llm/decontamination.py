"""Benchmark items that leaked into training documents.

The benchmark is small beside the corpus, so its items are indexed and every passage of every
document is a query:

* The index is inverted: for each term, the items having it and their BM25 weights. Weights are divided by
  the score an item gives itself, so one threshold (a share of the item's own weight) suits all.
* Items lie in blocks, and each term knows its largest weight in every block. A passage is scored
  against a block's items only if the sum of those largest weights reaches the threshold.
* Everything above the threshold is retrieved and verified: most of the question's words must lie in short
  runs that occur in the passage, and half of the answer's in pairs. A changed word so costs little more than itself.

An item's last sentence is its answer, what comes before its question; an item of one sentence is
all question. Words are compared in lower case without punctuation.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.text_functions import per_text

K1, B = 1.2, 0.75
#: Blocks of an index, unless they would hold fewer items than this.
BLOCKS, BLOCK_ITEMS = 50, 4
#: Items of one index; more are searched with several indexes, one after the other.
INDEX_ITEMS = 10_000
SENTENCE_END = re.compile(r"(?<=[.?!])\s+|\n+")
MARKS = re.compile(r"[\W_]+")
#: Term numbers of other words, and of pieces without letters or digits.
UNKNOWN, NOTHING = -1, -2


def normalised(piece: str) -> str:
    return piece if piece.isalnum() else MARKS.sub("", piece)


def words_of(text: str) -> list[str]:
    return [word for piece in text.lower().split() if (word := normalised(piece))]


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    sentences = [words for s in SENTENCE_END.split(text) if (words := words_of(s))]
    answer = sentences.pop() if len(sentences) > 1 else []
    return [word for sentence in sentences for word in sentence], answer


def _runs(numbers: list[int], size: int, step: int = 1) -> list[tuple[int, ...]]:
    """Runs of ``size`` words, each ``step`` words after the one before."""
    reach = (size - 1) * step
    return [tuple(numbers[k : k + reach + 1 : step]) for k in range(max(0, len(numbers) - reach))]


def covered_share(part: list[int], passage: list[int], size: int) -> float:
    """The share of a part's words in runs that the passage has too; pairs may have a changed word between them."""
    size = min(size, len(part))
    covered: set[int] = set()
    for step in (1, 2) if size == 2 else (1,):
        there = set(_runs(passage, size, step))
        for k, run in enumerate(_runs(part, size, step)):
            if run in there:
                covered.update(range(k, k + size * step, step))
    return len(covered) / len(part)


@dataclass
class Item:
    item_id: object
    question: list[int]
    answer: list[int]


@dataclass
class BenchmarkIndex:
    """Weights of terms in items, with their maxima by block; the last row is of unknown words."""

    terms: dict[str, int] = field(default_factory=dict)
    items: list[Item] = field(default_factory=list)
    postings: dict[tuple[int, int], list[tuple[int, float]]] = field(default_factory=dict)
    block_most: np.ndarray | None = None
    longest: int = 0


def build_index(rows: list[tuple[object, str]]) -> BenchmarkIndex:
    """Index of (item id, text) rows; texts that are NULL or have no words are left out."""
    index = BenchmarkIndex()
    for item_id, text in rows:
        question, answer = question_and_answer(text or "")
        if question:
            question, answer = (
                [index.terms.setdefault(w, len(index.terms)) for w in words] for words in (question, answer)
            )
            index.items.append(Item(item_id, question, answer))
    counts = [Counter(item.question + item.answer) for item in index.items]
    items_with = Counter(term for count in counts for term in count)
    mean = sum(c.total() for c in counts) / max(1, len(counts))
    block_items = max(BLOCK_ITEMS, math.ceil(len(counts) / BLOCKS))
    blocks = math.ceil(len(counts) / block_items)
    index.block_most = np.zeros((len(index.terms) + 1, blocks), np.float32)
    index.postings = defaultdict(list)
    for number, count in enumerate(counts):
        weights = {}
        for term, times in count.items():
            idf = math.log(1 + (len(counts) - items_with[term] + 0.5) / (items_with[term] + 0.5))
            size = K1 * (1 - B + B * count.total() / mean)
            weights[term] = idf * times * (K1 + 1) / (times + size)
        own = sum(weights.values())
        block = number // block_items
        for term, weight in weights.items():
            index.postings[term, block].append((number, weight / own))
            index.block_most[term, block] = max(index.block_most[term, block], weight / own)
        index.longest = max(index.longest, count.total())
    return index


def leak_finder(
    index: BenchmarkIndex, threshold: float, run_words: int, question_share: float, answer_share: float
) -> Callable[[str], list[tuple[object, float]]]:
    """A function from a text to the items it contains and their best scores."""

    class TermNumbers(dict):
        def __missing__(self, piece: str) -> int:
            word = normalised(piece)
            number = index.terms.get(word, UNKNOWN) if word else NOTHING
            if len(self) < 1_000_000:  # a cache; what doesn't fit is worked out again
                self[piece] = number
            return number

    numbers = TermNumbers()
    limit = threshold - 1e-4  # sums of rounded weights may lie a little below
    half = max(1, math.ceil(index.longest / 2))

    def scores(terms: np.ndarray, blocks: np.ndarray) -> dict[int, float]:
        """Items of the blocks scoring above the threshold for a passage with these terms."""
        found: dict[int, float] = defaultdict(float)
        for block in blocks[index.block_most[terms][:, blocks].sum(axis=0) >= limit].tolist():
            for term in terms.tolist():
                for item, weight in index.postings.get((term, block), ()):
                    found[item] += weight
        return {item: score for item, score in found.items() if score >= limit}

    def is_in(item: Item, passage: list[int]) -> bool:
        return covered_share(item.question, passage, run_words) >= question_share and (
            not item.answer or covered_share(item.answer, passage, 2) >= answer_share
        )

    def find(text: str) -> list[tuple[object, float]]:
        words = np.fromiter(map(numbers.__getitem__, text.lower().split()), np.int32)
        words = words[words != NOTHING]
        best: dict[int, float] = {}
        if not len(words) or not index.items:
            return []
        # Passages are three neighbouring pieces of half the longest item: each item lies wholly in one.
        starts = np.arange(0, len(words), half)
        reach = np.add.reduceat(index.block_most[words], starts)
        reach[:-1] += reach[1:] + np.vstack((reach[2:], np.zeros_like(reach[:1])))
        candidates = reach >= limit
        for k in np.flatnonzero(candidates.any(axis=1)):
            passage = words[starts[k] : starts[k] + 3 * half]
            terms = np.unique(passage)
            listed = None
            for item, score in scores(terms[terms >= 0], np.flatnonzero(candidates[k])).items():
                listed = listed or passage.tolist()
                if is_in(index.items[item], listed):
                    best[item] = max(best.get(item, 0.0), score)
        return [(index.items[item].item_id, best[item]) for item in sorted(best)]

    return find


def leak_columns(
    benchmark: DataFrame,
    item_column: str = "item_id",
    text_column: str = "text",
    threshold: float = 0.65,
    run_words: int = 3,
    question_share: float = 0.8,
    answer_share: float = 0.5,
) -> list[Callable[[Column], Column]]:
    """Column functions from texts to the benchmark items found in them, one for each index.

    Items that are NULL or have no words match nothing. Item ids are whole numbers. Each index holds about
    ``INDEX_ITEMS`` items, which bounds what the driver and a task hold; more items take more passes.
    """
    items = benchmark.select(F.col(item_column).cast("long").alias("item"), F.col(text_column).alias("text"))
    indexes = max(1, math.ceil(items.count() / INDEX_ITEMS))
    part = F.pmod(F.xxhash64("item", "text"), F.lit(indexes))
    kind = pa.list_(pa.struct([("item", pa.int64()), ("score", pa.float64())]))
    columns = []
    for k in range(indexes):
        index = build_index([tuple(row) for row in items.where(part == k).collect()])

        def finder(index: BenchmarkIndex = index) -> Callable[[str], list[dict]]:
            find = leak_finder(index, threshold, run_words, question_share, answer_share)
            return lambda text: [{"item": item, "score": score} for item, score in find(text)]

        columns.append(per_text(finder, "array<struct<item:bigint,score:double>>", kind))
    return columns


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
) -> DataFrame:
    """One row for each document and benchmark item found in it: both ids and ``score``.

    ``score`` is the best passage's share of the item's BM25 weight. NULL and empty texts contain
    nothing. Repeated documents and items give repeated rows.
    """
    texts = docs.select(F.col(id_column), F.col(text_column).alias("passages"))
    found = [
        texts.select(F.col(id_column), F.explode(leaks(F.col("passages"))).alias("leak"))
        for leaks in leak_columns(benchmark, item_column)
    ]
    leak = F.col("leak")
    return reduce(DataFrame.unionByName, found).select(
        F.col(id_column), leak["item"].alias(item_column), leak["score"].alias("score")
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows whose text contains no benchmark item, with all their columns."""
    for leaks in leak_columns(benchmark):
        docs = docs.where(F.size(leaks(F.col(text_column))) == 0)
    return docs
