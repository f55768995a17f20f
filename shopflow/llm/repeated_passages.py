"""Removing passages that occur earlier in the corpus, by recompression.

Every run of ``window`` words that starts earlier elsewhere is to be found, without comparing or even sending
all runs on their own:

1. Texts are recompressed: in each round, equal neighbouring symbols become one symbol, and then
   so do pairs whose first is of the left and whose second is of the right half of the alphabet. A new symbol's name is a
   hash of what it stands for, so equal strings get equal names in every task. Each symbol also knows how
   far around it one must look to be sure of it.
2. A window is represented by the least-named symbol that is certain from the window's words
   alone. Equal windows choose the same symbol, wherever they are; neighbouring windows mostly share
   one. So one row for each chosen symbol, with its windows' hashes, is shuffled by the symbol's surroundings.
   Copies within one task are recognised before that, so a passage that many texts share sends only one row a task.
3. Where surroundings meet again, the windows' hashes verify which windows repeat.
4. The words under repeated windows are taken out of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

ROUNDS = 2
#: Words that are recompressed together; bounds a task's memory.
BLOCK_WORDS = 1_000_000
#: Bytes kept of a window's hash; its symbol's surroundings identify it further.
HASH_BYTES = 6

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
FAR = np.int64(1) << 40


def _words(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").split()


def _mix(numbers: np.ndarray) -> np.ndarray:
    numbers = (numbers ^ (numbers >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return numbers ^ (numbers >> np.uint64(29))


class RunHashes:
    """Hashes of any run of a sequence of words, from sums over its beginning."""

    def __init__(self, words: np.ndarray):
        powers = np.full(len(words), BASE)
        powers[:1] = 1
        inverses = np.full(len(words) + 1, BASE_INVERSE)
        inverses[0] = 1
        self.inverses = np.cumprod(inverses, dtype=np.uint64)
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * np.cumprod(powers, dtype=np.uint64), out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mix((self.sums[ends] - self.sums[starts]) * self.inverses[starts])


def recompress(names: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols after some rounds: their names, and from where to where the words make them certain."""
    low = np.arange(len(names))
    high = low + 1
    for step in range(rounds):
        # Runs of equal symbols; one must see that their neighbours differ.
        first = np.flatnonzero(np.concatenate(([True], names[1:] != names[:-1])))
        times = np.diff(np.append(first, len(names)))
        low = np.concatenate(([-FAR], low[first[1:] - 1]))
        high = np.concatenate((high[first[1:]], [FAR]))
        names = names[first]
        names = np.where(times > 1, _mix(names + times.astype(np.uint64) * BASE), names)
        # Pairs of a left and a right symbol; one that finds no partner must see its neighbour.
        right = (_mix(names + np.uint64(step + 1)) >> np.uint64(63)).astype(bool)
        joins = np.append(~right[:-1] & right[1:], False)
        joined = np.concatenate(([False], joins[:-1]))
        seen_low = np.where(right & ~joined, np.concatenate(([-FAR], low[:-1])), low)
        seen_high = np.where(right, high, np.append(high[1:], FAR))
        partner = np.append(names[1:], np.uint64(0))
        names = np.where(joins, _mix(names * np.uint64(3) + partner * BASE), names)[~joined]
        low, high = seen_low[~joined], seen_high[~joined]
    return names, low, high


def least_in_ranges(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The place of the least value from first to last (inclusive), the leftmost of equal ones."""
    place = np.arange(len(values))
    level = np.frexp(last - first + 1)[1] - 1
    found = np.empty(len(first), np.int64)
    for k in range(int(level.max(initial=0)) + 1):
        here = np.flatnonzero(level == k)
        a, b = place[first[here]], place[last[here] + 1 - (1 << k)]
        found[here] = np.where(values[a] <= values[b], a, b)
        a, b = place[: -(1 << k)], place[1 << k :]
        place = np.where(values[a] <= values[b], a, b)
    return found


def repeats(hashes: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which of the windows, given in order of place, have an equal one at an earlier place."""
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    new = np.concatenate(([True], ordered[1:] != ordered[:-1]))[: len(order)]
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    found = np.empty(len(order), bool)
    found[order] = (doc[order] != doc[first]) | (start[order] != start[first])
    return found


def _places(ids: list[int], texts: list[list[bytes]], window: int) -> pa.RecordBatch | None:
    """Rows (key, doc, start, count, hashes): windows by symbol, and ranges known to repeat."""
    order = np.argsort(np.array(ids), kind="stable")
    texts = [texts[k] for k in order]
    sizes = np.array([len(words) for words in texts])
    if not (sizes >= window).any():
        return None
    words = np.fromiter((xxhash.xxh3_64_intdigest(w) for t in texts for w in t), np.uint64, sizes.sum())
    text_start = np.cumsum(sizes) - sizes
    counts = np.maximum(sizes - window + 1, 0)
    text = np.repeat(np.arange(len(texts)), counts)
    start = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    place = text_start[text] + start
    doc = np.array(ids)[order][text]
    run_hashes = RunHashes(words)
    hashes = run_hashes(place, place + window)
    known = repeats(hashes, doc, start)

    names, low, high = recompress(words)
    first = np.searchsorted(low, place)
    last = np.searchsorted(high, place + window, "right") - 1
    certain = last >= first
    symbol = np.full(len(place), -1)
    symbol[certain] = least_in_ranges(names, first[certain], last[certain])
    key = hashes.copy()  # windows without a certain symbol, as within one long run, stand for themselves
    chosen = symbol[certain]
    key[certain] = run_hashes(low[chosen], high[chosen]) + names[chosen]
    key[known] = _mix(doc[known].astype(np.uint64))

    # Neighbouring windows with one key make a row.
    new = (key[1:] != key[:-1]) | (known[1:] != known[:-1]) | (text[1:] != text[:-1])
    new |= symbol[1:] != symbol[:-1]
    begin = np.flatnonzero(np.concatenate(([True], new)))
    count = np.diff(np.append(begin, len(key)))
    kept = np.ascontiguousarray(hashes[~known].view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES])
    sizes = np.where(known[begin], 0, count * HASH_BYTES)
    offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
    packed = pa.Array.from_buffers(pa.binary(), len(begin), [None, pa.py_buffer(offsets), pa.py_buffer(kept)])
    return pa.RecordBatch.from_pydict(
        {
            "key": key[begin].view(np.int64),
            "doc": doc[begin],
            "start": start[begin].astype(np.int32),
            "count": count.astype(np.int32),
            "hashes": packed,
        }
    )


def _find_places(window: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, held = [], [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids.append(doc)
                texts.append(_words(text))
                held += len(texts[-1])
                if held >= BLOCK_WORDS:
                    if places := _places(ids, texts, window):
                        yield places
                    ids, texts, held = [], [], 0
        if places := _places(ids, texts, window) if ids else None:
            yield places

    return find


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of repeated windows, from rows sorted by key and place."""
    held = None  # the first windows of the last key so far: key, hash, doc, start
    for batch in batches:
        key, doc, start, count = (batch[name].to_numpy() for name in ("key", "doc", "start", "count"))
        offsets = np.frombuffer(batch["hashes"].buffers()[1], np.int32)[batch["hashes"].offset :][: len(key) + 1]
        known = offsets[1:] == offsets[:-1]
        yield _ranges(doc[known], start[known], count[known])
        equal = key[1:] == key[:-1]
        met = np.concatenate((equal, [True])) | np.concatenate(([True], equal))
        row = np.flatnonzero(met & ~known)  # the first and last row may go on in other batches
        size = count[row]
        step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        at = np.repeat(offsets[row], size) + step * HASH_BYTES
        data = np.frombuffer(batch["hashes"].buffers()[2] or b"", np.uint8)
        windows = np.zeros((len(at), 8), np.uint8)
        for k in range(HASH_BYTES):
            windows[:, k] = data[at + k]
        found = [np.repeat(key[row], size), windows.view(np.uint64).ravel()]
        found += [np.repeat(doc[row], size), np.repeat(start[row], size) + step]
        before = 0
        if held is not None and len(key) and held[0][0] == key[0]:
            before = len(held[0])
            found = [np.concatenate(pair) for pair in zip(held, found, strict=True)]
        repeated = repeats(_mix(found[0].view(np.uint64)) + found[1] * BASE, found[2], found[3])
        new = np.flatnonzero(repeated[before:]) + before
        yield _ranges(found[2][new], found[3][new], np.ones(len(new), np.int32))
        if len(key):
            last = ~repeated & (found[0] == key[-1])
            held = [column[last] for column in found] if last.any() else None


def _ranges(doc: np.ndarray, start: np.ndarray, count: np.ndarray) -> pa.RecordBatch:
    """Rows (doc, start, count), of which those that follow one another are joined."""
    follows = (doc[1:] == doc[:-1]) & (start[1:] == start[:-1] + count[:-1])
    begin = np.flatnonzero(np.concatenate(([True], ~follows)))[: len(doc)]
    ends = np.cumsum(count)
    total = np.diff(np.concatenate(([0], ends[np.append(begin[1:], len(doc)) - 1]))) if len(doc) else count
    columns = [doc[begin], start[begin].astype(np.int32), total.astype(np.int32)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc", "start", "count"])


def _without(window: int):
    """A function from texts and their repeated ranges to what is left of them."""
    kind = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())])

    def remove(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        out = []
        for text, repeated in zip(texts.to_pylist(), ranges.to_pylist(), strict=True):
            words = _words(text or "")
            change = np.zeros(len(words) + 1, np.int64)
            for r in repeated or ():
                change[r["start"]] += 1
                change[min(len(words), r["start"] + r["count"] + window - 1)] -= 1
            kept = [w for w, covered in zip(words, np.cumsum(change), strict=False) if not covered]
            left = b" ".join(kept).decode("utf-8", "surrogatepass")
            out.append({"n_words": len(words), "n_removed": len(words) - len(kept), "text": left})
        return pa.array(out, kind)

    remove.__annotations__ = {"texts": pa.Array, "ranges": pa.Array, "return": pa.Array}
    return arrow_udf(remove, "struct<n_words:bigint,n_removed:bigint,text:string>")


def remove_repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 20
) -> DataFrame:
    """One row per input row: the id, ``n_words``, ``n_removed`` and ``text`` without repeats.

    A word goes if it lies in a run of ``window`` words that also starts earlier: in a document with a
    smaller id, or earlier in the same one. Words end at ASCII white space and are joined by single
    spaces. Ids are whole numbers; rows with equal ids count as one place, rows without an id keep
    all their words. NULL texts give an empty text.
    """
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    places = texts.where("doc IS NOT NULL AND text IS NOT NULL").mapInArrow(
        _find_places(window), "key long, doc long, start int, count int, hashes binary"
    )
    ranges = (
        places.repartition(partitions, "key")
        .sortWithinPartitions("key", "doc", "start")
        .mapInArrow(_verify, "doc long, start int, count int")
        .groupBy("doc")
        .agg(F.collect_list(F.struct("start", "count")).alias("ranges"))  # of one text
    )
    left = texts.join(ranges, "doc", "left").select("doc", _without(window)("text", "ranges").alias("left"))
    return left.select(F.col("doc").alias(id_column), "left.n_words", "left.n_removed", "left.text")
