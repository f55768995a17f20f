"""Packing documents into token sequences of a fixed size, as few as possible.

1. Every document becomes token ids and an end mark; only documents longer than a sequence are cut.
2. The pieces are dealt into groups of equal mix and bounded size, each packed by one task. Only the last
   sequence or so of a group stays partly empty, so their number hardly depends on the dealing.
3. In a group, large pieces are sorted and cut into classes of equally many. All of a class count as long as its
   longest, which leaves few sizes. The fullest combination of sizes that holds the largest one left is used as often
   as there are pieces for it, then the next one is sought.
4. Actual pieces take the places of their class. Small pieces, the longest first, fill what is left, each where it
   fits best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.llm.intermediate import checkpointed
from shopflow.llm.word_tokens import ids_of_texts

#: Pieces packed by one task.
GROUP_PIECES = 50_000
#: Size classes of a group.
SIZE_CLASSES = 400
#: Shares of a sequence from which a piece counts as large. They are tried in turn, and the best result stays.
LARGE_SHARES = (1 / 3, 1 / 8, 1 / 2)


def token_pieces(
    docs: DataFrame,
    tokenizer_json: str,
    capacity: int = 4096,
    end_id: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Rows (id, ``piece``, ``start``, ``length``, ``ids``): every document's tokens and ``end_id``, in order.

    ``tokenizer_json`` is the text of a file of the tokenizers library. A document of more than ``capacity`` tokens is cut after every ``capacity`` of them. ``start`` counts the
    document's tokens before the piece; ``ids`` holds 4 bytes a token, the lowest first. NULL and empty texts have
    the end mark alone. Ids of documents may repeat or be NULL.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    fields = [("piece", T.IntegerType()), ("start", T.LongType()), ("length", T.LongType()), ("ids", T.BinaryType())]
    schema = T.StructType([texts.schema["id"], *(T.StructField(name, kind) for name, kind in fields)])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = ids_of_texts(tokenizer_json)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for first in range(0, len(batch), 200):
                part = batch.slice(first, 200)
                tokens = [ids + end for ids in ids_of([text or "" for text in part.column(1).to_pylist()])]
                places = [(row, at) for row, ids in enumerate(tokens) for at in range(0, len(ids), 4 * capacity)]
                rows, starts = np.array(places, np.int64).reshape(-1, 2).T
                pieces = [tokens[row][at : at + 4 * capacity] for row, at in places]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(rows)),
                        pa.array((starts // (4 * capacity)).astype(np.int32)),
                        pa.array(starts // 4),
                        pa.array([len(piece) // 4 for piece in pieces], pa.int64()),
                        pa.array(pieces, pa.binary()),
                    ],
                    schema.names,
                )

    return texts.mapInArrow(cut, schema).withColumnRenamed("id", id_column)


def fullest_combination(sizes: list[int], demand: list[int], room: int) -> dict[int, int]:
    """Which sizes, how often each, fill ``room`` best; none is used more often than demanded."""
    within = (1 << room + 1) - 1
    reachable = [1]  # bit n: some of the sizes so far add up to n
    for size, left in zip(sizes, demand, strict=True):
        sums = reachable[-1]
        for _ in range(min(left, room // size)):
            more = sums | sums << size & within
            if more == sums:
                break
            sums = more
        reachable.append(sums)
    total, used = reachable[-1].bit_length() - 1, {}
    for k in range(len(sizes) - 1, -1, -1):
        while not reachable[k] >> total & 1:
            total -= sizes[k]
            used[k] = used.get(k, 0) + 1
    return used


def pack_lengths(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The sequence, from 0, that each of the lengths goes to."""
    best = None
    for share in LARGE_SHARES:
        found = _pack_lengths(lengths, capacity, share)
        if best is None or found.max(initial=0) < best.max(initial=0):
            best = found
        if (best.max(initial=0)) * capacity < lengths.sum():
            break  # no packing needs fewer
    return best


def _pack_lengths(lengths: np.ndarray, capacity: int, large_share: float) -> np.ndarray:
    sequence = np.full(len(lengths), -1, np.int64)
    order = np.argsort(-lengths, kind="stable")
    n_large = int((lengths > capacity * large_share).sum())
    classes = [c for c in np.array_split(order[:n_large], SIZE_CLASSES) if len(c)]
    sizes = [int(lengths[c[0]]) for c in classes]
    demand = [len(c) for c in classes]
    count = largest = 0
    while largest < len(classes):
        if not demand[largest]:
            largest += 1
            continue
        demand[largest] -= 1
        used = fullest_combination(sizes[largest:], demand[largest:], capacity - sizes[largest])
        demand[largest] += 1
        used = {largest + k: n for k, n in used.items()}
        used[largest] = used.get(largest, 0) + 1
        times = min(demand[k] // n for k, n in used.items())
        for k, n in used.items():
            taken = classes[k][demand[k] - n * times : demand[k]]
            sequence[taken] = count + np.arange(n * times) % times
            demand[k] -= n * times
        count += times
    filled = np.bincount(sequence[order[:n_large]], lengths[order[:n_large]], count).astype(np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    for number, length in enumerate(filled):
        with_room[capacity - length].append(number)
    rooms = sum(1 << room for room, numbers in enumerate(with_room) if numbers)
    for item in order[n_large:]:
        length = int(lengths[item])
        enough = rooms >> length
        if enough:
            room = length + (enough & -enough).bit_length() - 1
            number = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, number, count = capacity, count, count + 1
        sequence[item] = number
        with_room[room - length].append(number)
        rooms |= 1 << room - length
    return sequence


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """The same rows with ``sequence_id`` and ``offset``: where a piece of ``length`` tokens goes.

    Lengths are from 1 to ``capacity``. The pieces of a sequence follow each other without gaps from offset 0; the
    numbers of sequences are distinct but not consecutive. Leave out wide columns first, as all are shuffled.
    """
    pieces = checkpointed(pieces)
    groups = -(-pieces.count() // GROUP_PIECES) or 1
    schema = T.StructType([*pieces.schema, *(T.StructField(c, T.LongType()) for c in ("sequence_id", "offset"))])

    def pack_group(rows: pa.Table) -> pa.Table:
        lengths = rows["length"].to_numpy()
        sequence = pack_lengths(lengths, capacity)
        in_order = np.argsort(sequence, kind="stable")
        before = np.cumsum(lengths[in_order]) - lengths[in_order]
        first = np.searchsorted(sequence[in_order], sequence[in_order])
        offset = np.empty(len(lengths), np.int64)
        offset[in_order] = before - before[first]
        group = rows["packing_group"].to_numpy()
        placed = rows.drop_columns("packing_group").append_column("sequence_id", pa.array((group << 32) + sequence))
        return placed.append_column("offset", pa.array(offset))

    dealt = pieces.withColumn("packing_group", F.pmod(F.monotonically_increasing_id(), F.lit(groups)))
    return dealt.groupBy("packing_group").applyInArrow(pack_group, schema)


def join_sequences(placed: DataFrame) -> DataFrame:
    """One row per sequence: ``sequence_id`` and ``ids``, those of its pieces in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))  # at most a sequence's tokens
    joined = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return placed.groupBy("sequence_id").agg(joined.alias("ids"))
