"""Byte-level BPE: texts to token ids and back, each distinct word encoded once.

Texts repeat few words very often, so words are encoded apart from texts:

1. Texts are split into words. Neighbouring texts form a block, which keeps its
   distinct words once and, for each text, the positions' word numbers.
2. The blocks' distinct words are shuffled by word, so that each word of the corpus meets all its
   uses in one task and is encoded there once.
3. The ids return to their block, where each text is reassembled by position.

What is shuffled is compressed word numbers and distinct words, not one row for each word of each
text. Frequent words need no special care: a word takes one entry a block, however often it occurs.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from shopflow.llm.text_functions import release_memory
from shopflow.llm.word_split import SPLIT_PATTERN, split_words

#: Words a block holds before it is closed; bounds the memory of splitting and reassembly.
BLOCK_WORDS = 8_000_000
#: Texts split, reassembled or decoded at once.
SLICE = 500
#: Words whose ids a task remembers.
KNOWN_WORDS = 1_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one token a line, its bytes in base64 and its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _packed(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _unpacked(data: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(data.as_buffer()).read_all()


def _planes(numbers: np.ndarray) -> dict[str, np.ndarray]:
    """Numbers by byte; of small numbers, the upper bytes compress to almost nothing."""
    return {f"byte{k}": (numbers >> 8 * k).astype(np.uint8) for k in range(4)}


def _numbers(planes: pa.Table) -> np.ndarray:
    numbers = planes["byte3"].to_numpy().astype(np.int32)
    for name in ("byte2", "byte1", "byte0"):
        numbers <<= 8
        numbers |= planes[name].to_numpy()
    return numbers


def _number_words(words: list[pa.StringArray]) -> tuple[np.ndarray, pa.StringArray]:
    """Each word's number, and the distinct words by number, the most frequent first."""
    if not any(map(len, words)):
        return np.empty(0, np.int32), pa.array([], pa.string())
    coded = pa.chunked_array(words).dictionary_encode().unify_dictionaries()
    words.clear()  # as large as the texts
    distinct = coded.chunk(0).dictionary
    parts = [part.indices.to_numpy() for part in coded.chunks]
    count = sum(np.bincount(part, minlength=len(distinct)) for part in parts)
    by_count = np.argsort(-count, kind="stable")
    number = np.empty(len(by_count), np.int32)
    number[by_count] = np.arange(len(by_count))
    return np.concatenate([number[part] for part in parts]), distinct.take(pa.array(by_count))


def _split_blocks(groups: int):
    """Rows (block, word_group, words, texts, positions): distinct words dealt by a hash, one
    row a group; one of the rows also has the texts' ids and lengths and the word numbers by position.
    """

    def rows(block: int, ids: list, lengths: list, words: list) -> Iterator[pa.RecordBatch]:
        positions, distinct = _number_words(words)
        alphabetic = pc.sort_indices(distinct)  # neighbours share letters and compress well
        hashes = pd.util.hash_array(distinct.to_numpy(zero_copy_only=False), categorize=False)
        group = (hashes % groups)[alphabetic]
        order = alphabetic.to_numpy()[np.argsort(group, kind="stable")]
        ends = np.searchsorted(np.sort(group), np.arange(groups + 1))
        texts = pa.table({"id": pa.chunked_array(ids), "n": np.concatenate(lengths)})
        for k in range(groups):
            numbers = order[ends[k] : ends[k + 1]]
            part = pa.table(_planes(numbers) | {"word": distinct.take(pa.array(numbers))})
            own = k == block % groups
            if len(numbers) or own:
                packed = [_packed(part)]
                packed += [_packed(texts), _packed(pa.table(_planes(positions)))] if own else [None] * 2
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block]), pa.array([k], pa.int32())]
                    + [pa.array([data], pa.binary()) for data in packed],
                    ["block", "word_group", "words", "texts", "positions"],
                )

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Numbered by partition, so that a task run again gives its blocks the same numbers.
        block = TaskContext.get().partitionId() << 32
        ids, lengths, words = [], [], []
        for batch in batches:
            for start in range(0, len(batch), SLICE):
                part = batch.slice(start, SLICE)
                split_texts, counts = split_words(part.column(1))
                ids.append(part.column(0))
                lengths.append(counts)
                words.append(split_texts)
                if sum(map(len, words)) >= BLOCK_WORDS:
                    yield from rows(block, ids, lengths, words)
                    block, ids, lengths, words = block + 1, [], [], []
        if ids:
            yield from rows(block, ids, lengths, words)
        release_memory()

    return split


def _encode_words(ranks: dict[bytes, int]):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        bpe = tiktoken.Encoding(
            "words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        known: dict[str, list[int]] = {}
        for batch in batches:
            if len(known) > KNOWN_WORDS:
                known.clear()
            packed = []
            for words in batch["words"]:
                table = _unpacked(words)
                listed = table["word"].to_pylist()
                for word in listed:
                    if word not in known:
                        known[word] = bpe.encode_ordinary(word)
                ids = pa.array(map(known.__getitem__, listed), pa.list_(pa.int32()))
                packed.append(_packed(table.drop_columns("word").append_column("ids", ids)))
            yield pa.RecordBatch.from_arrays(
                [batch["block"], pa.array(packed, pa.binary()), batch["texts"], batch["positions"]],
                ["block", "words", "texts", "positions"],
            )
        known.clear()
        release_memory()

    return encode


def _reassemble(rows: pa.Table) -> pa.Table:
    """One block's texts as token ids."""
    words = pa.concat_tables(map(_unpacked, rows["words"]))
    texts = _unpacked(next(t for t in rows["texts"] if t.is_valid))
    positions = _numbers(_unpacked(next(t for t in rows["positions"] if t.is_valid)))
    ids = words["ids"].combine_chunks().take(pa.array(np.argsort(_numbers(words))))
    text_ends = np.concatenate(([0], np.cumsum(texts["n"].to_numpy())))
    tokens = []
    for first in range(0, len(texts), SLICE):
        ends = text_ends[first : first + SLICE + 1]
        in_order = ids.take(pa.array(positions[ends[0] : ends[-1]]))
        word_ends = np.concatenate(([0], np.cumsum(pc.list_value_length(in_order).to_numpy())))
        offsets = pa.array(word_ends[ends - ends[0]].astype(np.int32))
        tokens.append(pa.ListArray.from_arrays(offsets, in_order.flatten()))
    del ids, positions, words
    pa.default_memory_pool().release_unused()  # workers stay for other tasks
    return pa.table({"id": texts["id"], "token_ids": pa.chunked_array(tokens)})


def encode(
    docs: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per input row: its id and ``token_ids``, without special tokens.

    NULL and empty texts have no tokens. Ids may repeat or be NULL; other columns take no part.
    """
    spark = docs.sparkSession
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    packed = "words binary, texts binary, positions binary"
    blocks = texts.mapInArrow(_split_blocks(groups), f"block long, word_group int, {packed}")
    encoded = blocks.repartition(groups, "word_group").mapInArrow(
        _encode_words(ranks), f"block long, {packed}"
    )
    schema = StructType([texts.schema["id"], StructField("token_ids", ArrayType(IntegerType()))])
    tokens = encoded.groupBy("block").applyInArrow(_reassemble, schema)
    return tokens.withColumnRenamed("id", id_column)


def decode(tokens: DataFrame, ranks: dict[bytes, int], ids_column: str = "token_ids") -> DataFrame:
    """The same rows with ``decoded``, the bytes of the token ids; NULL ids stay NULL.

    The token-byte table is as large as the vocabulary and goes to every task; ids are looked up
    by position in it. An id outside the vocabulary is an error.
    """
    by_id = sorted(ranks, key=ranks.get)

    def joined(ids: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
        pieces = token_bytes.take(ids.flatten())
        ends = np.concatenate(([0], np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy())))
        texts = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pieces)
        return pc.if_else(ids.is_valid(), pc.binary_join(texts, b""), pa.scalar(None, pa.binary()))

    def join_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token_bytes = pa.array(by_id, pa.binary())
        for ids in batches:
            parts = [joined(ids.slice(k, SLICE), token_bytes) for k in range(0, len(ids), SLICE)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.binary())
        release_memory()

    return tokens.withColumn("decoded", arrow_udf(join_bytes, "binary")(F.col(ids_column)))

