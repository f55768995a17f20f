"""Packing of token sequences. Texts are made up."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopflow.llm import packing
from shopflow.llm.word_tokens import ids_of_texts


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def library_ids(tokenizer_json):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def test_ids_equal_those_of_the_tokenizer_library(tokenizer_json):
    ids_of, expected, draw = ids_of_texts(tokenizer_json), library_ids(tokenizer_json), random.Random(1)
    pieces = [*"abZ'sSllTd 12½ÀéßΣσςİŉ\n\t\r\x00\x1c\x85\xa0.,!?-_’–€漢", "é", "̇", " ", "'LL", "<|endoftext|>"]
    for _ in range(20_000):
        text = "".join(draw.choices(pieces, k=draw.randint(0, 12)))
        assert np.frombuffer(ids_of([text])[0], "<u4").tolist() == expected(text), text


def test_sequences_hold_every_token_once(spark, tokenizer_json):
    expected, draw = library_ids(tokenizer_json), random.Random(2)
    words = ["rain", "Über", "trams", "42", "!?", "ééé"]
    texts = [" ".join(draw.choices(words, k=draw.choice([0, 3, 30, 300]))) for _ in range(300)] + [None, "", "ha " * 9000]
    rows = [(k, text, k, "x") for k, text in enumerate(texts)] + [(0, texts[0], 1, "x"), (None, "ha", 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length long, offset string").repartition(3)
    placed = packing.pack(packing.token_pieces(docs, tokenizer_json, capacity=512), capacity=512)
    found = placed.collect()
    by_sequence, by_document = {}, {}
    for row in found:
        by_sequence.setdefault(row.sequence_id, []).append((row.offset, row.length))
        if row.doc_id:
            by_document.setdefault(row.doc_id, []).append((row.piece, row.start, row.ids))
    for places in by_sequence.values():
        places.sort()
        ends = np.cumsum([length for _, length in places])
        assert [offset for offset, _ in places] == [0, *ends[:-1]] and ends[-1] <= 512
    for doc_id, pieces in by_document.items():
        pieces.sort()
        ids = b"".join(p[2] for p in pieces)
        assert np.frombuffer(ids, "<u4").tolist() == [*expected(texts[doc_id] or ""), 1]
        assert [p[:2] for p in pieces] == [(k, 512 * k) for k in range(len(pieces))]
    total = sum(row.length for row in found)
    whole = sum(-(-(len(expected(row[1] or "")) + 1) // 512) for row in rows)
    assert len(found) == whole and len(by_sequence) <= total / 512 * 1.01 + 1
    joined = packing.join_sequences(placed)
    assert joined.agg(F.sum(F.length("ids"))).first()[0] == 4 * total and joined.count() == len(by_sequence)


def fewest(lengths, capacity):
    """The least number of sequences, by trying everything."""
    best = [len(lengths)]

    def place(rest, filled):
        if len(filled) >= best[0]:
            return
        if not rest:
            best[0] = len(filled)
            return
        for k in range(len(filled)):
            if filled[k] + rest[0] <= capacity and filled[k] not in filled[:k]:
                place(rest[1:], [*filled[:k], filled[k] + rest[0], *filled[k + 1 :]])
        place(rest[1:], [*filled, rest[0]])

    place(sorted(lengths, reverse=True), [])
    return best[0]


def test_few_sequences_against_trying_everything():
    draw, total, least = np.random.default_rng(3), 0, 0
    for _ in range(200):
        lengths = draw.integers(1, 101, draw.integers(1, 10))
        sequence = packing.pack_lengths(lengths, 100)
        assert np.bincount(sequence, lengths).max() <= 100 and set(sequence) == set(range(max(sequence) + 1))
        total, least = total + max(sequence) + 1, least + fewest(lengths.tolist(), 100)
    assert total <= 1.03 * least


@pytest.mark.parametrize("low,high,most", [(1, 4097, 1.005), (700, 2500, 1.02), (2049, 4097, None)])
def test_many_pieces_come_close_to_the_bound(low, high, most):
    lengths = np.random.default_rng(4).integers(low, high, 20_000)
    count = packing.pack_lengths(lengths, 4096).max() + 1
    assert count == len(lengths) if most is None else count <= most * lengths.sum() / 4096


def test_packing_an_empty_table(spark, tokenizer_json):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(packing.token_pieces(docs, tokenizer_json)).count() == 0
