"""Operators that compare or encode whole corpora, against brute force. Words here are made up."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from shopflow.llm import byte_bpe, near_duplicates, repeated_passages, vector_search
from shopflow.llm.word_split import SPLIT_PATTERN, split_words
from tests.helpers import rows

DOCS = "doc_id long, text string, id string, n_words string"


def random_documents(seed, count=120):
    """Texts with exact copies, edited copies, shared passages and long runs of one word."""
    draw = random.Random(seed)

    def word():
        return "".join(draw.choice("abcde") for _ in range(draw.randint(1, 4)))

    shared = [" ".join(word() for _ in range(30)) for _ in range(3)]
    texts = []
    for _ in range(count):
        kind = draw.random()
        words = [word() for _ in range(draw.randint(0, 80))]
        if kind < 0.3 and texts:
            words = (draw.choice(texts) or "").split()
            for _ in range(draw.randint(0, 3)):
                if words:
                    words[draw.randrange(len(words))] = word()
        elif kind < 0.5:
            words += [draw.choice(shared), "ha " * draw.randint(1, 60)]
        texts.append(" ".join(words))
    return [*texts, None, "", " \n", "one", "one"]


def as_docs(spark, texts):
    return spark.createDataFrame([(k, t, "x", None) for k, t in enumerate(texts)], DOCS).repartition(5)


def brute_groups(texts, size, percent):
    sets, parent = [], list(range(len(texts)))
    for text in texts:
        words = (text or "").lower().split()
        runs = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))}
        sets.append(runs if words else set())

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {k: (len(sets[k]), root(k)) for k in range(len(texts))}


@pytest.mark.parametrize("seed", [1, 2])
def test_near_duplicate_groups_equal_brute_force(spark, seed):
    texts = random_documents(seed)
    found = near_duplicates.near_duplicate_groups(as_docs(spark, texts), shingle_words=3)
    assert {r[0]: (r[1], r[2]) for r in rows(found)} == brute_groups(texts, 3, 80)


def test_copies_that_only_resemble_their_original_are_one_group(spark):
    draw = random.Random(8)
    original = [f"w{draw.randrange(10_000)}" for _ in range(200)]
    texts = []
    for k in range(400):
        words = list(original)
        for place in draw.sample(range(10, 190), 4) if k != 150 else ():
            words[place] = f"edit{draw.randrange(10**9)}"
        texts.append(" ".join(words))
    found = near_duplicates.near_duplicate_groups(as_docs(spark, texts))
    assert {r[0]: (r[1], r[2]) for r in rows(found)} == brute_groups(texts, 5, 80)
    assert found.where("group_id = 0").count() == 400


def test_near_duplicates_of_empty_table(spark):
    assert near_duplicates.near_duplicate_groups(as_docs(spark, ["a"]).limit(0)).count() == 0


def brute_removal(texts, window):
    seen, out = set(), {}
    for number, text in enumerate(texts):
        words = (text or "").split()
        covered = set()
        for k in range(len(words) - window + 1):
            run = tuple(words[k : k + window])
            if run in seen:
                covered.update(range(k, k + window))
            seen.add(run)
        out[number] = (len(words), len(covered), " ".join(w for k, w in enumerate(words) if k not in covered))
    return out


@pytest.mark.parametrize("window", [4, 20])
def test_repeated_passages_equal_brute_force(spark, window):
    texts = random_documents(3)
    found = repeated_passages.remove_repeated_passages(as_docs(spark, texts), window=window)
    assert {r[0]: tuple(r[1:]) for r in rows(found)} == brute_removal(texts, window)


def test_word_split_equals_its_pattern():
    pattern, draw = regex.compile(SPLIT_PATTERN), random.Random(4)
    pieces = ["a", "'", "s", "re", "ll", " ", "  ", "\n", "　", "1", "é", "漢", "!", "😀", "'s", "\x1c", "́"]
    for _ in range(2_000):
        texts = ["".join(draw.choices(pieces, k=draw.randint(0, 14))) for _ in range(draw.randint(1, 9))]
        words, counts = split_words(pa.array([*texts, None], pa.string()))
        ends = np.cumsum(counts)
        split = [words.to_pylist()[end - n : end] for end, n in zip(ends, counts, strict=True)]
        assert split == [*map(pattern.findall, texts), []]


def test_tokens_equal_those_of_the_tokenizer_library(spark):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [*random_documents(5, 30), "It's  über-früh, 12½ 😀\n\n ", "long " * 50_000, "<|endoftext|>"]
    decoded = byte_bpe.decode(byte_bpe.encode(as_docs(spark, texts), ranks), ranks).collect()
    assert len(decoded) == len(texts)
    for row in decoded:
        text = texts[row.doc_id] or ""
        assert row.token_ids == library.encode_ordinary(text) and row.decoded.decode() == text


def test_tokens_of_partitions_with_empty_texts_only(spark):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string").coalesce(1)
    decoded = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)
    assert sorted(map(tuple, decoded.collect())) == [(1, [], b""), (2, [], b"")]
    assert byte_bpe.encode(docs.limit(0), ranks).count() == 0


def test_word_numbers_survive_packing():
    numbers = np.array([0, 5, 255, 65_536, 16_777_221, 2**31 - 1], np.int32)
    assert byte_bpe._numbers(pa.table(byte_bpe._planes(numbers))).tolist() == numbers.tolist()


def test_nearest_vectors_recall_ties_and_unusable_rows(spark):
    draw = np.random.default_rng(6)
    vectors = draw.normal(size=(600, 24)) * draw.uniform(0.5, 2, (600, 1))
    vectors[100:160] = vectors[100]  # equal vectors: ties go to smaller ids
    table = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 24), (1002, [None] + [1.0] * 23), (1003, [float("nan")] * 24), (1004, [1.0])]
    df = spark.createDataFrame(table + odd, "vec_id long, embedding array<double>")
    found = vector_search.nearest(df, F.col("vec_id") % 20 == 0, k=10).collect()
    hits = 0
    for query in range(0, 600, 20):
        mine = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, 11))
        scores = vectors @ vectors[query]
        assert np.allclose([r.score for r in mine], scores[[r.vec_id for r in mine]], atol=1e-12)
        best = np.lexsort((np.arange(600), -np.round(scores, 9)))
        hits += len({r.vec_id for r in mine} & set([b for b in best if b != query][:10]))
    assert hits / 300 >= 0.9
    assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == 100][:3] == [101, 102, 103]


def nearest_of_every_tenth(spark, vectors):
    df = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {}
    for r in vector_search.nearest(df, F.col("vec_id") % 10 == 0, k=20).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    return found


def test_one_long_vector_hides_no_others(spark):
    vectors = np.random.default_rng(9).normal(size=(3000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[7] *= 10
    found, hits = nearest_of_every_tenth(spark, vectors), 0
    for query in range(0, 3000, 10):
        best = [b for b in np.argsort(-(vectors @ vectors[query])) if b != query][:20]
        assert len(found[query]) == 20
        hits += len(found[query] & set(best))
    assert hits / 6000 >= 0.9


def test_very_short_vectors(spark):
    vectors = np.random.default_rng(11).normal(size=(1000, 24)) * 1e-8
    found, hits = nearest_of_every_tenth(spark, vectors), 0
    for query in range(0, 1000, 10):
        best = [b for b in np.argsort(-(vectors @ vectors[query])) if b != query][:20]
        hits += len(found[query] & set(best))
    assert hits / 2000 >= 0.9


def test_small_tables_give_all_other_vectors(spark):
    vectors = np.random.default_rng(10).normal(size=(15, 64))
    assert nearest_of_every_tenth(spark, vectors) == {q: set(range(15)) - {q} for q in (0, 10)}


def test_pipeline_keeps_clean_documents_and_their_columns(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
    tokens = corpus_pipeline.run(spark, folder)
    assert 0 < tokens.count() < docs.count() and "token_ids" in tokens.columns
