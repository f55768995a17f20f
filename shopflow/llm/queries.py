"""The corpus operators applied to whole tables of a folder, each returning a compact digest."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import (
    byte_bpe,
    decontamination,
    language_id,
    near_duplicates,
    packing,
    page_text,
    personal_data,
    repeated_passages,
    secret_scan,
    toxicity,
    vector_search,
)
from shopflow.sources.tables import read_table


def _joined(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _remainder(id_column: str, modulus: int) -> Column:
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % modulus


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts and a hash of the directly readable ones, and all spans."""
    found = secret_scan.find_secrets(read_table(spark, tables_dir, "documents"))
    direct = F.filter("secrets", lambda s: ~s["encoded"])
    return found.select(
        "doc_id",
        *(_count(direct, kind).alias(f"n_{kind}") for kind in secret_scan.KINDS),
        F.sha2(_joined(direct), 256).alias("base_sha256"),
        _joined(F.col("secrets")).alias("spans"),
        "unopened_layers",
    )


def personal_data_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts and a hash of the four basic kinds, and all spans."""
    basic = ("email", "ip", "card", "phone")
    found = personal_data.find_personal_data(read_table(spark, tables_dir, "documents"))
    spans = F.col("personal_data")
    return found.select(
        "doc_id",
        *(_count(spans, kind).alias(f"n_{kind}") for kind in basic),
        F.sha2(_joined(F.filter(spans, lambda s: s["kind"].isin(*basic))), 256).alias("base_sha256"),
        _joined(spans).alias("spans"),
    )


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read_table(spark, tables_dir, "pages")
    text = page_text.extract_main_text(F.col("html"))
    return pages.select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(_remainder("doc_id", 3) != 1)
    scored = toxicity.score(docs, toxicity.fit(docs, labels))
    return scored.select(
        "doc_id",
        (_remainder("doc_id", 3) == 1).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.7).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    model = language_id.fit(docs.where(_remainder("doc_id", 4) != 2))
    found = language_id.predict(docs, model, min_similarity=0.0)
    return found.select(
        "doc_id",
        (_remainder("doc_id", 4) == 2).alias("held_out"),
        F.col("language").alias("lang_pred"),
        F.col("similarity").alias("score"),
    )


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded by byte-level BPE and decoded again: token count and hashes.

    The vocabulary is ``byte_bpe_50k.tiktoken`` in the folder named by ``TOKENIZER_DIR``.
    """
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = read_table(spark, tables_dir, "documents")
    tokens = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return tokens.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, by shingles of four words; one of each is kept."""
    docs = read_table(spark, tables_dir, "documents")
    groups = near_duplicates.near_duplicate_groups(docs, shingle_words=4)
    return groups.select(
        "doc_id",
        "n_shingles",
        F.col("group_id").alias("component_id"),
        (F.col("doc_id") == F.col("group_id")).alias("kept"),
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, one row for each pair."""
    docs = read_table(spark, tables_dir, "documents")
    return decontamination.find_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    return vector_search.nearest(embeddings, F.col("vec_id") % 20 == 0, k=20)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words after removing passages of 20 words that occur earlier."""
    left = repeated_passages.remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's tokens go when all are packed into sequences of 4,096.

    The tokenizer is ``word_bpe_49k.json`` in the folder named by ``TOKENIZER_DIR``.
    """
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        pieces = packing.token_pieces(read_table(spark, tables_dir, "documents"), file.read())
    checked = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(checked)
