"""From raw documents to training tokens, in stages that each write a table for the next.

Toxic documents go, then near-duplicates, then documents holding benchmark items; personal data is masked
and what is left becomes token ids. Every stage takes (spark, docs, tables_dir) and, but for the last, returns
the columns of ``documents``. A stage that was written is not computed again if executors are lost.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import byte_bpe, decontamination, near_duplicates, personal_data, toxicity
from shopflow.sources.tables import fresh_run_dir, read_table

#: Documents at least this likely to be toxic are left out.
MAX_TOXICITY = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents below the toxicity limit, learned from the ``labels`` table; NULL texts stay."""
    model = toxicity.fit(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(toxicity.toxicity_of(model)(F.col("text")) < MAX_TOXICITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group.

    Rows with one id are one document. Rows without an id, or without words, stay.
    """
    groups = near_duplicates.near_duplicate_groups(docs)
    copies = groups.where("doc_id <> group_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any item of the ``benchmark`` table."""
    return decontamination.without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, personal data in their texts replaced by its kind."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's token ids, and the text that they decode to."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    tokens = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)
    return tokens.select("doc_id", "token_ids", F.col("decoded").cast("string").alias("text"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; the result of the last one."""
    folder = fresh_run_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
