"""Language of texts by the nearest centroid of character n-grams.

A text becomes a vector of its letter n-grams (one to three letters, word edges included), hashed
into a fixed number of dimensions, weighted by TF-IDF and normalised. Each language has several
centroids, found by clustering a sample of its texts, so that prose, headlines and noisy text of one
language need not share one mean. A text gets the language of the centroid with the largest cosine,
or ``und`` if it has no letter or no centroid is near enough.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.text_functions import per_text

UNKNOWN = "und"
DIMENSIONS = 1 << 13


@dataclass(frozen=True)
class LanguageModel:
    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray  # one normalised row for each entry of languages


def ngram_counter() -> Callable[[str], np.ndarray | None]:
    """A function from a text to its n-gram counts by hashed dimension; None without a letter."""
    is_letter = np.fromiter(map(str.isalpha, map(chr, range(0x110000))), bool, 0x110000)

    def count(text: str) -> np.ndarray | None:
        code = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = is_letter[code]
        if not letter.any():
            return None
        code = np.concatenate(([0], np.where(letter, code, 0), [0])).astype(np.uint32)
        code = code[np.concatenate(([True], (code[1:] > 0) | (code[:-1] > 0)))]  # one gap between words
        two = code[:-1] * np.uint32(0x9E3779B1) + code[1:]
        three = two[:-1] * np.uint32(0x85EBCA6B) + code[2:]
        grams = np.concatenate((code[code > 0], two, three[code[1:-1] > 0]))
        return np.bincount((grams * np.uint32(0xC2B2AE35)) >> np.uint32(19), minlength=DIMENSIONS)

    return count


def _unit(vectors: np.ndarray) -> np.ndarray:
    norm = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return vectors / np.where(norm > 0, norm, 1)


def _vector(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return _unit(np.log1p(counts) * idf)


def document_frequencies(docs: DataFrame, text_column: str) -> tuple[int, np.ndarray]:
    """The number of texts with letters, and for each dimension how many have it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, total = ngram_counter(), np.zeros(DIMENSIONS + 1, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                if text and (grams := counts(text)) is not None:
                    total[:-1] += grams > 0
                    total[-1] += 1
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["gram", "n"])

    partial = docs.select(text_column).mapInArrow(count, "gram long, n long")
    total = np.zeros(DIMENSIONS + 1, np.int64)
    for gram, n in partial.groupBy("gram").agg(F.sum("n")).collect():  # at most one row a dimension
        total[gram] = n
    return int(total[-1]), total[:-1]


def cluster(vectors: np.ndarray, clusters: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means, started from vectors far from one another."""
    centroids = _unit(vectors.mean(axis=0, keepdims=True))
    while len(centroids) < min(clusters, len(vectors)):
        farthest = (vectors @ centroids.T).max(axis=1).argmin()
        centroids = np.vstack((centroids, vectors[farthest]))
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        members = [vectors[nearest == k] for k in range(len(centroids))]
        centroids = _unit(np.stack([m.mean(axis=0) for m in members if len(m)]))
    return centroids


def fit(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    clusters: int = 4,
    sample_per_language: int = 1000,
) -> LanguageModel:
    """Learn from labelled texts; rows with a NULL text or language take no part.

    N-gram frequencies come from all rows. Centroids come from a sample of about
    ``sample_per_language`` rows of each language, chosen by a hash of the id, which bounds what
    one clustering task and the driver hold. Without labelled rows the model knows no language.
    """
    labelled = docs.select(
        F.col(id_column).alias("id"),
        F.col(text_column).alias("text"),
        F.col(language_column).alias("lang"),
    ).where("text IS NOT NULL AND lang IS NOT NULL")
    n, frequencies = document_frequencies(labelled, "text")
    idf = np.log((1 + n) / (1 + frequencies)) + 1
    sizes = labelled.groupBy("lang").count()
    share = F.lit(float(sample_per_language)) / F.col("count")
    draw = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1_000_000
    sample = labelled.join(F.broadcast(sizes), "lang").where(draw < share).select("lang", "text")

    def centroids(table: pa.Table) -> pa.Table:
        counts = ngram_counter()
        grams = [g for t in table["text"].to_pylist() if (g := counts(t)) is not None]
        found = cluster(_vector(np.stack(grams), idf), clusters) if grams else []
        return pa.table(
            {
                "lang": pa.array([table["lang"][0].as_py()] * len(found), pa.string()),
                "centroid": pa.array([c.tolist() for c in found], pa.list_(pa.float64())),
            }
        )

    rows = sample.groupBy("lang").applyInArrow(centroids, "lang string, centroid array<double>")
    found = sorted(rows.collect())  # a few rows for each language
    matrix = np.array([row.centroid for row in found]).reshape(len(found), DIMENSIONS)
    return LanguageModel(idf, [row.lang for row in found], matrix)


def predict(
    docs: DataFrame,
    model: LanguageModel,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_similarity: float = 0.2,
) -> DataFrame:
    """One row per input row: the id, ``language`` and ``similarity`` (cosine, 0 to 1).

    The language is ``und`` for NULL texts, texts without a letter (similarity 0) and texts whose
    nearest centroid is below ``min_similarity``. Ties go to the alphabetically first language.
    """

    def predictor() -> Callable[[str], dict]:
        counts = ngram_counter()

        def nearest(text: str) -> dict:
            grams = counts(text) if model.languages else None
            if grams is None:
                return {"language": UNKNOWN, "similarity": 0.0}
            similarity = model.centroids @ _vector(grams, model.idf)
            best = int(similarity.argmax())
            score = min(1.0, max(0.0, float(similarity[best])))
            known = score >= min_similarity
            return {"language": model.languages[best] if known else UNKNOWN, "similarity": score}

        return nearest

    kind = pa.struct([("language", pa.string()), ("similarity", pa.float64())])
    nearest = per_text(predictor, "struct<language:string,similarity:double>", kind)
    found = docs.select(F.col(id_column), nearest(F.col(text_column)).alias("nearest"))
    return found.select(F.col(id_column), "nearest.language", "nearest.similarity")
