"""Toxicity of texts, scored after undoing obfuscation.

Writers hide words as ``1d10t``, ``i d i o t`` or ``idiooot``. Such pieces are read as a lattice: each
character may stand for itself or for letters it resembles, separators may be noise or gaps,
repeated letters may be one or two. A Viterbi search picks the reading most likely under a
character language model counted over the whole corpus. Restored texts are scored by words learned
from labelled texts: the score is the chance that at least one of a text's words makes it toxic.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.text_functions import per_text, release_memory

#: Letters that a character may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "*": "aeiou",
}
SEPARATORS = " .-_*"
#: Letters standing alone, one separator between each two.
SPACED_OUT = re.compile(r"(?<!\S)\S(?: \S){3,}(?!\S)")
THRICE = re.compile(r"(.)\1\1")
#: What ends a word even in obfuscated text; three equal symbols are decoration.
BREAKS = re.compile(r"(?:[^\w@$!|+*.\-]|([@$!|+*.\-_])\1\1+)+")

#: Language model symbols: a gap, a to z, any other letter.
SYMBOLS = 28
GAP, OTHER = 0, 27


def _symbol(character: str) -> int:
    if "a" <= character <= "z":
        return ord(character) - 96
    return OTHER if character.isalpha() else GAP


def count_trigrams(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """How often each run of three symbols occurs in all texts, as a cube."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbol = np.fromiter(map(_symbol, map(chr, range(0x110000))), np.int32, 0x110000)
        total = np.zeros(SYMBOLS**3, np.int64)
        for batch in batches:
            for start in range(0, len(batch), 250):
                texts = batch.column(0).slice(start, 250).to_pylist()
                text = "  ".join(t for t in texts if t).lower()
                codes = symbol[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
                if len(codes) > 2:
                    runs = (codes[:-2] * SYMBOLS + codes[1:-1]) * SYMBOLS + codes[2:]
                    total += np.bincount(runs, minlength=SYMBOLS**3)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["run", "n"])
        release_memory()

    partial = docs.select(text_column).mapInArrow(count, "run long, n long")
    cube = np.zeros(SYMBOLS**3)
    for run, n in partial.groupBy("run").agg(F.sum("n")).collect():  # at most SYMBOLS**3 rows
        cube[run] = n
    return cube.reshape(SYMBOLS, SYMBOLS, SYMBOLS)


def log_chances(trigrams: np.ndarray) -> np.ndarray:
    """Log chance of a symbol after two others, backed off to shorter contexts."""
    two = trigrams.sum(axis=0)
    one = two.sum(axis=0)
    single = (one + 1) / (one.sum() + SYMBOLS)
    double = (two + 5 * single) / (two.sum(axis=1, keepdims=True) + 5)
    return np.log((trigrams + 5 * double) / (trigrams.sum(axis=2, keepdims=True) + 5))


def _readings(piece: str) -> Iterator[list[tuple[str, float]]]:
    """For each character or run of one letter, what it may stand for, with a cost."""
    spaced = len(piece) > 2 and all(c in SEPARATORS for c in piece[1::2])
    for match in re.finditer(r"(.)\1*", piece, re.S):
        character, times = match[1], len(match[0])
        if character.isalpha():
            options = [(character, 0.5 * (times > 1))]
            if times > 1:
                options.append((character * 2, 0.0 if times == 2 else 0.5))
            yield options
            continue
        options = [(letter, 0.5) for letter in LOOKALIKES.get(character, "")]
        if not character.isdigit():
            options.append(("", 1.0))
        if character in SEPARATORS:
            options = [*options, ("", 0.0), (" ", 1.0 if spaced else 0.0)]
        if character.isdigit() and not options:
            options = [(character, 0.0)]
        for _ in range(times):
            yield options


def lattice_reader(chances: np.ndarray) -> Callable[[str], str]:
    """A function from a suspect piece to its most likely reading."""
    chance = chances.tolist()

    @lru_cache(20_000)
    def read(piece: str) -> str:
        paths = {(GAP, GAP): (0.0, "")}  # last two symbols: cost and text so far
        for options in [*_readings(piece), [(" ", 0.0)]]:
            longer: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (cost, text) in paths.items():
                for written, extra in options:
                    x, y, total = a, b, cost + extra
                    for character in written:
                        z = _symbol(character)
                        total -= chance[x][y][z]
                        x, y = y, z
                    if (x, y) not in longer or total < longer[x, y][0]:
                        longer[x, y] = (total, text + written)
            paths = longer
        return min(paths.values())[1][:-1]

    return read


def is_plain(word: str) -> bool:
    return word.isdigit() or word.isalpha() and not THRICE.search(word)


def restorer(chances: np.ndarray) -> Callable[[str], str]:
    """A function from a text to its words in lower case, suspect ones restored, spaces between."""
    read = lattice_reader(chances)

    @lru_cache(50_000)
    def restored(token: str) -> str:
        pieces = [p for piece in BREAKS.sub(" ", token).split() if (p := piece.strip("!.-_|+*"))]
        return " ".join(p if is_plain(p) else read(p) for p in pieces)

    def restore(text: str) -> str:
        joined = SPACED_OUT.sub(lambda match: read(match[0]), text.lower())
        return " ".join(token if is_plain(token) else restored(token) for token in joined.split())

    return restore


@dataclass(frozen=True)
class ToxicityModel:
    chances: np.ndarray
    words: dict[str, float]  # chance that a text with the word is toxic


def fit(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    sample_size: int = 20_000,
    min_texts: int = 3,
) -> ToxicityModel:
    """Learn the character model from all texts and toxic words from labelled ones.

    Words come from about ``sample_size`` labelled rows, chosen by a hash of the id; this bounds
    what is broadcast. A word counts if texts having it are mostly toxic. A toxic text speaks for
    only the most common of its counting words, so that words which merely occur in copies of a
    toxic text are left out. Without labelled rows no word counts and all scores are 0.
    """
    chances = log_chances(count_trigrams(docs, text_column))
    labelled = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("toxic")
    ).where("id IS NOT NULL AND toxic IS NOT NULL")
    n, toxic = labelled.agg(F.count("*"), F.sum("toxic")).first()
    if not toxic:
        return ToxicityModel(chances, {})
    draw = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1_000_000
    sample = labelled.where(draw < sample_size / n)

    def word_lister() -> Callable[[str], list[str]]:
        restore = restorer(chances)
        return lambda text: sorted(set(restore(text).split()))

    words_of = per_text(word_lister, "array<string>", pa.list_(pa.string()))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    words = (
        texts.join(F.broadcast(sample), "id")
        .select("id", "toxic", F.explode(words_of("text")).alias("word"))
    )
    prior = 2.0
    counts = words.groupBy("word").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic_n"))
    chance = (F.col("toxic_n") + prior * toxic / n) / (F.col("n") + prior)
    likely = counts.where(f"toxic_n >= {min_texts}").withColumn("chance", chance).where("chance > 0.5")
    # The sample bounds the number of likely words.
    likely = {row.word: (row.toxic_n, row.chance) for row in likely.collect()}
    if not likely:
        return ToxicityModel(chances, {})
    strength = words.sparkSession.createDataFrame(
        [(w, c) for w, (c, _) in likely.items()], "word string, strength long"
    )
    spoken_for = (
        words.where("toxic = 1")
        .join(F.broadcast(strength), "word")
        .groupBy("id")
        .agg(F.max(F.struct("strength", "word")).alias("best"))
        .groupBy("best.word")
        .count()
        .where(f"count >= {min_texts}")
    )
    return ToxicityModel(chances, {row.word: likely[row.word][1] for row in spoken_for.collect()})


def score(
    docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per input row: the id and ``toxicity`` from 0 to 1; NULL and empty texts score 0."""
    return docs.select(F.col(id_column), toxicity_of(model)(F.col(text_column)).alias("toxicity"))


def toxicity_of(model: ToxicityModel) -> Callable:
    """A column function from texts to their toxicity."""

    def scorer() -> Callable[[str], float]:
        restore = restorer(model.chances)
        known = model.words.keys()

        def chance(text: str) -> float:
            found = known & set(restore(text).split())
            return 1 - math.prod(1 - model.words[word] for word in sorted(found))

        return chance

    return per_text(scorer, "double", pa.float64())
