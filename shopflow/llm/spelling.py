"""Spelling variants: rare words one letter away from a much more frequent one.

1. Words are counted over all texts.
2. Letters are hashed to a few symbols, so that a word becomes a string of a small alphabet. All strings one edit away
   from it are few, and they are generated in full: with symbols deleted or replaced, and the string itself for letters
   of one symbol. What insertion gives is found from the longer word, by deletion.
3. These strings are joined with the words' own reduced strings, and the pairs are checked on the original letters.
   The alphabet grows slowly with the vocabulary, which keeps the pairs to check in proportion to it.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.intermediate import checkpointed

#: What a word may consist of: letters of Latin script.
LETTERS = [*map(chr, range(ord("A"), ord("Z") + 1)), *map(chr, range(ord("a"), ord("z") + 1)), *map(chr, range(0xC0, 0x100))]
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def count_words(docs: DataFrame, text_column: str = "text", min_length: int = 7, min_count: int = 2) -> DataFrame:
    """Rows (word, n): runs of letters, A to Z in lower case, of at least ``min_length`` letters and occurrences
    ``min_count``. NULL texts have none."""
    runs = F.regexp_extract_all(
        F.translate(F.col(text_column), CAPITALS, SMALL), F.lit(f"[A-Za-zÀ-ÿ]{{{min_length},}}"), F.lit(0)
    )
    words = docs.select(F.explode(runs).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _reduced(word: Column, symbols: str) -> Column:
    """The word in the small alphabet."""
    return F.translate(word, "".join(LETTERS), "".join(symbols[zlib.crc32(c.encode()) % len(symbols)] for c in LETTERS))


def _one_edit_away(reduced: Column, symbols: str) -> Column:
    """The reduced string, all with a symbol less, and all with a symbol replaced by a later one.

    Of two strings that differ by a replacement, one has the earlier symbol, so each pair is found once.
    """

    def edits(place: Column) -> Column:
        before, after = F.substr(reduced, F.lit(1), place - 1), F.substr(reduced, place + 1)
        symbol = F.substr(reduced, place, F.lit(1))
        later = F.filter(F.array(*map(F.lit, symbols)), lambda s: s > symbol)
        return F.transform(F.array_append(later, F.lit("")), lambda s: F.concat(before, s, after))

    edited = F.flatten(F.transform(F.sequence(F.lit(1), F.char_length(reduced)), edits))
    return F.array_distinct(F.array_append(edited, reduced))


def near_words(words: DataFrame) -> DataFrame:
    """Rows (word, n, near, near_n), both ways round: words that differ by one letter inserted, deleted or replaced."""
    size = words.count()
    symbols = "0123456789abcdefghijklmnop"[: max(4, min(26, round(size ** (1 / 8))))]
    reduced = words.withColumn("reduced", _reduced(F.col("word"), symbols))
    edited = reduced.select("word", "n", F.explode(_one_edit_away(F.col("reduced"), symbols)).alias("reduced"))
    others = reduced.select("reduced", F.col("word").alias("near"), F.col("n").alias("near_n"))
    same_symbols = F.char_length("word") == F.char_length("near")
    pairs = edited.join(others, "reduced").drop("reduced")
    # Words of one reduced string meet in both orders.
    pairs = pairs.where((F.col("word") != F.col("near")) & (F.levenshtein("word", "near", 1) == 1))
    pairs = pairs.withColumn("equal", same_symbols & (_reduced(F.col("word"), symbols) == _reduced(F.col("near"), symbols)))
    back = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    there = F.struct("word", "n", "near", "near_n")
    both = F.when(F.col("equal"), F.array(there)).otherwise(F.array(there, back))
    return pairs.select(F.explode(both).alias("pair")).select("pair.*")


def _follow(forms: DataFrame) -> DataFrame:
    """Rows (word, root): where the chain of forms that starts at each word ends."""
    roots = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = checkpointed(roots.join(further, "root", "left"))
        if longer.where("next IS NOT NULL").isEmpty():
            return roots
        roots = longer.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(
    docs: DataFrame, text_column: str = "text", min_length: int = 7, min_count: int = 2, ratio: int = 10
) -> DataFrame:
    """One row per word: word, form, root, n, n_near, form_n.

    ``form`` is the most frequent word that differs by one letter (of equally frequent ones the first in code point
    order), if it occurs at least ``ratio`` times as often, else NULL; ``root`` is where the chain of forms ends, the
    word itself if it has none. ``n`` and ``form_n`` count occurrences, ``n_near`` the words one letter away.
    See :func:`count_words` for what a word is. NULL and empty texts add nothing.
    """
    words = checkpointed(count_words(docs, text_column, min_length, min_count))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    near = words.join(near, "word", "left")
    form = F.when(-F.col("best.order") >= ratio * F.col("n"), F.col("best.near"))
    near = checkpointed(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), form.alias("form"), "best"))
    roots = _follow(near.where("form IS NOT NULL"))
    return near.join(roots, "word", "left").select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        F.when(F.col("form").isNotNull(), -F.col("best.order")).alias("form_n"),
    )
