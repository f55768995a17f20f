"""Splitting many texts at once into the words that byte-level BPE encodes one by one."""

from __future__ import annotations

import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa

#: What the split amounts to: contractions; letters, digits or other marks with one space before
#: them; white space, of which the last character is left to what follows.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

LETTER, NUMBER, OTHER, SPACE, WHITE, EDGE = range(6)


@cache
def _kinds() -> np.ndarray:
    """The kind of every code point."""
    first = {"L": LETTER, "N": NUMBER}
    kinds = [first.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)]
    table = np.array(kinds, np.uint8)
    table[[*range(9, 14), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029]] = WHITE
    table[[0x202F, 0x205F, 0x3000]] = WHITE
    table[0x20] = SPACE
    return table


def _word_starts(codes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Which characters of the joined texts begin a word."""
    kind = _kinds()[codes]
    before, after = np.roll(kind, 1), np.roll(kind, -1)
    before[text_starts] = EDGE
    after[text_starts - 1] = EDGE  # also the last character, as the first text starts at 0
    is_white = (kind == SPACE) | (kind == WHITE)
    white_before = (before == SPACE) | (before == WHITE)
    starts = np.where(is_white, ~white_before | (after < SPACE), (before != kind) & (before != SPACE))
    quotes = np.flatnonzero((codes == ord("'")) & starts)
    text_end = np.append(text_starts, len(codes))[np.searchsorted(text_starts, quotes, "right")]
    for letters in CONTRACTIONS:
        end = quotes + 1 + len(letters)
        found = end <= text_end
        for k, letter in enumerate(letters, 1):
            found &= codes[np.minimum(quotes + k, len(codes) - 1)] == ord(letter)
        starts[quotes[found] + 1] = False
        starts[end[found & (end < text_end)]] = True
    return starts


def split_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """All words of the texts in order, and the number of words of each text; NULL has none."""
    encoded = [t.as_buffer() if t.is_valid else b"" for t in texts]
    data = b"".join(encoded)
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
    if not data:
        return pa.array([], pa.string()), np.zeros(len(encoded), np.int64)
    codes = np.frombuffer(data.decode().encode("utf-32-le"), np.uint32)
    first_bytes = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
    text_bytes = np.cumsum(sizes) - sizes
    text_starts = np.searchsorted(first_bytes, text_bytes[sizes > 0])
    offsets = first_bytes[_word_starts(codes, text_starts)]
    ends = np.searchsorted(offsets, np.append(text_bytes, len(data)))
    offsets = pa.py_buffer(np.append(offsets, len(data)).astype(np.int32))
    words = pa.StringArray.from_buffers(len(offsets) // 4 - 1, offsets, pa.py_buffer(data))
    return words, np.diff(ends)
