"""Token ids of texts under a tokenizer that encodes lower-case words one by one, each word encoded once a task."""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable

import numpy as np
import regex

#: Words whose ids a task remembers.
KNOWN_WORDS = 400_000
#: Texts of these characters are lower-cased and split alike by Python and by the tokenizers library.
COMMON_TEXT = regex.compile(r"[\t-\r\x20-\x7E\x85\xA0-֏‐-‧‰-⁞€]*+")


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte: its own if that is visible, else the next one from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [byte for byte in range(256) if byte not in visible]
    return {byte: chr(byte) for byte in visible} | {byte: chr(256 + k) for k, byte in enumerate(hidden)}


def _word_pattern(tokenizer_json: str) -> regex.Pattern | None:
    """What a word is, if the tokenizer normalises and splits texts in the way known here."""
    spec = json.loads(tokenizer_json)
    normalizers = [step["type"] for step in (spec["normalizer"] or {}).get("normalizers", [])]
    steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    if normalizers != ["NFC", "Replace", "Lowercase"] or [s["type"] for s in steps] != ["Split", "ByteLevel"]:
        return None
    if not steps[0]["invert"] or steps[0]["behavior"] != "Removed" or steps[1]["use_regex"]:
        return None
    return regex.compile(steps[0]["pattern"]["Regex"])


def ids_of_texts(tokenizer_json: str) -> Callable[[list[str]], list[bytes]]:
    """A function from texts to their token ids without special tokens, 4 bytes an id, the lowest first.

    ``tokenizer_json`` is the text of a file of the tokenizers library. Texts or tokenizers that are not split in the
    known way are encoded whole by that library.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True  # a special token's name in a text is ordinary text
    pattern, letters, model = _word_pattern(tokenizer_json), _byte_letters(), tokenizer.model

    class KnownWords(dict):
        def __missing__(self, word: str) -> bytes:
            tokens = model.tokenize(word.encode().decode("latin-1").translate(letters))
            ids = self[word] = np.array([token.id for token in tokens], "<u4").tobytes()
            return ids

    known = KnownWords()

    def ids_of(text: str) -> bytes:
        if pattern and COMMON_TEXT.fullmatch(text) and unicodedata.is_normalized("NFC", text):
            # Python gives a capital sigma at the end of a word a form of its own.
            words = pattern.findall(text.replace("Σ", "σ").lower())
            return b"".join(map(known.__getitem__, words))
        encoded = tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        return np.array(encoded.ids, "<u4").tobytes()

    def ids_of_all(texts: list[str]) -> list[bytes]:
        if len(known) > KNOWN_WORDS:
            known.clear()
        return [ids_of(text) for text in texts]

    return ids_of_all
