"""Personal data in texts, found by anchor expansion.

One pass of an Aho-Corasick automaton over a text yields its anchors: at-signs, plus signs,
digits, URL schemes and words that announce an identifier. At each anchor a small parser reads
outwards to the value's boundaries and validates it, so text without anchors costs one scan.

Kinds and their rules (ASCII letters and digits only; offsets in code points, end exclusive):

* ``email``: name before an at-sign, then a host name of two or more labels.
* ``ip``: four dotted numbers, each at most 255.
* ``card``: 16 to 19 digits, single spaces or hyphens between them, passing the Luhn check.
* ``phone``: plus sign and 8 to 15 digits with spaces, dots, brackets or hyphens between them.
* ``iban``: account number after the word IBAN, passing the mod-97 check.
* ``account``: 6 to 18 digits after a word such as "account".
* ``login``: user name and password inside a URL.

Within one kind, spans never overlap and the leftmost wins. NULL and empty texts have no spans.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import groupby

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.text_functions import per_text

KINDS = ("email", "ip", "card", "phone", "iban", "account", "login")

NAME_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGITS = re.compile(r"[0-9]+")
DOTTED = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
GROUPED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"[ :]*([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?![A-Za-z0-9])")
ACCOUNT = re.compile(r"(?: (?:no\.?|number|nr\.?))?[ :#]+([0-9]{6,18})(?![0-9])", re.I)
LOGIN = re.compile(r"[^\s/@:]+:[^\s/@]+(?=@)")


def _numbers(dotted: str) -> list[str]:
    return [n.lstrip("0") or "0" for n in dotted.split(".")]


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def passes_mod97(iban: str) -> bool:
    moved = iban[4:] + iban[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    words = {"@": "email", "+": "phone", "://": "login"}
    words |= dict.fromkeys("0123456789", "number")
    words |= dict.fromkeys(("IBAN", "Iban", "iban"), "iban")
    words |= dict.fromkeys(("account", "Account", "ACCOUNT", "acct", "Acct"), "account")
    for word, kind in words.items():
        automaton.add_word(word, kind)
    automaton.make_automaton()
    return automaton


def span_finder() -> Callable[[str], list[tuple[str, int, int]]]:
    """A function from a text to its spans (kind, start, end), by kind as listed, then start."""
    automaton = _anchors()

    def find(text: str) -> list[tuple[str, int, int]]:
        found = []
        read = dict.fromkeys(KINDS, 0)  # per kind, where the next value may begin
        last_at = 0
        for end, anchor in automaton.iter(text):
            if anchor == "number":
                if end >= read["ip"]:
                    if match := DOTTED.match(text, end):
                        if all(len(n) <= 3 and int(n) <= 255 for n in _numbers(match[0])):
                            found.append(("ip", end, match.end()))
                    read["ip"] = (match or DIGITS.match(text, end)).end()
                if end >= read["card"]:
                    if match := GROUPED_DIGITS.match(text, end):
                        digits = match[0].replace(" ", "").replace("-", "")
                        if 16 <= len(digits) <= 19 and passes_luhn(digits):
                            found.append(("card", end, match.end()))
                    read["card"] = match.end() if match else end + 1
            elif anchor == "email":
                before = text[max(read["email"], last_at) : end]
                start = end - len(before) + len(before.rstrip(NAME_CHARS))
                host = HOST.match(text, end + 1) if start < end else None
                if host:
                    found.append(("email", start, host.end()))
                    read["email"] = host.end()
                last_at = end + 1
            elif anchor == "phone":
                if end >= read["phone"] and (match := PHONE.match(text, end)):
                    if 8 <= sum(c.isdigit() for c in match[0]) <= 15:
                        found.append(("phone", end, match.end()))
                    read["phone"] = match.end()
            elif anchor == "login":
                if end >= read["login"] and (match := LOGIN.match(text, end + 1)):
                    found.append(("login", *match.span()))
                    read["login"] = match.end()
            elif end >= read[anchor]:
                match = (IBAN if anchor == "iban" else ACCOUNT).match(text, end + 1)
                if match and (anchor == "account" or passes_mod97(match[1].replace(" ", ""))):
                    found.append((anchor, *match.span(1)))
                    read[anchor] = match.end()
        return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1]))

    return find


def _masker() -> Callable[[str], str]:
    find = span_finder()

    def mask(text: str) -> str:
        parts, done = [], 0
        for start, group in groupby(sorted(find(text), key=lambda s: (s[1], -s[2])), lambda s: s[1]):
            kind, _, end = next(group)
            if start >= done:
                parts += [text[done:start], f"<{kind}>"]
            elif end > done:
                parts.append(f"<{kind}>")
            done = max(done, end)
        return "".join([*parts, text[done:]])

    return mask


def _span_rows() -> Callable[[str], list[dict]]:
    find = span_finder()
    return lambda text: [{"kind": k, "start": a, "end": b} for k, a, b in find(text)]


personal_data_spans = per_text(
    _span_rows,
    "array<struct<kind:string,start:bigint,end:bigint>>",
    pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])),
)
mask_text = per_text(_masker, "string", pa.string())


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: the id and ``personal_data``, its spans by kind, then start.

    Other columns take no part. Repeated rows are kept; an empty table gives an empty result.
    """
    return docs.select(
        F.col(id_column), personal_data_spans(F.col(text_column)).alias("personal_data")
    )


def mask_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The same rows and columns, each span in the text replaced by its kind, as ``<email>``.

    NULL texts stay NULL. Where spans of two kinds overlap, no character of either remains.
    """
    text = F.col(text_column)
    return docs.withColumn(text_column, F.when(text.isNotNull(), mask_text(text)))
