r"""Secrets in texts, also inside encoded layers.

A worklist starts with the text itself. Each entry is scanned for secrets, then unwrapped: URL
and Unicode escapes are decoded over the whole entry; base64 runs, also wrapped ones, are decoded and, where
they hold gzip, zlib or bzip2 data, decompressed. Texts may be UTF-8 or UTF-16, and the files of zip and tar archives
are read as well; compressed files within a tar archive stay closed. Every new layer joins the worklist, until
nothing new appears. Layers already seen at the same place are skipped, so texts that decode into themselves end too. Offsets
are mapped back through all layers to the characters of the original text.

Kinds: ``assign`` (a value of 8 or more characters given to a password, secret, token or API
key), ``access`` (access key ids: AKIA and at least 12 capitals or digits) and ``hex`` (32 or
more lower-case hexadecimal digits). NULL and empty texts have none.
"""

from __future__ import annotations

import base64
import binascii
import bz2
import codecs
import io
import re
import zipfile
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.text_functions import per_text

KINDS = ("assign", "access", "hex")

ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
CUES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
URL_ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
UNICODE_ESCAPES = re.compile(r"\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
JOINT = re.compile(r"[+/_-]")
CONTROL = re.compile(r"[\x00-\x08\x0B\x0C\x0E-\x1F\x7F]")
WRAPPED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+(?:\r?\n[A-Za-z0-9+/_-]++)+={0,2}")
LINE = re.compile(r"[A-Za-z0-9+/_=-]+")
#: The first bytes of compressed data, and what unfolds it.
ZLIB = (b"\x78\x01", b"\x78\x5e", b"\x78\x9c", b"\x78\xda")
UNFOLDERS = dict.fromkeys(ZLIB, zlib.decompressobj) | {
    b"\x1f\x8b\x08": partial(zlib.decompressobj, wbits=31),
    b"BZh": bz2.BZ2Decompressor,
}
ZIP = b"PK\x03\x04"
#: Compressed data is unfolded and scanned in pieces of so many bytes, which overlap by so many characters.
PIECE_BYTES, OVERLAP = 64 << 20, 1 << 20
#: A piece that ends like this may cut an encoded run that the overlap doesn't hold; such runs are reported.
CUT_RUN = re.compile(r"[A-Za-z0-9+/_=\r\n-]{%d}" % OVERLAP)

Span = tuple[str, int, int]
ToOuter = Callable[[int, int], tuple[int, int]]


def direct_secrets(text: str) -> list[Span]:
    """Secrets readable in the text as it stands: (kind, start, end)."""
    found = []
    lowered = text.lower()
    if any(cue in lowered for cue in CUES):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def _url_characters(run: str) -> list[tuple[str, int]]:
    """Decoded characters of a run of %XX escapes, each with the length of its source."""
    data = bytes.fromhex(run.replace("%", ""))
    try:
        return [(c, 3 * len(c.encode())) for c in data.decode()]
    except UnicodeDecodeError:
        return [(c, 3) for c in data.decode("latin-1")]


def _unicode_characters(escape: str) -> list[tuple[str, int]]:
    return [(chr(int(escape[2:], 16)), len(escape))]


def _unescaped(text: str, pattern: re.Pattern, characters: Callable) -> tuple[str, ToOuter] | None:
    """The text with its escapes decoded, and the map of its spans to those of ``text``."""
    parts, inner, outer, literal = [], [], [], []
    length = done = 0

    def add(piece: str, source: int, is_literal: bool) -> None:
        nonlocal length
        parts.append(piece)
        inner.append(length)
        outer.append(source)
        literal.append(is_literal)
        length += len(piece)

    for match in pattern.finditer(text):
        if match.start() > done:
            add(text[done : match.start()], done, True)
        done = match.start()
        for character, width in characters(match[0]):
            add(character, done, False)
            done += width
    if not parts:
        return None
    add(text[done:], done, True)

    def source(position: int) -> int:
        k = bisect_right(inner, position) - 1
        return outer[k] + (position - inner[k] if literal[k] else 0)

    return "".join(parts), lambda start, end: (source(start), source(end))


def _unfolded(data: bytes) -> Iterator[bytes]:
    """The data in pieces; if it is compressed, unfolded, all of its streams one after the other."""
    make = next((make for start, make in UNFOLDERS.items() if data.startswith(start)), None)
    is_plain = True
    while make and data:
        unfold = make()
        try:
            piece = unfold.decompress(data, PIECE_BYTES)
        except (zlib.error, OSError):
            break  # not compressed after all, or padding behind the last stream
        is_plain = False
        while piece:
            yield piece
            piece = b"" if unfold.eof else unfold.decompress(getattr(unfold, "unconsumed_tail", b""), PIECE_BYTES)
        data = unfold.unused_data
    if is_plain:
        yield data


def _contents(data: bytes) -> Iterator[Iterator[bytes]]:
    """The files of a zip archive, or the data itself, each in pieces."""
    if not data.startswith(ZIP):
        yield _unfolded(data)
        return
    with zipfile.ZipFile(io.BytesIO(data)) as archive:
        for file in archive.infolist():
            with archive.open(file) as content:
                yield iter(partial(content.read, PIECE_BYTES), b"")


def _encoding(start: bytes) -> str:
    """How text that begins with these bytes is encoded; every second byte of UTF-16 is mostly zero."""
    if start[:2] in (codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE):
        return "utf-16"
    for first, name in ((1, "utf-16-le"), (0, "utf-16-be")):
        half = start[first:64:2]
        if 2 * half.count(0) > len(half) and start[1 - first : 64 : 2].count(0) == 0:
            return name
    return "utf-8"


def _bytes_of(run: str) -> bytes:
    run = "".join(run.split()).rstrip("=").replace("-", "+").replace("_", "/")
    return base64.b64decode(run + "=" * (-len(run) % 4))


def _decoded(run: str) -> Iterator[str | None]:
    """The texts in a base64 run, in overlapping pieces if they are large; None stands for a part that stays closed."""
    try:
        for content in _contents(_bytes_of(run)):
            decoder, kept = None, ""
            for data in content:
                if decoder is None:
                    is_archive = data[257:262] == b"ustar"
                    decoder = codecs.getincrementaldecoder("utf-8" if is_archive else _encoding(data))(
                        "replace" if is_archive else "strict"
                    )
                elif CUT_RUN.fullmatch(kept):
                    yield None
                piece = kept + decoder.decode(data)
                if is_archive:  # its files are stored as they are, between headers
                    piece = CONTROL.sub("\n", piece)
                if not piece or CONTROL.search(piece):
                    break
                yield piece
                kept = piece[-OVERLAP:]
    except (binascii.Error, UnicodeDecodeError, zlib.error, OSError, EOFError):
        return
    except (zipfile.BadZipFile, RuntimeError):  # damaged, or locked by a password
        yield None


def _begins_data(text: str, start: int, end: int) -> bool:
    """Whether encoded text or compressed data seems to begin at ``start``, by its first bytes alone."""

    def first_bytes(characters: int) -> bytes:
        return _bytes_of(text[start : start + min(end - start, characters) // 4 * 4])

    data = first_bytes(64)
    if data.startswith(ZLIB):  # two bytes say little
        try:
            return bool(zlib.decompressobj().decompress(first_bytes(4096)))
        except zlib.error:
            pass
    elif data.startswith((*UNFOLDERS, ZIP)):
        return True
    encoding = _encoding(data)
    try:
        text = codecs.getincrementaldecoder(encoding)().decode(data)
    except UnicodeDecodeError:
        return False
    # A start a few bytes too early would turn UTF-16 round and show as a strange first letter.
    return not CONTROL.search(text) and not (encoding.startswith("utf-16-") and text[0] > "\xff")


def _unbroken_runs(text: str) -> Iterator[tuple[int, int]]:
    """Base64 runs, also without what stands before a slash, hyphen, underscore or plus if data begins after it."""
    for match in BASE64.finditer(text):
        start, end = match.span()
        yield start, end
        for mark in JOINT.finditer(text, start, end - 16):
            if _begins_data(text, mark.end(), end):
                yield mark.end(), end


def _wrapped_runs(text: str) -> Iterator[tuple[int, int]]:
    """Lines of equal width, with and without a shorter one after them."""
    for match in WRAPPED.finditer(text):
        lines = [m.span() for m in LINE.finditer(text, *match.span())]
        widths = [end - start for start, end in lines]
        first = 0
        while first < len(lines):
            after = first + 1
            while after < len(lines) and widths[after] == widths[first]:
                after += 1
            if after < len(lines) and widths[after] < widths[first]:
                yield lines[first][0], lines[after][1]
            if after - first > 1:
                yield lines[first][0], lines[after - 1][1]
            first = after


def _layers(text: str) -> Iterator[tuple[str | None, ToOuter]]:
    """What one step of decoding finds in a text; None stands for a run that could not be opened."""
    if "%" in text and (layer := _unescaped(text, URL_ESCAPES, _url_characters)):
        yield layer
    if "\\" in text and (layer := _unescaped(text, UNICODE_ESCAPES, _unicode_characters)):
        yield layer
    runs = {*_wrapped_runs(text), *_unbroken_runs(text)}
    opened = 0
    for start, end in sorted(runs, key=lambda span: (span[0], -span[1])):
        if start >= opened:
            for layer in _decoded(text[start:end]):
                opened = end
                yield layer, lambda a, b, span=(start, end): span


def all_secrets(text: str) -> tuple[dict[Span, bool], int]:
    """Secrets of the text and of every layer inside it, and the number of unopened layers.

    The secrets' values tell whether they were found only after decoding.
    """
    found = dict.fromkeys(direct_secrets(text), False)
    unopened, seen = 0, {(_digest(text), 0, len(text))}
    work: list[tuple[Iterator, ToOuter]] = [(_layers(text), lambda start, end: (start, end))]
    while work:
        layers, to_text = work[-1]
        inner, to_layer = next(layers, (None, None))
        if to_layer is None:
            work.pop()
        elif inner is None:
            unopened += 1
        else:
            to_outer = partial(_through, to_layer, to_text)
            place = (_digest(inner), *to_outer(0, len(inner)))
            if place not in seen:
                seen.add(place)
                for kind, start, end in direct_secrets(inner):
                    found.setdefault((kind, *to_outer(start, end)), True)
                work.append((_layers(inner), to_outer))
    return found, unopened


def _digest(text: str) -> bytes:
    return xxhash.xxh3_128_digest(text.encode("utf-8", "surrogatepass"))


def _through(inner: ToOuter, outer: ToOuter, start: int, end: int) -> tuple[int, int]:
    return outer(*inner(start, end))


def _scan(text: str) -> dict:
    found, unopened = all_secrets(text)
    spans = sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))
    return {
        "spans": [{"kind": k, "start": a, "end": b, "encoded": found[k, a, b]} for k, a, b in spans],
        "unopened": unopened,
    }


SPAN_TYPE = "struct<kind:string,start:bigint,end:bigint,encoded:boolean>"
SPAN_ARROW = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("encoded", pa.bool_())]
)

scan_text = per_text(
    lambda: _scan,
    f"struct<spans:array<{SPAN_TYPE}>,unopened:bigint>",
    pa.struct([("spans", pa.list_(SPAN_ARROW)), ("unopened", pa.int64())]),
)


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: the id, ``secrets`` (spans by start, then kind) and
    ``unopened_layers``.

    ``encoded`` marks spans found only after decoding; they cover the encoded characters.
    Other columns take no part; repeated rows are kept; an empty table gives an empty result.
    """
    scanned = docs.select(F.col(id_column), scan_text(F.col(text_column)).alias("scan"))
    return scanned.select(
        F.col(id_column),
        F.col("scan.spans").alias("secrets"),
        F.col("scan.unopened").alias("unopened_layers"),
    )
