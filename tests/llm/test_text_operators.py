"""Operators that read one text at a time. All texts here are made up for the tests."""

import base64
import bz2
import gzip
import io
import random
import re
import tarfile
import zipfile
import zlib

import pytest
from pyspark.sql import functions as F

from shopflow.llm import decontamination, language_id, page_text, personal_data, secret_scan, toxicity
from tests.helpers import rows

DOCS = "doc_id long, text string, spans string, n_chars string"


def found(df, column):
    return {r.doc_id: [(s.kind, s.start, s.end) for s in r[column]] for r in df.collect()}


def basic_personal_data(text):
    spans = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(part) <= 255 for part in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[ -]", "", m[0])
        if 16 <= len(digits) <= 19 and personal_data.passes_luhn(digits):
            spans.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append(("phone", *m.span()))
    return spans


def test_anchor_expansion_finds_what_plain_patterns_find():
    find, draw = personal_data.span_finder(), random.Random(1)
    for _ in range(20_000):
        text = "".join(draw.choice("12a.@+ -(%0.") for _ in range(draw.randint(0, 40)))
        basic = [s for s in find(text) if s[0] in ("email", "ip", "card", "phone")]
        assert basic == basic_personal_data(text), text


def test_personal_data_of_odd_rows_and_masking(spark):
    texts = [None, "", "mail ann@example.org, +49 30 1234567 IBAN: DE89 3704 0044 0532 0130 00.", "x" * 200_000]
    docs = spark.createDataFrame([(k, t, "a", None) for k, t in enumerate(texts)] + [(2, texts[2], "b", "c")], DOCS)
    spans = found(personal_data.find_personal_data(docs), "personal_data")
    assert spans[0] == spans[1] == spans[3] == []
    assert [s[0] for s in spans[2]] == ["email", "phone", "iban"]
    masked = personal_data.mask_personal_data(docs)
    assert masked.columns == docs.columns and masked.count() == 5
    texts = {r.doc_id: r.text for r in masked.collect()}
    assert texts[0] is None and texts[2] == "mail <email>, <phone> IBAN: <iban>."


def test_secrets_in_nested_layers_map_to_the_original_text(spark):
    inner = gzip.compress(b"password = correct-horse-battery", mtime=0)
    packed = base64.b64encode(inner).decode()
    url = "see token%3Dabcdefgh%31%32 now"
    docs = spark.createDataFrame([(1, f"é {packed} end", "", ""), (2, url, "", ""), (3, None, "", "")], DOCS)
    secrets = found(secret_scan.find_secrets(docs), "secrets")
    assert secrets == {1: [("assign", 2, 2 + len(packed))], 2: [("assign", 4, 26)], 3: []}


def test_secrets_in_wrapped_and_in_large_layers():
    draw = random.Random(4)
    noise = " ".join(str(draw.random()) for _ in range(20))
    packed = base64.encodebytes(gzip.compress(f"{noise} password = correct-horse-battery".encode(), mtime=0)).decode()
    for after in ("", "Hello world"):
        spans, unopened = secret_scan.all_secrets(f"key:\n{packed}{after}")
        assert list(spans) == [("assign", 5, 4 + len(packed))] and unopened == 0
    large = base64.b64encode(gzip.compress(b"word " * 14_000_000 + b"password = correct-horse-battery", 1)).decode()
    assert secret_scan.all_secrets(large) == ({("assign", 0, len(large)): True}, 0)


def archived(kind, secret):
    """An archive of two files, the second one holding the secret."""
    file = io.BytesIO()
    if kind == "zip":
        with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED) as archive:
            archive.writestr("a.txt", "Nothing here.")
            archive.writestr("b.txt", secret)
    else:
        with tarfile.open(fileobj=file, mode="w:gz") as archive:
            for name, content in (("a.bin", bytes(range(256))), ("b.txt", secret)):
                entry = tarfile.TarInfo(name)
                entry.size = len(content)
                archive.addfile(entry, io.BytesIO(content))
    return file.getvalue()


@pytest.mark.parametrize("before", ["", "/", "blob_", "data-", "a/b-c+d_e/"])
@pytest.mark.parametrize("form", ["plain", "utf-16", "utf-16-le", "utf-16-be", "gzip", "two gzip", "bz2", "zlib", "zip", "tar"])
def test_secrets_in_every_wrapping(before, form):
    secret = "password = correct-horse-battery"  # made up for the test
    data = secret.encode()
    if form.startswith("utf"):
        data = secret.encode(form)
    elif form == "two gzip":
        data = gzip.compress(b"First part. ") + gzip.compress(data)
    elif form in ("gzip", "bz2", "zlib"):
        data = {"gzip": gzip, "bz2": bz2, "zlib": zlib}[form].compress(data)
    elif form in ("zip", "tar"):
        data = archived(form, data)
    text = before + base64.b64encode(data).decode()
    spans, unopened = secret_scan.all_secrets(text)
    assert list(spans) == [("assign", len(before), len(text))] and unopened == 0


def test_direct_secrets_are_what_plain_patterns_find():
    assign = re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
    )
    draw = random.Random(3)
    pieces = ["password", "Token", "api_key", "=", ": ", "'", "AKIA", "ABCD1234EFGH", "0123456789abcdef", "G", " ", "-", "\u017f"]
    for _ in range(20_000):
        text = "".join(draw.choice(pieces) for _ in range(draw.randint(0, 12)))
        expected = [("assign", *m.span()) for m in assign.finditer(text) if len(m[2]) >= 8]
        expected += [("access", *m.span()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        expected += [("hex", *m.span()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 32]
        assert secret_scan.direct_secrets(text) == expected, text


def test_runs_of_any_length_and_padding_are_read():
    draw = random.Random(5)
    for _ in range(20_000):
        text = "".join(draw.choice("aZ4/-_+= eHicg") for _ in range(draw.randint(16, 90)))
        assert secret_scan.all_secrets(text) == ({}, 0)


def test_unwrapping_ends_on_texts_that_decode_into_themselves():
    text = "token = abcdefgh1"
    for _ in range(5):
        text = base64.b64encode(text.encode()).decode()
    spans, unopened = secret_scan.all_secrets(f"{text} {text}")
    assert len(spans) == 2 and unopened == 0


def test_short_values_are_dropped_whole():
    assert secret_scan.direct_secrets("password: token: abcdefgh") == []


def test_main_text_of_broken_page(spark):
    page = (
        "<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><a>Menu item</a></nav>"
        "<div class='cookie-notice'>We use cookies, really.</div><article><h1>A &amp; B</h1><p>First  para"
        "<b>graph</b>, long enough.<p>Second one.<br>More.</article><div id=comments><p>Nice, nice, nice!</p></div>"
        "<footer>Imprint"
    )
    pages = spark.createDataFrame([(1, page), (2, None), (3, "")], "page_id long, html string")
    texts = dict(rows(page_text.main_texts(pages)))
    assert texts == {1: "A & B First paragraph, long enough. Second one. More.", 2: "", 3: ""}


def test_short_sections_of_an_article_are_kept():
    long, short = "word " * 118 + "a, b, c, d, e, f, g, h, i, j, k, l.", "text " * 47 + "a, b, c, d, e."
    page = (
        "<body><article><header><h1>Title</h1></header><div class=lead><p>A lead.</p></div>"
        f"<section id=a><p>{long}</p></section><section id=b><p>{short}</p></section></article><p>Other</p></body>"
    )
    assert page_text.main_text(page) == f"Title A lead. {long} {short}"
    parts = f"<body><div id=a><p>{long}</p></div><div id=b><p>{short}</p></div></body>"
    assert page_text.main_text(parts) == f"{long} {short}"


@pytest.mark.parametrize(
    "page",
    [
        "<body><div class='has-sidebar'><article>{}</article></div></body>",
        "<body><article class='post comments-open'>{}</article><div id='comments'><article>Nice!</article></div></body>",
        "<body class=x><form action='/'><div>{}</div></form></body>",
        "<body><form><nav>Menu</nav><main>{}</main></form></body>",
        "<body><div class='share-prices'>{}</div><div class='site-footer'>Imprint, and more.</div></body>",
        "<body><div class='sidebar-wrapper'><article>{}</article></div></body>",
    ],
)
def test_articles_stay_whole_whatever_is_around_them(page):
    text = "<p title=it's>First, a sentence.</p><p>Second, another one.</p>"
    assert page_text.main_text(page.format(text)) == "First, a sentence. Second, another one."


@pytest.fixture(scope="module")
def labelled(spark):
    draw = random.Random(2)
    plain = "the rain in this town is cold and the trams run late again today".split()
    texts, toxic = [], []
    for k in range(300):
        words = [draw.choice(plain) for _ in range(20)]
        if k % 3 == 0:
            words[draw.randrange(20)] = ("idiot", "moron")[k % 2]
        texts.append((k, " ".join(words), None, None))
        toxic.append((k, int(k % 3 == 0)))
    return spark.createDataFrame(texts, DOCS), spark.createDataFrame(toxic, "doc_id long, toxic int")


def test_toxicity_sees_through_obfuscation(spark, labelled):
    model = toxicity.fit(*labelled)
    assert set(model.words) == {"idiot", "moron"}
    texts = ["such an 1d10t", "i d i o t", "you idiooot!", "m0r0n", "the trams run late", None, ""]
    docs = spark.createDataFrame([(k, t, "", "") for k, t in enumerate(texts)], DOCS)
    scores = dict(rows(toxicity.score(docs, model)))
    assert all(scores[k] > 0.9 for k in range(4)) and [scores[k] for k in (4, 5, 6)] == [0, 0, 0]


def test_toxicity_without_labels_scores_nothing(spark, labelled):
    docs, labels = labelled
    model = toxicity.fit(docs, labels.limit(0))
    assert toxicity.score(docs, model).where("toxicity > 0").count() == 0


def test_languages_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    held_out = F.col("doc_id") % 4 == 0
    found = language_id.predict(docs.where(held_out), language_id.fit(docs.where(~held_out)), min_similarity=0.0)
    right = found.join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("language")).cast("int"))).first()[0]
    assert right >= 0.97


def test_language_of_texts_without_letters_or_model(spark):
    docs = spark.createDataFrame([(1, None, "", ""), (2, "12 !?", "", ""), (3, "Wort", "", "")], DOCS)
    model = language_id.fit(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r.language for r in language_id.predict(docs, model).collect()} == {"und"}


def test_leaks_need_question_and_answer(spark):
    question = "Which of the seven hills of the old harbour town carries the white lighthouse today?"
    items = [(1, f"{question} The eastern hill by the mole."), (2, None), (3, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    filler = "ships come and go with the tide and nobody counts them any more " * 30
    texts = [f"{filler}{items[0][1].upper()} {filler}", f"{filler}{question}", filler, None, ""]
    docs = spark.createDataFrame([(k, t, "", "") for k, t in enumerate(texts)], DOCS)
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(0, 1)]
    assert sorted(r.doc_id for r in decontamination.without_leaks(docs, benchmark).collect()) == [1, 2, 3, 4]
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_leaks_with_changed_words_are_found(spark, data_dir):
    items = [tuple(r) for r in spark.read.parquet(f"{data_dir}/sf0.1/benchmark.parquet").select("item_id", "text").collect()]
    find = decontamination.leak_finder(decontamination.build_index(items), 0.65, 3, 0.8, 0.5)
    draw = random.Random(3)
    for changes, least in ((0, 1.0), (1, 0.95), (2, 0.85)):
        hits = 0
        for item_id, text in items:
            words = text.split()
            for place in draw.sample(range(len(words)), changes):
                words[place] = "changed" + words[place][-1:] * (not words[place][-1:].isalnum())
            hits += item_id in [item for item, _ in find("some words before. " * 9 + " ".join(words) + " and after" * 9)]
        assert hits >= least * len(items), (changes, hits)


def test_leaks_equal_plain_containment(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/sf0.01/benchmark.parquet")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()}
    texts = [(r.doc_id, " ".join((r.text or "").split())) for r in docs.collect()]
    items = [(r.item_id, " ".join((r.text or "").split())) for r in benchmark.collect()]
    assert found >= {(d, i) for d, text in texts for i, item in items if item and item in text}
