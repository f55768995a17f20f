"""Spelling variants against brute force. Words are made up."""

import random
import re
from collections import Counter

from shopflow.llm.spelling import spelling_variants


def one_edit(word, letters):
    for k in range(len(word) + 1):
        yield from (word[:k] + c + word[k:] for c in letters)
        if k < len(word):
            yield word[:k] + word[k + 1 :]
            yield from (word[:k] + c + word[k + 1 :] for c in letters)


def brute(texts, min_length, min_count, ratio):
    runs = (re.sub("[A-Z]", lambda m: m[0].lower(), run) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {w: n for w, n in Counter(runs).items() if len(w) >= min_length and n >= min_count}
    letters = {c for w in counts for c in w}
    near = {w: {x for x in one_edit(w, letters) if x in counts and x != w} for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[word] = best if best and counts[best] >= ratio * counts[word] else None
    found = {}
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        found[word] = (form[word], root, counts[word], len(near[word]), counts.get(form[word]))
    return found


def test_variants_equal_brute_force(spark):
    draw = random.Random(5)
    texts = [None, "", "12 ...", "Éclair÷× ÉCLAIRS éclairs"]
    bases = ["".join(draw.choices("abcdeéÉ", k=draw.randint(3, 9))) for _ in range(60)]
    for _ in range(400):
        words = []
        for _ in range(draw.randint(0, 40)):
            word = bases[min(int(draw.expovariate(0.15)), 59)]
            for _ in range(draw.choice([0, 0, 0, 0, 0, 0, 0, 1, 1, 2])):
                k = draw.randrange(len(word))
                word = word[:k] + draw.choice(["", "a", "é", "x" + word[k]]) + word[k + draw.randint(0, 1) :] or "a"
            words.append(word.title() if draw.random() < 0.1 else word)
        texts.append(draw.choice([" ", ", ", "\n", "1"]).join(words))
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n long").repartition(4)
    found = spelling_variants(docs, min_length=4, ratio=5)
    expected = brute(texts, 4, 2, 5)
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == expected
    assert any(form and root != form for form, root, *_ in expected.values())  # chains occur


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([(None,)], "text string")).count() == 0
