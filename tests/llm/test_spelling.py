"""Spelling variants against a comparison of every word with every other one."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tributary.llm import spelling
from tributary.llm.spelling import near_pairs, spelling_variants, words_of


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_pairs_with_a_common_beginning():
    random.seed(3)
    for _ in range(200):
        words = sorted({"abc" * (random.random() < 0.8) + "".join(random.choices("abé", k=random.randint(4, 8))) for _ in range(50)})
        for listed, others in ((words, words), (words[::2], words[1::2])):
            a, b = near_pairs(listed, others, 3)
            assert sorted((others[x], listed[y]) for x, y in zip(a, b, strict=True)) == sorted(
                (x, y) for x in others for y in listed if x[:3] == y[:3] and one_edit(x, y))


def brute_force(counts):
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: f if f and words[f] >= 5 * words[w] else None for w, f in form.items()}
    rows = []
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, n, len(near[w]), form[w] and words[form[w]]))
    return sorted(rows)


@pytest.fixture(scope="module")
def occurrences():
    """Made-up words with slips in them, some frequent, some with ties."""
    random.seed(4)
    counts = Counter({"abcdef": 700, "abcdeg": 130, "abcdegh": 25, "xbcdegh": 5, "short": 90, "rarely": 4, "Àbcdef": 5})
    for _ in range(400):
        counts["".join(random.choices("abé", k=random.randint(6, 8)))] += random.choice([5, 6, 30, 200])
    return counts


@pytest.mark.parametrize("cell", [20_000, 40])
def test_variants(spark, occurrences, monkeypatch, cell):
    monkeypatch.setattr(spelling, "CELL", cell)
    rows = [(w,) for w, n in occurrences.items() for _ in range(n)] + [(None,)] * 9
    found = spelling_variants(spark.createDataFrame(rows, "word string").repartition(5)).collect()
    assert sorted((tuple(r) for r in found), key=lambda r: r[0]) == brute_force(occurrences)


def test_words_and_empty_table(spark, odd_documents, no_documents):
    row = spark.createDataFrame([("Été ÀB c'est\tX1y ÿÐ漢字z",)], "text string").select(words_of("text")).first()
    assert row[0] == ["Été", "Àb", "c", "est", "x", "y", "ÿÐ", "z"]
    for docs in (odd_documents, no_documents):
        words = docs.selectExpr("text").select(spelling.F.explode(words_of("text")).alias("word"))
        assert spelling_variants(words).count() == 0
