from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tributary.llm import language_model as lm


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["\n"]


def check_base(rows, results):
    train = [t for i, t in rows if zlib.crc32(str("" if i is None else i).encode()) % 10]
    counts = Counter(w for t in train for w in tokens(t))
    total, scale = sum(counts.values()), sum(counts.values()) + 0.1 * (len(counts) + 1)
    want = sorted((repr(i), len(w), sum(counts[x] > 0 for x in w), total, round(sum(math.log10((counts[x] + 0.1) / scale) for x in w), 4))
                  for i, w in ((i, tokens(t)) for i, t in rows))
    assert sorted((repr(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in results) == want


@pytest.mark.parametrize("frequent, blocks", [(50_000, 1 << 13), (200, 1)])
def test_documents(spark, sf001, monkeypatch, frequent, blocks):
    """Base scores are exact however many words go through the join, and word
    pairs predict held-out text better than single words."""
    monkeypatch.setattr(lm, "FREQUENT_WORDS", frequent)
    monkeypatch.setattr(lm, "BLOCKS", blocks)
    monkeypatch.setattr(lm, "BLOCK_ENTRIES", 1_000)
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    results = lm.score_documents(docs).collect()
    check_base([(r.doc_id, r.text) for r in docs.collect()], results)
    held = [r for r in results if r.held_out]
    assert held and sum(r.score for r in held) > sum(r.base_score for r in held)


def test_odd_rows(odd_documents, odd_rows, no_documents):
    check_base([r[:2] for r in odd_rows], results := lm.score_documents(odd_documents).collect())
    assert all(math.isfinite(r.score) for r in results)
    assert lm.score_documents(no_documents).count() == 0
    untrained = lm.score_documents(odd_documents, train=no_documents).collect()
    assert all(r.n_known == 0 and math.isfinite(r.score) for r in untrained)


def test_probabilities_after_a_word_sum_to_one(spark):
    """Scores one-word texts: P(word | start) * P(end | word)."""
    words = ["a", "b", "c", "d"]
    train = spark.createDataFrame([(1, "a b a b c"), (2, "b a d"), (3, "c c c"), (4, "a")], "doc_id long, text string")
    texts = [(i, w) for i, w in enumerate([*words, "unseen", "", *(f"{v} {w}" for v in words for w in words)])]
    score = {texts[r.doc_id][1]: 10**r.score for r in lm.score_documents(spark.createDataFrame(texts, "doc_id long, text string"), train).collect()}
    assert 0 < sum(score[t] for t in score) <= 1.0001


def test_pairs_of_rarer_words_count(spark, monkeypatch):
    """A text's score doesn't depend on how many words every worker holds, and a
    known pair of rare words makes it likelier."""
    train = spark.createDataFrame([(i, f"the the the left{i} right{i} the") for i in range(50)], "doc_id long, text string")
    texts = spark.createDataFrame([(i, f"left{i} right{(i + i % 2) % 50}") for i in range(50)], "doc_id long, text string")
    score = {r.doc_id: r.score for r in lm.score_documents(texts, train).collect()}
    assert min(score[i] for i in range(0, 50, 2)) > 0.5 + sorted(score[i] for i in range(1, 50, 2))[12]
    monkeypatch.setattr(lm, "FREQUENT_WORDS", 2)
    assert {r.doc_id: r.score for r in lm.score_documents(texts, train).collect()} == pytest.approx(score)


def test_scores_match_brute_force(spark, monkeypatch):
    """With few entries a block the filter makes no mistakes, so scores follow from counted pairs."""
    monkeypatch.setattr(lm, "BLOCK_ENTRIES", 5)
    monkeypatch.setattr(lm, "BLOCKS", 3)
    monkeypatch.setattr(lm, "PART_BYTES", 100)
    draw = random.Random(5)
    texts = [(i, " ".join(draw.choices("abcdefgh", range(1, 9), k=draw.randrange(12)))) for i in range(80)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    train = [["\n", *tokens(t)] for i, t in texts if i % 4]
    pairs = Counter(p for t in train for p in zip(t, t[1:]))
    words = Counter(w for t in train for w in t[1:])
    kept = {p: float(lm.value(lm.levels(np.array([n])))[0]) for p, n in pairs.items()}

    def probability(v, w):
        after = [p for p in pairs if p[0] == v]
        alone = (words[w] + 0.1) / (sum(words.values()) + 0.1 * (len(words) + 1))
        if not after:
            return alone
        total = sum(kept[p] for p in after)
        weight = 1 / (max(total, sum(pairs[p] for p in after)) + len(after))
        return kept.get((v, w), 0) * weight + (1 - total * weight) * alone

    want = {i: sum(math.log10(probability(v, w)) for v, w in zip(["\n", *tokens(t)], tokens(t))) for i, t in texts}
    found = lm.score_documents(docs, docs.where("doc_id % 4 != 0")).collect()
    assert {r.doc_id: r.score for r in found} == pytest.approx(want)


def test_filter_finds_every_entry_and_few_others(spark):
    draw = np.random.default_rng(2)
    pair = np.unique(draw.integers(-1 << 62, 1 << 62, 30_000))
    n = draw.integers(2, 40, len(pair))
    # The counts come in two rows, as from two tasks.
    rows = [(0, (pair >> 58).tobytes(), pair.tobytes(), part.astype(np.int32).tobytes()) for part in (n - 1, np.ones_like(n))]
    found = lm.fill_filters(spark.createDataFrame(rows, "part long, first binary, pair binary, n binary")).collect()
    packed, = (r for r in found if r.bits)
    bits = np.frombuffer(packed.bits, np.uint8)
    assert sum(r.n for r in found if r.word is not None) == n.sum()
    assert sum(r.followers for r in found if r.word is not None) == len(pair)
    level = lm.look_up(bits, lm._block(pair, packed.blocks), pair)
    assert (level >= lm.levels(n)).all() and (level > lm.levels(n)).mean() < 0.03
    others = draw.integers(-1 << 62, 1 << 62, 30_000)
    assert (lm.look_up(bits, lm._block(others, packed.blocks), others) > 0).mean() < 0.03
