from __future__ import annotations

import random

import pytest

from tributary.llm.decontamination import common_subsequence, drop_contaminated, find_items, words_of


def slow_subsequence(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        before = row[:]
        for j, y in enumerate(b):
            row[j + 1] = before[j] + 1 if x == y else max(row[j], before[j + 1])
    return row[-1]


def test_common_subsequence():
    draw = random.Random(1)
    for _ in range(200):
        a, b = ([draw.choice([b"a", b"b", b"c", b"d"]) for _ in range(draw.randrange(40))] for _ in range(2))
        assert common_subsequence(a, b) == slow_subsequence(a, b)


@pytest.fixture(scope="module")
def planted(spark):
    """Invented items of 10 to 200 words; every fifth document holds one, every
    tenth with one word in six replaced."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choice("abcdefghij") for _ in range(draw.randrange(2, 9))) for _ in range(3000)]
    text = lambda n: [vocabulary[int(3000 * draw.random() ** 3)] for _ in range(n)]
    items = [(i, text(n)) for i, n in enumerate([10, 15, 20, 30, 40, 60, 90, 200] * 3)]
    docs, want = [], set()
    for d in range(600):
        words = text(draw.randrange(5, 400))
        if d % 5 == 0:
            i, item = items[d // 5 % len(items)]
            item = [draw.choice(vocabulary) if d % 10 == 0 and k % 6 == 3 else w for k, w in enumerate(item)]
            at = draw.randrange(len(words))
            words[at:at] = [w.upper() for w in item]
            want.add((d, i))
        docs.append((d, " ".join(words)))
    return (spark.createDataFrame(docs, "doc_id long, text string").repartition(4),
            spark.createDataFrame([(i, " ".join(t)) for i, t in items], "item_id long, text string"), want)


def test_planted_items_are_found(planted):
    docs, benchmark, want = planted
    found = {(r.doc_id, r.item_id) for r in find_items(docs, benchmark).collect()}
    assert not found - want
    assert len(found) >= 0.95 * len(want)


@pytest.mark.parametrize("more", [0, 800])
def test_every_verbatim_item_is_found(spark, sf001, more):
    """Also if the benchmark has many other items, here passages of other documents."""
    tables = f"{sf001}/../sf0.1"
    joined = lambda text: b" %b " % b" ".join(words_of(text))
    items = {r.item_id: joined(r.text) for r in spark.read.parquet(f"{tables}/benchmark.parquet").collect()}
    rows = [(r.doc_id, r.text, joined(r.text)) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()]
    want = {(d, i) for d, _, words in rows for i, item in items.items() if item in words}
    holders = {d for d, _ in want}
    others = [r for r in rows if r[0] not in holders and len(r[2].split()) > 100]
    docs = spark.createDataFrame([r[:2] for r in rows if r[0] in holders] + [r[:2] for r in others[:300]], "doc_id long, text string").repartition(8)
    benchmark = spark.read.parquet(f"{tables}/benchmark.parquet").select("item_id", "text")
    if more:
        benchmark = benchmark.union(spark.createDataFrame(
            [(10_000 + k, b" ".join(r[2].split()[20 : 35 + k % 45]).decode()) for k, r in enumerate(others[-more:])], "item_id long, text string"))
    assert want and want <= {(r.doc_id, r.item_id) for r in find_items(docs, benchmark).collect()}


def test_answer_must_be_there(spark):
    question = "which river runs through the old town below the castle hill"
    docs = spark.createDataFrame([(1, question + " answer danube"), (2, question + " nobody knows")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, question, "Danube")], "item_id long, text string, answer string")
    assert [r.doc_id for r in find_items(docs, benchmark).collect()] == [1]


def test_odd_rows(spark, odd_documents, no_documents):
    benchmark = spark.createDataFrame([(1, None), (2, ""), (3, "the quick brown fox jumps over the lazy dog near the old river bank"), (None, "...")],
                                      "item_id long, text string")
    found = {r.doc_id for r in find_items(odd_documents, benchmark).collect()}
    assert found == {3, 4, 5, 9, 16, None}
    kept = drop_contaminated(odd_documents, benchmark)
    assert kept.columns == odd_documents.columns
    assert {r.doc_id for r in kept.collect()} == {7, 8, 11, 12, 13, 14, 15, 17}
    assert find_items(no_documents, benchmark).count() == 0
    assert find_items(odd_documents, benchmark.where("false")).count() == 0
