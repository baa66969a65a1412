from __future__ import annotations

import hashlib
import random
from pathlib import Path

from tributary.config import checkpoint_root
from tributary.llm import suffix_dedup
from tributary.llm.suffix_dedup import front_code, merge, without_repeats


def slow(rows, length=100):
    seen, want = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(data[i : i + length])
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        want.append((doc_id, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(want, key=repr)


def test_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert sorted((tuple(r) for r in without_repeats(docs).collect()), key=repr) == slow(rows)


def test_odd_rows(spark, no_documents):
    """Invented texts: passages of 99 to 101 bytes, periodic text, copies, repeated rows."""
    draw = random.Random(4)
    passage = "".join(draw.choice("abcdé ") for _ in range(300))
    rows = [(1, passage), (2, "x" + passage[:99] + "y"), (3, "é" + passage[20:115] + "z"), (4, "ab" * 400), (5, "ab" * 60), (6, None), (7, ""),
            (8, passage), (8, passage), (9, passage[100:] + passage), (None, "q" * 150), (10, passage[5:290])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert sorted((tuple(r) for r in without_repeats(docs).collect()), key=repr) == slow(rows)
    assert without_repeats(no_documents).count() == 0


def test_merge_sorts_and_knows_shared_prefixes():
    draw = random.Random(9)
    for runs in (0, 1, 2, 3, 7, 12):
        texts = [sorted(bytes(draw.choice(b"ab") for _ in range(draw.randrange(12))) for _ in range(draw.randrange(30))) for _ in range(runs)]
        merged = list(merge([iter([(n, rest, (i,)) for n, rest in zip(*front_code(t), strict=False)]) for i, t in enumerate(texts)]))
        assert [m[1] for m in merged] == sorted(t for run in texts for t in run)
        for (_, a, _), (shared, b, _) in zip(merged, merged[1:], strict=False):
            assert a[:shared] == b[:shared] and a[shared : shared + 1] != b[shared : shared + 1] or a == b


def test_anchor_with_many_different_spans(spark, monkeypatch):
    """Invented texts: one passage with a different word in each; its anchors have more spans than a task takes."""
    draw = random.Random(5)
    passage = ["".join(draw.choice("abcdefgh") for _ in range(7)) for _ in range(60)]
    rows = [(i, " ".join([*passage[: i % 50], f"{i}x{i}", *passage[i % 50 :]])) for i in range(60)]
    monkeypatch.setattr(suffix_dedup, "TASK_SPANS", 5)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert sorted((tuple(r) for r in without_repeats(docs).collect()), key=repr) == slow(rows)


def test_intermediate_tables_are_deleted(spark):
    """Only the list of repeats stays; it is smaller than the texts, which the tables before it are not."""
    draw = random.Random(6)
    words = ["".join(draw.choice("abcdefgh") for _ in range(7)) for _ in range(500)]
    rows = [(i, " ".join(words[: 400 + i] + [str(i)] + words[i:])) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    before = {f for f in root.rglob("*.parquet") if f.is_file()}
    found = without_repeats(docs)
    made = {f for f in root.rglob("*.parquet") if f.is_file()} - before
    assert {f.relative_to(root).parts[0] for f in made} == {"suffix_repeats"}
    assert sorted((tuple(r) for r in found.collect()), key=repr) == slow(rows)
