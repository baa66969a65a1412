from __future__ import annotations

import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tributary.llm.sharding import rendezvous, shard_documents


def test_odd_rows_each_get_a_slot(odd_documents, odd_rows):
    rows = shard_documents(odd_documents).collect()
    want = Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, _ in odd_rows)
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in rows) == want
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 8)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_slots_are_gapless_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr("tributary.llm.sharding.ROWS_PER_BLOCK", 100)
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("same").alias("text"))
    slots = defaultdict(list)
    for r in shard_documents(docs).collect():
        slots[r.shard].append(r.slot)
    assert len(slots) == 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_weights_set_the_shares_and_growth_moves_few_rows(spark):
    keys = spark.range(40_000)
    before, after = rendezvous(F.col("id"), [1, 1, 2]), rendezvous(F.col("id"), [1, 1, 2, 1])
    rows = keys.select(before.alias("a"), after.alias("b")).groupBy("a", "b").count().collect()
    assert all(r.b in (r.a, 3) for r in rows)
    share = {s: sum(r["count"] for r in rows if r.a == s) / 40_000 for s in range(3)}
    assert abs(share[2] - 0.5) < 0.02 and abs(share[0] - 0.25) < 0.02
    assert abs(sum(r["count"] for r in rows if r.b == 3) / 40_000 - 0.2) < 0.02


def test_no_rows(no_documents):
    assert shard_documents(no_documents).count() == 0
