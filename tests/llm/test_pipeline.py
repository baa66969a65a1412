from __future__ import annotations

from corpus_pipeline import run


def test_documents_become_shards(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    placed = run(spark, sf001).collect()
    assert 0 < len(placed) < 2 * docs.count()
    assert {r.shard for r in placed} <= set(range(8))
