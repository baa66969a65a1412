from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tributary.llm.mixing import mix


def test_sources_reach_their_weights(spark):
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"),
        F.when(F.col("id") % 10 == 0, "small").otherwise("large").alias("source"))
    mixed = mix(docs, {"small": 3, "large": 1})
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["small"] / 15_000 - 1) < 0.05 and abs(counts["large"] / 5_000 - 1) < 0.05
    # A Poisson variable has equal mean and variance.
    copies = [r.n for r in mixed.where("source = 'small'").groupBy("doc_id").agg(F.max("copy").alias("n")).collect()]
    copies += [0] * (2_000 - len(copies))
    mean = sum(copies) / 2_000
    assert abs(sum((c - mean) ** 2 for c in copies) / 2_000 / mean - 1) < 0.15


def test_high_rates_keep_their_mean(spark):
    docs = spark.range(400).selectExpr("id doc_id", "string(id) text", "'only' source")
    assert abs(mix(docs, size=100.0).count() / 40_000 - 1) < 0.02


def test_order_is_mixed_and_repeats(odd_documents, no_documents):
    rows = [(r.doc_id, r.text, r.source, r.copy) for r in mix(odd_documents, size=8.0).collect()]
    again = [(r.doc_id, r.text, r.source, r.copy) for r in mix(odd_documents, size=8.0).collect()]
    assert Counter(rows) == Counter(again)
    assert {s for _, _, s, _ in rows} == {None, "a", "b", "c"}
    assert mix(odd_documents).columns == [*odd_documents.columns, "copy"]
    assert mix(no_documents).count() == 0


def test_unnamed_sources_have_no_weight(odd_documents):
    assert {r.source for r in mix(odd_documents, {"b": 1.0}, size=5.0).collect()} == {"b"}
