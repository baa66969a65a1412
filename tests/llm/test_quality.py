from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import functions as F

from tributary.llm.quality import fit, keep_good, score_documents


def test_held_out_accuracy(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    rows = score_documents(docs, labels).join(labels, "doc_id").where("held_out").collect()
    assert all(zlib.crc32(str(r.doc_id).encode()) % 3 == 1 for r in rows)
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.96
    assert keep_good(docs, labels).columns == docs.columns


def test_odd_rows_have_a_score(spark, odd_documents, no_documents, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    scores = score_documents(odd_documents, labels).collect()
    assert len(scores) == odd_documents.count() and all(0 <= r.score <= 1 for r in scores)
    assert score_documents(no_documents, labels).count() == 0


def test_without_both_classes_every_text_has_the_share_of_label_1(spark, odd_documents):
    labels = odd_documents.select("doc_id", F.lit(1).alias("quality")).distinct()
    model = fit(odd_documents, labels)
    assert {round(r[0], 9) for r in odd_documents.select(model.score(F.col("text"))).collect()} == {round(model.prior, 9)}
