"""Live jobs that stay alive, move, read topics, or stop between two writes.
Hand-made rows and messages; times are epoch milliseconds."""

from __future__ import annotations

import json
import threading
import time
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from test_restarts import DAY, NOW, deliver
from tributary.config import job_dir
from tributary.plans.enrichment import priced_products_batch
from tributary.schemas import FEED_RECORD
from tributary.streaming.move import enrichment_state_move
from tributary.streaming.topics import enrich_topics, topic_enrichment_stream


def rows_of(df):
    return sorted((r["seq"], r["name"], r["match_kind"]) for r in df.collect())


def test_move_keeps_what_was_known(spark, tmp_path):
    folder = str(tmp_path)
    copy = ("a", 1.0, NOW, 10)
    deliver(spark, folder, 0, [("a", "apple", NOW, 1), ("w", "walnut", NOW, 13)],
            [copy, ("w", 5.0, NOW + 9 * DAY, 11), ("x", 6.0, NOW + 9 * DAY, 12), ("a", 2.0, NOW, 20), copy,
             ("b", 2.0, NOW + 19 * DAY, 21)])
    want = [(10, "apple", "immediate"), (11, "walnut", "deferred"), (12, None, "orphan"), (20, "apple", "immediate")]
    for cut_seq, n_partitions in ((15, 3), (0, 2), (99, 5)):
        assert rows_of(enrichment_state_move(spark, folder, cut_seq, n_partitions)) == want


def message(topic, offset, ms, product, partition=0, **fields):
    """A made-up topic message."""
    value = json.dumps({"product_id": product, "created_at": NOW + ms, **fields}).encode()
    return (product.encode(), value, topic, partition, offset, datetime.fromtimestamp(NOW / 1000, UTC) + timedelta(milliseconds=ms), 0, [])


def test_messages_are_enriched_in_order_of_arrival(spark, tmp_path):
    retry = message("prices", 8, 50, "a", amount=2.0)
    records = [
        message("prices", 5, 10, "a", amount=1.0), message("products", 900, 10, "a", name="apple"),
        message("products", 901, 40, "a", name="apples"), message("prices", 7, 39, "a", partition=1, amount=3.0),
        message("prices", 6, 50, "a", amount=2.0), retry, message("prices", 9, 60, "x", amount=9.0),
        message("prices", 10, 9 * DAY, "a", amount=4.0), message("prices", 11, 70, "a", amount="1,5"),
        (b"a", None, "products", 0, 902, retry[5], 0, []),
    ]
    folder = f"{tmp_path}/records"
    spark.createDataFrame(records, FEED_RECORD).repartition(3).write.parquet(folder)
    base = job_dir(spark, "messages_test")
    stream = spark.readStream.schema(FEED_RECORD).parquet(folder)
    rows = enrich_topics(spark, stream, base).collect()
    assert sorted((r["partition"], r["offset"], r["name"], r["match_kind"]) for r in rows) == [
        (0, 5, "apple", "immediate"), (0, 6, "apples", "immediate"), (0, 8, "apples", "immediate"),
        (0, 9, None, "orphan"), (0, 10, "apples", "immediate"), (1, 7, "apple", "immediate")]
    assert [(r["offset"], r["reason"]) for r in spark.read.parquet(f"{base}/quarantine").collect()] == [(11, "bad_amount")]


def test_topic_job_resumes_without_repeats(spark, sf001):
    run_id = f"topic{time.time_ns()}"
    first = topic_enrichment_stream(spark, sf001, run_id=run_id).count()
    again = topic_enrichment_stream(spark, sf001, run_id=run_id)
    assert first == again.count() == again.select("partition", "offset").distinct().count() > 0
