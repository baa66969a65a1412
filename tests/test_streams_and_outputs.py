"""Streaming jobs against their batch counterparts, approximate jobs against
their error bounds, the forecast against a naive baseline, and sinks by
round trip."""

from __future__ import annotations

import json
import math
import time

import pytest
from pyspark.sql import functions as F
from tributary.config import job_dir
from tributary.operators.topics import TOPIC_FIELDS
from tributary.plans import catalog, metrics, outputs, prices, quality
from tributary.plans import forecast
from tributary.streaming import tables as stream_tables


def _rows(df, key):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def test_minute_candles_stream_equal_batch(spark, sf001):
    got = _rows(stream_tables.price_candles_stream(spark, sf001, run_id=f"c{time.time_ns()}"),
                ["product_id", "minute_start"])
    p = prices._valid(spark, sf001)
    from tributary.operators.prices import candles
    want = _rows(candles(p, 60_000, "minute_start"), ["product_id", "minute_start"])
    assert got, "no minute was final"
    for k, row in got.items():
        assert all(_close(row[c], want[k][c]) for c in row), (k, row, want[k])


def test_metric_rollup_stream_equal_batch(spark, sf001):
    got = _rows(stream_tables.metric_rollup_stream(spark, sf001, run_id=f"m{time.time_ns()}"),
                ["path", "minute_start"])
    want = _rows(metrics.metric_rollup(spark, sf001), ["path", "minute_start"])
    assert got
    for k, row in got.items():
        assert all(_close(row[c], want[k][c]) for c in row), (k, row, want[k])


def test_each_topic_has_a_table_of_its_own(spark, sf001):
    run_id = f"typed{time.time_ns()}"
    rows = stream_tables.ingest_feed_records(spark, sf001, run_id=run_id)
    base = job_dir(spark, "ingest_feed_records", run_id)
    for topic in TOPIC_FIELDS:
        table = spark.read.parquet(f"{base}/{topic}")
        assert table.drop("batch").columns == stream_tables.topic_columns(topic)
        assert table.count() == rows.where(F.col("topic") == topic).count() > 0


def test_replay_changes_nothing(spark, sf001):
    run_id = f"r{time.time_ns()}"
    first = sorted(map(tuple, stream_tables.catalog_upsert(spark, sf001, run_id=run_id).collect()))
    again = sorted(map(tuple, stream_tables.catalog_upsert(spark, sf001, run_id=run_id).collect()))
    assert first == again
    ingest = stream_tables.resumable_ingest(spark, sf001, run_id=run_id).count()
    assert stream_tables.resumable_ingest(spark, sf001, run_id=run_id).count() == ingest


def test_backfill_handoff_each_price_once(spark, sf001):
    out = stream_tables.backfill_handoff(spark, sf001, run_id=f"b{time.time_ns()}")
    seqs = [r["seq"] for r in out.select("seq").collect()]
    assert len(seqs) == len(set(seqs))
    batch = catalog.price_feed(spark, sf001).count()
    # Only prices that waited together at one millisecond are fewer than delivered.
    assert 0.95 * batch < len(seqs) <= batch + 100


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    target = max(1, math.ceil(q * n))
    tol = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= tol for r in ranks)


def test_price_quantiles_within_rank_bound(spark, sf001):
    q = prices.price_quantiles_approx(spark, sf001).collect()
    by_product = {}
    for r in catalog.price_feed(spark, sf001).collect():
        by_product.setdefault(r["product_id"], []).append(r["amount"])
    for r in q:
        vals = by_product[r["product_id"]]
        assert r["n"] == len(vals)
        for qq, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(vals, qq, r[col]), (r["product_id"], col)


def test_distinct_products_within_five_percent(spark, sf001):
    got = {r["day"]: r["approx_products"] for r in prices.distinct_products_approx(spark, sf001).collect()}
    p = catalog.price_feed(spark, sf001)
    from tributary.functions.columns import utc_day
    exact = {r["day"]: r["n"] for r in p.groupBy(utc_day("created_at").alias("day")).agg(
        F.countDistinct("product_id").alias("n")).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_price_forecast_beats_last_price(spark, sf01):
    f = {r["product_id"]: r["forecast"] for r in forecast.price_forecast(spark, sf01).collect()}
    assert f
    p = catalog.price_feed(spark, sf01)
    cut = forecast.CUTOFF_MS
    actual = {r["product_id"]: r["m"] for r in p.where(F.col("created_at") >= cut).groupBy("product_id").agg(
        F.avg("amount").alias("m")).collect()}
    last = {r["product_id"]: r["a"] for r in p.where(F.col("created_at") < cut).groupBy("product_id").agg(
        F.max_by("amount", F.struct("created_at", "seq")).alias("a")).collect()}
    mae = sum(abs(f[k] - actual[k]) for k in f) / len(f)
    base = sum(abs(last[k] - actual[k]) for k in f) / len(f)
    assert mae <= base


def test_topic_sink_reads_back_input(spark, sf001):
    out = outputs.topic_sink(spark, sf001, run_id=f"s{time.time_ns()}")
    raw = catalog.feeds.read_table(spark, sf001, "purchase_requests")
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(map(tuple, raw.collect()), key=repr)


def test_graphite_sink_receives_every_point(spark, sf001):
    got = sorted(map(tuple, outputs.graphite_sink(spark, sf001, run_id=f"g{time.time_ns()}").collect()))
    want = sorted(map(tuple, metrics.metric_sets(spark, sf001).select("path", "value", "epoch_s").collect()))
    assert got == want


def test_graphite_sink_fails_on_unreachable_endpoint(spark, sf001):
    with pytest.raises(Exception):
        # Port 9 on localhost is closed in the test environment.
        outputs.graphite_sink(spark, sf001, endpoint="tcp://127.0.0.1:9").collect()


def test_metrics_tap_passes_rows_unchanged(spark, sf001):
    from tributary.plans import enrichment
    out = outputs.metrics_tap(spark, sf001, run_id=f"tap{time.time_ns()}")
    want = enrichment.priced_products_batch(spark, sf001)
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_feed_quarantine_holds_every_invalid_row(spark, data_root, tmp_path):
    import os
    odd = os.path.join(data_root, "odd")
    q = str(tmp_path / "q")
    valid = catalog.price_feed(spark, odd, quarantine_path=q)
    raw = catalog.feeds.read_table(spark, odd, "prices")
    bad = spark.read.parquet(q)
    assert bad.count() == raw.where("product_id IS NULL OR amount IS NULL OR created_at IS NULL").count()
    assert set(r["reason"] for r in bad.select("reason").distinct().collect()) <= {
        "null_product_id", "null_amount", "null_created_at"}
    assert valid.count() == raw.dropDuplicates(["seq"]).where(
        "product_id IS NOT NULL AND amount IS NOT NULL AND created_at IS NOT NULL").count()


def test_price_feed_stream_is_paced(spark, sf001):
    s = catalog.price_feed_stream(spark, sf001, max_files=1)
    assert s.isStreaming
    assert "event_time" in s.columns


def test_demand_forecast_beats_same_hour_yesterday(spark, sf01):
    from tributary.functions.columns import MS_PER_DAY, MS_PER_HOUR
    r = catalog.purchase_request_feed(spark, sf01)
    last = r.select(F.max("created_at")).first()[0]
    day = last - last % MS_PER_DAY - MS_PER_DAY  # the last full day, held out
    f = {(x["country_code"], x["hour_start"]): x["forecast_requests"]
         for x in forecast.demand_forecast(spark, sf01, as_of_ms=day).collect()}
    hour = F.timestamp_millis(F.col("created_at") - F.col("created_at") % MS_PER_HOUR)
    counts = {(x["country_code"], x["h"]): x["n"] for x in r.groupBy("country_code", hour.alias("h")).count()
              .withColumnRenamed("count", "n").collect()}
    import datetime
    start = datetime.datetime.fromtimestamp(day / 1000, datetime.UTC).replace(tzinfo=None)
    hours = [start + datetime.timedelta(hours=i) for i in range(24)]
    countries = {c for c, _ in f}
    err = base = 0.0
    for c in countries:
        for h in hours:
            actual = counts.get((c, h), 0)
            err += abs(f.get((c, h), 0.0) - actual)
            base += abs(counts.get((c, h - datetime.timedelta(days=1)), 0) - actual)
    assert err <= base
