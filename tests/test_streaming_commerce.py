"""Streaming orders and ledger: rates by arrival order, and a ledger equal to
the batch aggregation of the orders the stream emitted, even after a rerun."""

from __future__ import annotations

import time

from oracle import assert_matches
from tributary import schemas
from tributary.config import job_dir
from tributary.operators.commerce import sales_ledger
from tributary.streaming import commerce as stream_commerce


def test_orders_taxed_by_arrival_order(spark, sf001):
    orders = stream_commerce.purchase_orders_stream(spark, sf001, run_id=f"o{time.time_ns()}")
    assert_matches(orders.select("seq", "country_code", "tax_rate"), sf001, stream_commerce.ORDER_TAX_RATES_SQL)
    seqs = [r["seq"] for r in orders.select("seq").collect()]
    assert len(seqs) == len(set(seqs))


def test_ledger_counts_each_order_once(spark, sf001):
    run_id = f"l{time.time_ns()}"
    ledger = stream_commerce.sales_ledger_stream(spark, sf001, run_id=run_id)
    base = job_dir(spark, "sales_ledger_stream", run_id)
    orders = spark.read.parquet(f"{base}/orders")
    want = sorted(map(tuple, sales_ledger(orders).collect()))
    assert sorted(map(tuple, ledger.collect())) == want
    again = stream_commerce.sales_ledger_stream(spark, sf001, run_id=run_id)
    assert sorted(map(tuple, again.collect())) == want
    assert "day" not in schemas.PURCHASE_ORDER.fieldNames()
