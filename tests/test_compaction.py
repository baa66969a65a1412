"""The compacted history table, with made-up rows."""

from __future__ import annotations

import os
import time

import pytest

from oracle import assert_matches
from tributary.config import job_dir
from tributary.streaming import compaction
from tributary.streaming.compaction import PRICE_HISTORY_DAYS_SQL, HistoryTable, price_history_compaction

DAY = 86_400_000


def test_report(spark, sf001):
    run_id = f"days{time.time_ns()}"
    days = price_history_compaction(spark, sf001, run_id=run_id)
    assert_matches(days.drop("n_files", "n_bytes"), sf001, PRICE_HISTORY_DAYS_SQL)
    assert {r["n_files"] for r in days.collect()} == {1}
    again = price_history_compaction(spark, sf001, run_id=run_id)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, days.collect()))


def seqs(table):
    return sorted(r["seq"] for r in table.read().select("seq").collect())


def test_readers_see_each_row_once_throughout(spark, monkeypatch):
    base = job_dir(spark, "history_table")
    table = HistoryTable(spark, base)
    want = []
    for i in range(6):
        rows = [(f"p{s}", 1.0, s % 2 * DAY, s) for s in range(100 * i, 100 * i + 100)]
        batch = spark.createDataFrame([*rows, rows[0], ("p0", 1.0, 0, 0)], "product_id string, amount double, created_at long, seq long")
        want += [r[3] for r in rows]
        for _ in range(2):
            table.add(batch, i)
            assert seqs(table) == want
        if i % 2:
            reader = table.read()
            with monkeypatch.context() as m:
                # The new files are written, but the job stops before the snapshot is.
                m.setattr(compaction, "write_batch", lambda *_: (_ for _ in ()).throw(OSError("stopped for the test")))
                with pytest.raises(OSError):
                    table.compact(i)
            assert seqs(table) == want
            table.compact(i)
            assert seqs(table) == want == sorted(r["seq"] for r in reader.collect())
    assert {r["n_files"] for r in table.files().collect()} == {1}
    snapshots = os.listdir(f"{base}/snapshots")
    table.compact(9)
    assert os.listdir(f"{base}/snapshots") == snapshots
    # Files replaced by the last compaction but one are gone.
    assert not os.path.exists(f"{base}/data/run=0/day=1970-01-01")


def test_large_days_are_cut_into_files_of_the_target_size(spark):
    target = 20_000
    table = HistoryTable(spark, job_dir(spark, "history_table"), target)
    for i in range(12):
        rows = spark.range(i * 1000, i * 1000 + 1000).selectExpr("'p' AS product_id", "rand() AS amount", "0L AS created_at", "id AS seq")
        table.add(rows, i)
    table.compact(11)
    day = table.files().first()
    assert 1 < day["n_files"] <= 1 + 2 * day["n_bytes"] / target
    assert seqs(table) == list(range(12_000))
