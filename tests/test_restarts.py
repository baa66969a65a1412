"""Streaming jobs that are stopped, resumed or cut off, with rows that come late.
All rows are made up for the tests; times are epoch milliseconds."""

from __future__ import annotations

import os
import time

import pytest

from tributary.config import job_dir
from tributary.streaming.tables import backfill_handoff, dedup_stream

DAY = 86_400_000
NOW = 1_700_000_000_000
PRODUCT = "product_id string, name string, created_at long, seq long"
PRICE = "product_id string, amount double, created_at long, seq long"


def deliver(spark, folder, part: int, products=(), prices=()) -> None:
    """Add part files to the ``products`` and ``prices`` folders, which arrive in order."""
    for table, rows, schema in (("products", products, PRODUCT), ("prices", prices, PRICE)):
        path = os.path.join(folder, f"{table}.parquet")
        os.makedirs(path, exist_ok=True)
        file = os.path.join(path, f"part-{part:05d}.parquet")
        spark.createDataFrame(list(rows), schema).toPandas().astype({"created_at": "Int64", "seq": "int64"}).to_parquet(file, index=False)
        os.utime(file, (NOW / 1000 + part, NOW / 1000 + part))


@pytest.mark.parametrize("job", [dedup_stream])
def test_first_delivery_days_late_is_kept_and_copies_are_not(spark, tmp_path, job):
    folder, run_id = str(tmp_path), f"late{time.time_ns()}"
    first, late = ("a", 1.0, NOW, 10), ("a", 2.0, NOW - 5 * DAY, 11)
    deliver(spark, folder, 0, [("a", "apple", NOW, 1)], [first])
    job(spark, folder, run_id=run_id)
    deliver(spark, folder, 1, [], [late, first])
    job(spark, folder, run_id=run_id)
    deliver(spark, folder, 2, [], [("a", 3.0, NOW + 9 * DAY, 12), late])
    assert sorted(r["seq"] for r in job(spark, folder, run_id=run_id).collect()) == [10, 11, 12]


def test_backfill_that_was_cut_off_is_done_again(spark, tmp_path):
    folder, run_id = str(tmp_path), f"cut{time.time_ns()}"
    deliver(spark, folder, 0, [("a", "apple", NOW, 1)], [("a", 1.0, NOW + i, 10 + i) for i in range(20)])
    unfinished = f"{job_dir(spark, 'backfill_handoff', run_id)}/rows/batch=-1"
    spark.range(3).selectExpr("id AS seq").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(unfinished)
    rows = backfill_handoff(spark, folder, run_id=run_id).collect()
    assert sorted(r["seq"] for r in rows) == list(range(10, 30))
    deliver(spark, folder, 1, [], [("a", 2.0, NOW + 100 + i, 100 + i) for i in range(50)])
    rows = backfill_handoff(spark, folder, run_id=run_id).collect()
    assert sorted(r["seq"] for r in rows) == [*range(10, 30), *range(100, 150)]
