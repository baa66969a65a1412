"""Laws the jobs promise, checked on the small tables."""

from __future__ import annotations

import time

from pyspark.sql import functions as F
from tributary.plans import catalog
from tributary.sources.feeds import read_table, stream_table


def test_version_intervals_tile_each_product(spark, sf001):
    v = catalog.product_versions(spark, sf001).collect()
    by_product = {}
    for r in v:
        by_product.setdefault(r["product_id"], []).append(r)
    for rows in by_product.values():
        assert sum(r["is_current"] for r in rows) == 1
        rows.sort(key=lambda r: (r["valid_from"], r["seq"]))
        for a, b in zip(rows, rows[1:]):
            assert a["valid_to"] == b["valid_from"]
            assert a["valid_from"] <= a["valid_to"]


def test_catalog_as_of_end_equals_current_catalog(spark, sf001):
    at_end = catalog.catalog_as_of(spark, sf001, at_ms=2**62)
    current = catalog.current_catalog(spark, sf001).drop("n_versions")
    assert sorted(map(tuple, at_end.collect()), key=repr) == sorted(map(tuple, current.collect()), key=repr)
