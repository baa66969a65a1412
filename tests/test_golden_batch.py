"""Hand-made golden cases for the batch jobs: enrichment with ties, waiting
and orphan prices; orders and ledger with a rate change and an unknown
country; metric lines.  The rows are made up for the test."""

from __future__ import annotations

from tributary.operators.commerce import purchase_orders, sales_ledger
from tributary.operators.enrich import priced_products
from tributary.operators.metrics import row_points

PRODUCTS = [("1", "product_1", 1000, 1), ("2", "product_2", 4000, 5), ("1", "product_1b", 6000, 7)]
PRICES = [("1", 10.0, 2000, 2), ("2", 19.0, 3000, 3), ("2", 20.0, 3000, 4), ("2", 21.0, 5000, 6),
          ("1", 11.0, 6000, 8), ("1", 12.0, 6000, 9), ("11", 110.0, 7000, 10), ("1", 13.0, 20000, 11),
          ("1", 9.0, 1500, 12)]
PRODUCT_DDL = "product_id string, name string, created_at long, seq long"
PRICE_DDL = "product_id string, amount double, created_at long, seq long"


def priced(spark):
    return priced_products(spark.createDataFrame(PRODUCTS, PRODUCT_DDL), spark.createDataFrame(PRICES, PRICE_DDL))


def test_enrichment_golden(spark):
    got = {r["seq"]: (r["name"], r["match_kind"], r["created_at"] == r["price_created_at"])
           for r in priced(spark).collect()}
    assert got == {
        2: ("product_1", "immediate", True),
        4: ("product_2", "deferred", True),  # 3 collapsed into 4: same product and millisecond
        6: ("product_2", "immediate", True),
        8: ("product_1b", "immediate", True),  # a version at the same millisecond counts as before
        9: ("product_1b", "immediate", True),  # immediate prices never collapse
        10: (None, "orphan", True),
        11: ("product_1b", "immediate", True),
        12: ("product_1", "immediate", True),  # batch goes by event time
    }


def test_orders_and_ledger_golden(spark):
    rates = spark.createDataFrame([("usa", 8.85, 0, 101), ("gbr", 0.0, 0, 102), ("usa", 10.0, 10000, 103)],
                                  "country_code string, amount double, created_at long, seq long")
    requests = spark.createDataFrame(
        [("1", "gbr", 500, 201), ("1", "gbr", 2500, 202), ("1", "usa", 2500, 203), ("2", "usa", 5000, 204),
         ("1", "gbr", 6000, 205), ("2", "usa", 10000, 206), ("2", "fra", 11000, 207)],
        "product_id string, country_code string, created_at long, seq long")
    orders = purchase_orders(priced(spark), rates, requests)
    got = {r["seq"]: (r["product_name"], r["tax_rate"], r["amount_before_tax"], r["amount_after_tax"])
           for r in orders.collect()}
    assert got == {
        201: (None, 0.0, None, None),
        202: ("product_1", 0.0, 10.0, 10.0),
        203: ("product_1", 8.85, 10.0, 10.89),
        204: ("product_2", 8.85, 21.0, 22.86),
        205: ("product_1b", 0.0, 12.0, 12.0),
        206: ("product_2", 10.0, 21.0, 23.1),
        207: ("product_2", None, 21.0, None),
    }
    ledger = {(r["product_id"], r["country_code"]): (r["total_amount"], r["created_at"])
              for r in sales_ledger(orders).collect()}
    assert ledger == {("1", "gbr"): (22.0, 6000), ("1", "usa"): (10.89, 2500), ("2", "usa"): (45.96, 10000)}


def test_metric_lines_golden(spark):
    df = spark.createDataFrame([("product_1", 10.0, 2000), ("small ring", 9.5, 1999), ("cafe\u0301", 1e7, 0)],
                               "name string, amount double, created_at long")
    lines = sorted(r["line"] for r in row_points(df, "prices", "name").collect())
    # A decomposed accent is its own code point and becomes one underscore.
    assert lines == ["prices.cafe_ 1.0E7 0", "prices.product_1 10.0 2", "prices.small_ring 9.5 1"]
