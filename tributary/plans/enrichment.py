"""Batch enrichment jobs over stored feed tables.

Each job takes the folder holding the tables and returns a DataFrame.  The
``*_SQL`` constants state the same results in plain SQL over tables named
like the feeds; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.config import job_dir
from tributary.operators import enrich
from tributary.sinks.table import store_table
from tributary.sources.feeds import read_table


def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "products"), read_table(spark, tables_dir, "prices")


def priced_products_batch(spark: SparkSession, tables_dir: str, grace_ms: int = 5000,
                          path: str | None = None) -> DataFrame:
    """Backfill of the enrichment job: every price with the product version
    current at its event time; early prices wait ``grace_ms`` for a version. The
    rows are stored as a table at ``path`` (by default below the checkpoint folder)."""
    return store_table(enrich_asof_deferred(spark, tables_dir, grace_ms), path or job_dir(spark, "priced_products_batch"))


def enrich_asof_deferred(spark: SparkSession, tables_dir: str, grace_ms: int = 5000) -> DataFrame:
    """As-of join with a grace period for early prices."""
    products, prices = _tables(spark, tables_dir)
    return enrich.priced_products(products, prices, grace_ms=grace_ms)


def enrich_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As-of join: each price with the product version current at its time."""
    products, prices = _tables(spark, tables_dir)
    return enrich.enrich_asof(products, prices)


def early_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prices that came before any version of their product."""
    products, prices = _tables(spark, tables_dir)
    return enrich.early_prices(products, prices)


def dedup_early_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Early prices collapsed per product and millisecond to the last received."""
    products, prices = _tables(spark, tables_dir)
    return enrich.dedup_early_prices(products, prices)


def connect_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products and prices as one tagged feed keyed by product_id."""
    products, prices = _tables(spark, tables_dir)
    return enrich.connect_keyed(products, prices)


_KEYED = """
p AS (SELECT DISTINCT product_id, amount, created_at, seq FROM prices
      WHERE product_id IS NOT NULL AND created_at IS NOT NULL),
v AS (SELECT DISTINCT product_id, name, created_at, seq FROM products
      WHERE product_id IS NOT NULL AND created_at IS NOT NULL),
imm AS (SELECT p.seq, v.name, v.created_at AS vt FROM p JOIN v
        ON v.product_id = p.product_id AND v.created_at <= p.created_at
        QUALIFY row_number() OVER (PARTITION BY p.seq ORDER BY v.created_at DESC, v.seq DESC) = 1)
"""


def priced_products_sql(grace_ms: int = 5000) -> str:
    """Reference SQL for the batch enrichment with a grace period."""
    return f"""
WITH {_KEYED},
late AS (SELECT p.seq, v.name, v.created_at AS vt FROM p JOIN v
         ON v.product_id = p.product_id AND v.created_at <= p.created_at + {grace_ms}
         WHERE p.seq NOT IN (SELECT seq FROM imm)
         QUALIFY row_number() OVER (PARTITION BY p.seq ORDER BY v.created_at DESC, v.seq DESC) = 1),
j AS (SELECT p.seq, p.product_id, p.amount, p.created_at,
             CASE WHEN imm.seq IS NOT NULL THEN imm.name ELSE late.name END AS name,
             CASE WHEN imm.seq IS NOT NULL THEN imm.vt ELSE late.vt END AS vt,
             CASE WHEN imm.seq IS NOT NULL THEN 'immediate'
                  WHEN late.seq IS NOT NULL THEN 'deferred' ELSE 'orphan' END AS match_kind
      FROM p LEFT JOIN imm ON imm.seq = p.seq LEFT JOIN late ON late.seq = p.seq)
SELECT seq, product_id, name, amount, vt AS product_created_at, created_at AS price_created_at,
       created_at, match_kind
FROM j
QUALIFY match_kind = 'immediate'
     OR seq = max(CASE WHEN match_kind <> 'immediate' THEN seq END)
              OVER (PARTITION BY product_id, created_at)
"""


PRICED_PRODUCTS_BATCH_SQL = priced_products_sql(5000)

ENRICH_ASOF_SQL = f"""
WITH {_KEYED}
SELECT p.seq, p.product_id, imm.name, p.amount, imm.vt AS product_created_at,
       p.created_at AS price_created_at, p.created_at
FROM p LEFT JOIN imm ON imm.seq = p.seq
"""

EARLY_PRICES_SQL = f"""
WITH {_KEYED}
SELECT p.product_id, p.amount, p.created_at, p.seq FROM p
WHERE p.seq NOT IN (SELECT seq FROM imm)
"""

DEDUP_EARLY_PRICES_SQL = f"""
WITH {_KEYED},
e AS (SELECT * FROM p WHERE p.seq NOT IN (SELECT seq FROM imm))
SELECT product_id, created_at, arg_max_null(amount, seq) AS amount, max(seq) AS seq
FROM e GROUP BY product_id, created_at
"""

CONNECT_KEYED_SQL = """
SELECT DISTINCT 'product' AS side, product_id, name, CAST(NULL AS DOUBLE) AS amount, created_at, seq
FROM products WHERE product_id IS NOT NULL
UNION ALL
SELECT DISTINCT 'price' AS side, product_id, CAST(NULL AS VARCHAR) AS name, amount, created_at, seq
FROM prices WHERE product_id IS NOT NULL
"""
