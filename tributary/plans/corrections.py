"""Repairing what the live enrichment published before it could know better."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.config import job_dir
from tributary.operators.temporal import asof_join
from tributary.operators.topics import to_records
from tributary.plans.outputs import PRICED_RECORD_FIELDS, PRICED_TOPIC
from tributary.sinks.table import store_table
from tributary.sinks.topic import write_records
from tributary.sources.feeds import keyed, read_table

# Parts into which the arrival sequence is cut, so that a busy product isn't one task.
ARRIVAL_PARTS = 64


def corrected_prices(products: DataFrame, prices: DataFrame) -> DataFrame:
    """Prices whose product version by event time isn't the one that had arrived last
    before them, with both versions."""
    facts = keyed(prices).select("product_id", "amount", "created_at", "seq")
    dims = keyed(products).select("product_id", "name", "created_at", "seq")
    right = asof_join(facts, dims, "product_id", ["name"]).where(F.col("_dim").isNotNull())
    right = right.select(*facts.columns, F.col("_dim").alias("right"), F.col("seq").alias("arrived"))
    first, last = facts.agg(F.min("seq"), F.max("seq")).first()
    part = ((last or 0) - (first or 0)) // ARRIVAL_PARTS + 1
    both = asof_join(right, dims.withColumn("arrived", F.col("seq")), "product_id", ["name", "created_at"], time="arrived", bucket_ms=part)
    both = both.where(~F.col("right.seq").eqNullSafe(F.col("_dim.seq")))
    return both.select(
        "seq", "product_id", F.col("right.name").alias("name"), "amount", F.col("right.created_at").alias("product_created_at"),
        F.col("created_at").alias("price_created_at"), "created_at", F.col("_dim.name").alias("live_name"),
        F.col("_dim.created_at").alias("live_product_created_at"))


def enrichment_corrections(spark: SparkSession, tables_dir: str, run_id: str | None = None,
                           kafka_options: dict | None = None) -> DataFrame:
    """Publish again, with the right product version, each price that the live job met
    before that version had arrived or after it had been replaced; returns these rows
    beside the version that the live job had used."""
    base = job_dir(spark, "enrichment_corrections", run_id)
    rows = store_table(corrected_prices(read_table(spark, tables_dir, "products"), read_table(spark, tables_dir, "prices")),
                       f"{base}/rows")
    write_records(to_records(rows, "product_id", PRICED_RECORD_FIELDS, topic=PRICED_TOPIC), f"{base}/topic", kafka_options)
    return rows


ENRICHMENT_CORRECTIONS_SQL = """
WITH p AS (SELECT DISTINCT product_id, amount, created_at, seq FROM prices
           WHERE product_id IS NOT NULL AND created_at IS NOT NULL),
v AS (SELECT DISTINCT product_id, name, created_at, seq FROM products
      WHERE product_id IS NOT NULL AND created_at IS NOT NULL),
timely AS (SELECT p.seq AS price, v.* FROM p JOIN v ON v.product_id = p.product_id AND v.created_at <= p.created_at
           QUALIFY row_number() OVER (PARTITION BY p.seq ORDER BY v.created_at DESC, v.seq DESC) = 1),
live AS (SELECT p.seq AS price, v.* FROM p JOIN v ON v.product_id = p.product_id AND v.seq < p.seq
         QUALIFY row_number() OVER (PARTITION BY p.seq ORDER BY v.seq DESC) = 1)
SELECT p.seq, p.product_id, timely.name, p.amount, timely.created_at AS product_created_at,
       p.created_at AS price_created_at, p.created_at, live.name AS live_name, live.created_at AS live_product_created_at
FROM p JOIN timely ON timely.price = p.seq LEFT JOIN live ON live.price = p.seq
WHERE live.seq IS DISTINCT FROM timely.seq
"""
