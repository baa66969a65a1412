"""Purchase orders and the sales ledger on live streams.

Requests and tax rates arrive as one stream in arrival (``seq``) order.  A
request is taxed at its country's rate row of largest seq below its own and
priced from the latest priced row of its product that the enrichment job had
emitted.  Each micro-batch adds its rates to a table and joins requests to the
whole history as seq intervals; that history is small by nature (countries
times rate changes), so Spark broadcasts it and a busy country costs nothing
extra.  Orders are merged into a table keyed by seq; the ledger adds up sums
stored per micro-batch, so a retried batch never counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary import schemas
from tributary.config import job_dir
from tributary.functions.columns import cents, taxed_amount
from tributary.sources.feeds import read_table_files, stream_table
from tributary.streaming.jobs import hot_products, run_enrichment
from tributary.streaming.merge import fold_batch, folded, latest_per_product, merge_by_seq
from tributary.streaming.runner import path_exists, run_until_caught_up, write_batch

RATE_SIDE, REQUEST_SIDE = 0, 1
PRICED = "product_id string, product_name string, amount_before_tax double"


def _rate_intervals(rates: DataFrame) -> DataFrame:
    w = Window.partitionBy("country_code").orderBy("seq")
    return rates.select("country_code", F.col("amount").alias("tax_rate"), F.col("seq").alias("seq_from"),
                        F.lead("seq").over(w).alias("seq_to"))


def price_orders(batch: DataFrame, batch_id: int, rates_table: str, priced: DataFrame) -> DataFrame:
    """Orders for the requests of one micro-batch; ``priced`` has the latest name
    and price of each product."""
    b = batch.dropDuplicates(["side", "seq"])
    write_batch(b.where(F.col("side") == RATE_SIDE).select("country_code", "amount", "seq"), rates_table, batch_id)
    rates = batch.sparkSession.read.parquet(rates_table).where(F.col("batch") <= batch_id).dropDuplicates(["seq"])
    iv = _rate_intervals(rates)
    requests = b.where(F.col("side") == REQUEST_SIDE).select("product_id", "country_code", "created_at", "seq")
    cond = ((requests["country_code"] == iv["country_code"]) & (iv["seq_from"] < requests["seq"])
            & (iv["seq_to"].isNull() | (requests["seq"] < iv["seq_to"])))
    taxed = requests.join(iv, cond, "left").select(requests["*"], iv["tax_rate"]).join(priced, "product_id", "left")
    return taxed.select("seq", "product_id", "product_name", "country_code", "tax_rate", "amount_before_tax",
                        taxed_amount("amount_before_tax", "tax_rate"), "created_at")


def run_orders(spark: SparkSession, tables_dir: str, base: str, max_files: int | None = None) -> str:
    """Run the enrichment job and the order stream until caught up; returns
    the orders table."""
    latest_priced = f"{base}/latest_priced"
    hot = hot_products(read_table_files(spark, tables_dir, "prices"))
    run_enrichment(spark, stream_table(spark, tables_dir, "products", max_files),
                   stream_table(spark, tables_dir, "prices", max_files), f"{base}/enrichment",
                   latest_table=latest_priced, hot_keys=hot)
    requests = stream_table(spark, tables_dir, "purchase_requests", max_files).where(
        F.col("product_id").isNotNull() & F.col("created_at").isNotNull())
    rates = stream_table(spark, tables_dir, "tax_rates", max_files).where(F.col("amount").isNotNull())
    feed = requests.select(F.lit(REQUEST_SIDE).alias("side"), "product_id", "country_code",
                           F.lit(None).cast("double").alias("amount"), "created_at", "seq").unionByName(
        rates.select(F.lit(RATE_SIDE).alias("side"), F.lit(None).cast("string").alias("product_id"),
                     "country_code", "amount", "created_at", "seq"))
    orders_table = f"{base}/orders"
    priced = spark.createDataFrame([], PRICED)
    if path_exists(spark, latest_priced):
        priced = folded(spark, latest_priced, latest_per_product).select(
            "product_id", F.col("name").alias("product_name"), F.col("amount").alias("amount_before_tax")).checkpoint()

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            merge_by_seq(spark, price_orders(batch, batch_id, f"{base}/rates", priced), orders_table)
        finally:
            batch.unpersist()

    run_until_caught_up(feed, f"{base}/checkpoint", sink)
    return orders_table


def purchase_orders_stream(spark: SparkSession, tables_dir: str, run_id: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    """Each arriving request priced from the enrichment stream's output and
    taxed at its country's latest-arrived rate."""
    table = run_orders(spark, tables_dir, job_dir(spark, "purchase_orders_stream", run_id), max_files)
    if not path_exists(spark, table):
        return spark.createDataFrame([], schemas.PURCHASE_ORDER)
    return spark.read.parquet(table).select(*schemas.PURCHASE_ORDER.fieldNames())


def ledger_rows(rows: DataFrame) -> DataFrame:
    """Exact totals per product and country, from orders' amounts or such totals."""
    return rows.groupBy("product_id", "country_code").agg(
        F.sum("total").cast("decimal(38,2)").alias("total"), F.max("created_at").alias("created_at"))


def upsert_ledger(orders: DataFrame, table: str, batch_id: int) -> None:
    """Add one micro-batch of orders to the ledger, once however often it is retried."""
    amounts = orders.where(F.col("amount_after_tax").isNotNull()).select(
        "product_id", "country_code", cents("amount_after_tax").cast("decimal(38,2)").alias("total"), "created_at")
    fold_batch(amounts, table, batch_id, ledger_rows)


def sales_ledger_stream(spark: SparkSession, tables_dir: str, run_id: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """The sales ledger kept current from the order stream."""
    base = job_dir(spark, "sales_ledger_stream", run_id)
    orders_table = run_orders(spark, tables_dir, base, max_files)
    ledger = f"{base}/ledger"
    if path_exists(spark, orders_table):
        order_schema = schemas.T.StructType(list(schemas.PURCHASE_ORDER.fields)).add("day", "date")
        orders = spark.readStream.schema(order_schema).parquet(orders_table)
        run_until_caught_up(orders, f"{base}/ledger_checkpoint",
                            lambda b, i: upsert_ledger(b, ledger, i))
    if not path_exists(spark, ledger):
        return spark.createDataFrame([], schemas.SALES_LEDGER)
    return folded(spark, ledger, ledger_rows).select(
        "product_id", "country_code", F.col("total").cast("double").alias("total_amount"), "created_at")


# Reference SQL for the part of a streamed order that does not depend on
# timing: the rate is the country's rate row of largest seq below the request.
ORDER_TAX_RATES_SQL = """
WITH r AS (SELECT DISTINCT product_id, country_code, created_at, seq FROM purchase_requests
           WHERE product_id IS NOT NULL AND created_at IS NOT NULL),
t AS (SELECT DISTINCT country_code, amount, seq FROM tax_rates WHERE amount IS NOT NULL)
SELECT r.seq, r.country_code, t.amount AS tax_rate FROM r LEFT JOIN t
  ON t.country_code = r.country_code AND t.seq < r.seq
QUALIFY row_number() OVER (PARTITION BY r.seq ORDER BY t.seq DESC NULLS LAST) = 1
"""
