"""Purchase orders, the sales ledger and the commerce reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.config import job_dir
from tributary.functions.columns import epoch_seconds, sanitize_path, utc_hour, value_text
from tributary.operators import commerce, enrich
from tributary.plans import catalog as catalog_plans
from tributary.plans.enrichment import PRICED_PRODUCTS_BATCH_SQL
from tributary.sinks.table import store_table
from tributary.sources import feeds


def orders_df(spark: SparkSession, tables_dir: str) -> DataFrame:
    products = feeds.read_table(spark, tables_dir, "products")
    prices = feeds.read_table(spark, tables_dir, "prices")
    # The priced rows feed both the bucket summary and the main frame of the
    # next as-of join; storing them once (in the shared checkpoint folder)
    # avoids computing the first join twice and cuts the lineage.
    priced = enrich.priced_products(products, prices, grace_ms=5000).checkpoint()
    return commerce.purchase_orders(
        priced, feeds.read_table(spark, tables_dir, "tax_rates"),
        feeds.read_table(spark, tables_dir, "purchase_requests"))


def purchase_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each purchase request priced and taxed as of its time."""
    return orders_df(spark, tables_dir)


def sales_ledger(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Taxed order totals per product and country, stored as a table at ``path``
    (by default below the checkpoint folder)."""
    return store_table(commerce.sales_ledger(orders_df(spark, tables_dir)), path or job_dir(spark, "sales_ledger"))


def unpriced_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that could not become a taxed order, with the reason."""
    return commerce.unpriced_requests(orders_df(spark, tables_dir))


def orders_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and tax per country and UTC day."""
    return commerce.orders_daily_revenue(orders_df(spark, tables_dir))


def top_products_per_country(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Best-selling products per country by taxed sales total."""
    return commerce.top_products_per_country(sales_ledger(spark, tables_dir), k)


def country_price_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalog product's current price, taxed for every country."""
    return commerce.country_price_list(
        catalog_plans.current_catalog(spark, tables_dir),
        catalog_plans.latest_price(spark, tables_dir),
        feeds.tax_rate_feed(spark, tables_dir))


def ledger_metric_lines(ledger: DataFrame, prefix: str = "ledger") -> DataFrame:
    """A metric point and its plaintext line for each ledger row, in event time."""
    path = F.concat_ws(".", F.lit(prefix), sanitize_path("product_id"), sanitize_path("country_code"))
    out = ledger.select(
        "product_id", "country_code", path.alias("path"), F.col("total_amount").alias("value"),
        epoch_seconds("created_at").alias("epoch_s"))
    return out.withColumn("line", F.concat_ws(" ", "path", value_text("value"), F.col("epoch_s").cast("string")))


def metric_lines(spark: SparkSession, tables_dir: str, prefix: str = "ledger") -> DataFrame:
    """Sales ledger rows as metric points and lines 'path value seconds'."""
    return ledger_metric_lines(sales_ledger(spark, tables_dir), prefix)


def request_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per product, country and UTC hour."""
    r = feeds.purchase_request_feed(spark, tables_dir)
    return r.groupBy("product_id", "country_code", utc_hour("created_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n"))


def taxed(amount: str, rate: str) -> str:
    """SQL for the taxed amount: the doubles read as their shortest decimal
    text, multiplied exactly, rounded half up to cents."""
    return (f"CAST(round(CAST(CAST({amount} AS VARCHAR) AS DECIMAL(25,15)) * "
            f"(100 + CAST(CAST({rate} AS VARCHAR) AS DECIMAL(12,6))), 0) AS DOUBLE) / 100")


PURCHASE_ORDERS_SQL = f"""
WITH pp AS ({PRICED_PRODUCTS_BATCH_SQL}),
priced AS (SELECT * FROM pp WHERE match_kind IN ('immediate', 'deferred')),
r AS (SELECT DISTINCT product_id, country_code, created_at, seq FROM purchase_requests
      WHERE product_id IS NOT NULL AND created_at IS NOT NULL),
t AS (SELECT DISTINCT country_code, amount, created_at, seq FROM tax_rates WHERE amount IS NOT NULL),
pr AS (SELECT r.seq, priced.name, priced.amount FROM r JOIN priced
       ON priced.product_id = r.product_id AND priced.created_at <= r.created_at
       QUALIFY row_number() OVER (PARTITION BY r.seq ORDER BY priced.created_at DESC, priced.seq DESC) = 1),
tr AS (SELECT r.seq, t.amount AS rate FROM r JOIN t
       ON t.country_code = r.country_code AND t.created_at <= r.created_at
       QUALIFY row_number() OVER (PARTITION BY r.seq ORDER BY t.created_at DESC, t.seq DESC) = 1)
SELECT r.seq, r.product_id, pr.name AS product_name, r.country_code, tr.rate AS tax_rate,
       pr.amount AS amount_before_tax,
       {taxed('pr.amount', 'tr.rate')}
         AS amount_after_tax,
       r.created_at
FROM r LEFT JOIN pr ON pr.seq = r.seq LEFT JOIN tr ON tr.seq = r.seq
"""

SALES_LEDGER_SQL = f"""
SELECT product_id, country_code, CAST(sum(CAST(amount_after_tax AS DECIMAL(38,2))) AS DOUBLE) AS total_amount,
       max(created_at) AS created_at
FROM ({PURCHASE_ORDERS_SQL}) WHERE amount_after_tax IS NOT NULL GROUP BY product_id, country_code
"""

UNPRICED_REQUESTS_SQL = f"""
SELECT seq, product_id, country_code, created_at,
       CASE WHEN amount_before_tax IS NULL AND tax_rate IS NULL THEN 'no_price_no_rate'
            WHEN amount_before_tax IS NULL THEN 'no_price' ELSE 'no_rate' END AS reason
FROM ({PURCHASE_ORDERS_SQL}) WHERE amount_after_tax IS NULL
"""

ORDERS_DAILY_REVENUE_SQL = f"""
SELECT country_code, CAST(make_timestamp(created_at * 1000) AS DATE) AS day, count(*) AS n_orders,
       count(amount_after_tax) AS n_priced,
       CAST(coalesce(sum(CAST(amount_after_tax AS DECIMAL(38,2))), 0) AS DOUBLE) AS revenue,
       CAST(coalesce(sum(CAST(amount_after_tax AS DECIMAL(20,2)) - CAST(CAST(amount_before_tax AS VARCHAR) AS DECIMAL(25,15)))
            FILTER (WHERE amount_after_tax IS NOT NULL), 0) AS DOUBLE) AS tax
FROM ({PURCHASE_ORDERS_SQL}) GROUP BY ALL
"""

TOP_PRODUCTS_PER_COUNTRY_SQL = f"""
SELECT country_code, CAST(row_number() OVER (PARTITION BY country_code
         ORDER BY total_amount DESC, product_id::BLOB) AS INTEGER) AS rank, product_id, total_amount
FROM ({SALES_LEDGER_SQL}) QUALIFY rank <= 3
"""

COUNTRY_PRICE_LIST_SQL = f"""
WITH c AS ({catalog_plans.CURRENT_CATALOG_SQL}),
l AS ({catalog_plans.LATEST_PRICE_SQL}),
t AS (SELECT country_code, arg_max_null(amount, (created_at, seq)) AS tax_rate FROM tax_rates
      WHERE amount IS NOT NULL GROUP BY country_code)
SELECT c.product_id, c.name, t.country_code, l.amount AS amount_before_tax, t.tax_rate,
       {taxed('l.amount', 't.tax_rate')}
         AS amount_after_tax
FROM c JOIN l USING (product_id) CROSS JOIN t
"""

METRIC_LINES_SQL = f"""
WITH l AS ({SALES_LEDGER_SQL}),
m AS (SELECT product_id, country_code,
             'ledger.' || regexp_replace(product_id, '[^A-Za-z0-9_\\-]', '_', 'g') || '.'
               || regexp_replace(country_code, '[^A-Za-z0-9_\\-]', '_', 'g') AS path,
             total_amount AS value, floor(created_at / 1000)::BIGINT AS epoch_s FROM l)
SELECT *, path || ' ' || CAST(value AS VARCHAR) || ' ' || CAST(epoch_s AS VARCHAR) AS line FROM m
"""

REQUEST_COUNTS_HOURLY_SQL = """
SELECT product_id, country_code, make_timestamp((created_at - created_at % 3600000) * 1000) AS hour_start,
       count(*) AS n
FROM (SELECT DISTINCT product_id, country_code, created_at, seq FROM purchase_requests
      WHERE product_id IS NOT NULL AND country_code IS NOT NULL AND created_at IS NOT NULL)
GROUP BY ALL
"""
