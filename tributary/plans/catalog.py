"""Feeds, catalog snapshots, version histories and price state.

Feeds are the validated, deduplicated typed tables.  Snapshots keep the latest
row per key; they aggregate map side, so a hot key costs one row per map task
in the shuffle.  Histories are validity intervals computed with the bucketed
next-row scan of :mod:`tributary.operators.temporal`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.config import job_dir
from tributary.operators.temporal import latest_per_key, validity_intervals
from tributary.sinks.table import store_table, write_table
from tributary.sources import feeds

AT_MS = 1750032000000  # 2025-06-16 00:00 UTC, the default snapshot instant
STALE_AT_MS = 1751241600000  # 2025-06-30 00:00 UTC
DAY_MS = 86_400_000


def _feed_job(spark: SparkSession, tables_dir: str, name: str, cols: list[str],
              quarantine_path: str | None) -> DataFrame:
    quarantine_path = quarantine_path or job_dir(spark, f"{name}_quarantine")
    write_table(feeds.quarantine(spark, tables_dir, name), quarantine_path, mode="append")
    return feeds.feed(spark, tables_dir, name).select(*cols, "event_time")


def product_feed(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Valid, distinct product versions with event time; invalid rows go to
    ``quarantine_path`` with a reason, by default below the checkpoint folder."""
    return _feed_job(spark, tables_dir, "products", ["product_id", "name", "created_at", "seq"], quarantine_path)


def price_feed(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Valid, distinct price updates with event time."""
    return _feed_job(spark, tables_dir, "prices", ["product_id", "amount", "created_at", "seq"], quarantine_path)


def price_feed_stream(spark: SparkSession, tables_dir: str, max_files: int = 1) -> DataFrame:
    """The price feed as a paced stream: valid rows with event time, at most
    ``max_files`` new files per micro-batch.  (Redelivered copies are dropped
    by the consuming job, which holds the state to do so.)"""
    stream = feeds.stream_table(spark, tables_dir, "prices", max_files)
    valid, _ = feeds.split_valid(stream, "prices")
    return valid.withColumn("event_time", F.timestamp_millis("created_at"))


def tax_rate_feed(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Valid, distinct tax rate versions with event time."""
    return _feed_job(spark, tables_dir, "tax_rates", ["country_code", "amount", "created_at", "seq"], quarantine_path)


def purchase_request_feed(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Valid, distinct purchase requests with event time."""
    return _feed_job(spark, tables_dir, "purchase_requests", ["product_id", "country_code", "created_at", "seq"],
                     quarantine_path)


def catalog(versions: DataFrame) -> DataFrame:
    """Latest version per product by (created_at, seq), with its version count."""
    st = F.struct("created_at", "seq", "name")
    out = versions.groupBy("product_id").agg(F.max(st).alias("_v"), F.count(F.lit(1)).alias("n_versions"))
    return out.select("product_id", F.col("_v.name").alias("name"), F.col("_v.created_at").alias("created_at"),
                      F.col("_v.seq").alias("seq"), "n_versions")


def current_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest version of every product by event time."""
    return catalog(feeds.product_feed(spark, tables_dir))


def catalog_as_of_df(versions: DataFrame, at_ms: int) -> DataFrame:
    v = versions.where(F.col("created_at") <= F.lit(at_ms))
    return latest_per_key(v, ["product_id"], ["created_at", "seq"], ["name", "created_at", "seq"])


def catalog_as_of(spark: SparkSession, tables_dir: str, at_ms: int = AT_MS) -> DataFrame:
    """The catalog as it stood at ``at_ms``."""
    return catalog_as_of_df(feeds.product_feed(spark, tables_dir), at_ms)


def product_versions(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Each product version valid until the next version of its product, stored as
    a table at ``path`` (by default below the checkpoint folder)."""
    v = feeds.validated(feeds.read_table(spark, tables_dir, "products"), "products", dedup=False,
                        with_event_time=False)
    iv = validity_intervals(v, "product_id", ["seq", "name"])
    history = iv.select("product_id", "seq", "name", "valid_from", "valid_to",
                        F.col("valid_to").isNull().alias("is_current"))
    return store_table(history, path or job_dir(spark, "product_versions"))


def tax_rate_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tax rate version valid until the country's next version."""
    r = feeds.validated(feeds.read_table(spark, tables_dir, "tax_rates"), "tax_rates", dedup=False,
                        with_event_time=False)
    iv = validity_intervals(r, "country_code", ["seq", "amount"])
    return iv.select("country_code", "seq", F.col("amount").alias("tax_rate"), "valid_from", "valid_to")


def latest_price_df(prices: DataFrame) -> DataFrame:
    st = F.struct("created_at", "seq", "amount")
    out = prices.groupBy("product_id").agg(F.max(st).alias("_p"), F.count(F.lit(1)).alias("n_updates"))
    return out.select("product_id", F.col("_p.amount").alias("amount"), F.col("_p.created_at").alias("created_at"),
                      F.col("_p.seq").alias("seq"), "n_updates")


def latest_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current price of every product by event time."""
    return latest_price_df(feeds.price_feed(spark, tables_dir))


def prices_as_of(spark: SparkSession, tables_dir: str, at_ms: int = AT_MS) -> DataFrame:
    """Every product's price at ``at_ms`` with its product name then."""
    p = feeds.price_feed(spark, tables_dir).where(F.col("created_at") <= F.lit(at_ms))
    last = latest_per_key(p, ["product_id"], ["created_at", "seq"], ["amount", "created_at", "seq"])
    names = catalog_as_of(spark, tables_dir, at_ms).select("product_id", "name")
    return last.join(names, "product_id", "left").select("product_id", "name", "amount", "created_at", "seq")


def stale_products(spark: SparkSession, tables_dir: str, at_ms: int = STALE_AT_MS,
                   max_age_ms: int = DAY_MS) -> DataFrame:
    """Catalog products at ``at_ms`` whose latest price is older than
    ``max_age_ms``, or that have none."""
    cat = catalog_as_of(spark, tables_dir, at_ms).select("product_id")
    p = feeds.price_feed(spark, tables_dir).where(F.col("created_at") <= F.lit(at_ms))
    last = p.groupBy("product_id").agg(F.max("created_at").alias("last_price_at"))
    out = cat.join(last, "product_id", "left")
    out = out.where(F.col("last_price_at").isNull() | (F.col("last_price_at") < F.lit(at_ms - max_age_ms)))
    return out.select("product_id", "last_price_at", (F.lit(at_ms) - F.col("last_price_at")).alias("age_ms"))


def orphan_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product ids that receive prices but never have a product record.

    Prices are summarised per id first (map-side partial aggregation), so the
    anti join only sees one row per id."""
    p = feeds.price_feed(spark, tables_dir)
    per_id = p.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_prices"), F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"))
    known = feeds.product_feed(spark, tables_dir).select("product_id").distinct()
    return per_id.join(known, "product_id", "left_anti")


def hot_products_topk(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the most price updates, with their share of
    all updates and current name.  The top ``k`` are picked per partition
    before they are merged, so only ``k`` rows per task move."""
    p = feeds.price_feed(spark, tables_dir)
    counts = p.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_prices"))
    top = counts.orderBy(F.desc("n_prices"), F.asc("product_id")).limit(k)
    total = p.select(F.count(F.lit(1))).scalar()
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n_prices"), F.asc("product_id"))))
    names = current_catalog(spark, tables_dir).select("product_id", "name")
    out = ranked.join(names, "product_id", "left")
    return out.select(F.col("rank").cast("int"), "product_id", "n_prices",
                      (F.col("n_prices") / total).alias("share"), "name")


# Reference SQL, one statement per job, over tables named like the feeds.

_PRODUCT_FEED = """SELECT DISTINCT product_id, name, created_at, seq FROM products
WHERE product_id IS NOT NULL AND created_at IS NOT NULL"""
_PRICE_FEED = """SELECT DISTINCT product_id, amount, created_at, seq FROM prices
WHERE product_id IS NOT NULL AND amount IS NOT NULL AND created_at IS NOT NULL"""
_RATE_FEED = """SELECT DISTINCT country_code, amount, created_at, seq FROM tax_rates
WHERE country_code IS NOT NULL AND amount IS NOT NULL AND created_at IS NOT NULL"""
_REQUEST_FEED = """SELECT DISTINCT product_id, country_code, created_at, seq FROM purchase_requests
WHERE product_id IS NOT NULL AND country_code IS NOT NULL AND created_at IS NOT NULL"""

PRODUCT_FEED_SQL = f"SELECT *, make_timestamp(created_at * 1000) AS event_time FROM ({_PRODUCT_FEED})"
PRICE_FEED_SQL = f"SELECT *, make_timestamp(created_at * 1000) AS event_time FROM ({_PRICE_FEED})"
TAX_RATE_FEED_SQL = f"SELECT *, make_timestamp(created_at * 1000) AS event_time FROM ({_RATE_FEED})"
PURCHASE_REQUEST_FEED_SQL = f"SELECT *, make_timestamp(created_at * 1000) AS event_time FROM ({_REQUEST_FEED})"

CURRENT_CATALOG_SQL = f"""
SELECT product_id, arg_max_null(name, (created_at, seq)) AS name, max(created_at) AS created_at,
       arg_max(seq, (created_at, seq)) AS seq, count(*) AS n_versions
FROM ({_PRODUCT_FEED}) GROUP BY product_id
"""

CATALOG_AS_OF_SQL = f"""
SELECT product_id, name, created_at, seq FROM ({_PRODUCT_FEED})
WHERE created_at <= {AT_MS}
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY created_at DESC, seq DESC) = 1
"""

PRODUCT_VERSIONS_SQL = f"""
SELECT product_id, seq, name, created_at AS valid_from,
       lead(created_at) OVER w AS valid_to, lead(created_at) OVER w IS NULL AS is_current
FROM ({_PRODUCT_FEED}) WINDOW w AS (PARTITION BY product_id ORDER BY created_at, seq)
"""

TAX_RATE_INTERVALS_SQL = f"""
SELECT country_code, seq, amount AS tax_rate, created_at AS valid_from,
       lead(created_at) OVER (PARTITION BY country_code ORDER BY created_at, seq) AS valid_to
FROM ({_RATE_FEED})
"""

LATEST_PRICE_SQL = f"""
SELECT product_id, arg_max_null(amount, (created_at, seq)) AS amount, max(created_at) AS created_at,
       arg_max(seq, (created_at, seq)) AS seq, count(*) AS n_updates
FROM ({_PRICE_FEED}) GROUP BY product_id
"""

PRICES_AS_OF_SQL = f"""
WITH p AS (SELECT * FROM ({_PRICE_FEED}) WHERE created_at <= {AT_MS}
           QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY created_at DESC, seq DESC) = 1),
c AS ({CATALOG_AS_OF_SQL})
SELECT p.product_id, c.name, p.amount, p.created_at, p.seq FROM p LEFT JOIN c USING (product_id)
"""

STALE_PRODUCTS_SQL = f"""
WITH c AS (SELECT product_id FROM ({_PRODUCT_FEED}) WHERE created_at <= {STALE_AT_MS} GROUP BY product_id),
l AS (SELECT product_id, max(created_at) AS last_price_at FROM ({_PRICE_FEED})
      WHERE created_at <= {STALE_AT_MS} GROUP BY product_id)
SELECT c.product_id, l.last_price_at, {STALE_AT_MS} - l.last_price_at AS age_ms
FROM c LEFT JOIN l USING (product_id)
WHERE l.last_price_at IS NULL OR l.last_price_at < {STALE_AT_MS - DAY_MS}
"""

ORPHAN_PRICES_SQL = f"""
SELECT product_id, count(*) AS n_prices, min(created_at) AS first_at, max(created_at) AS last_at
FROM ({_PRICE_FEED}) p
WHERE product_id NOT IN (SELECT product_id FROM ({_PRODUCT_FEED}))
GROUP BY product_id
"""

HOT_PRODUCTS_TOPK_SQL = f"""
WITH p AS ({_PRICE_FEED}),
c AS (SELECT product_id, count(*) AS n_prices FROM p GROUP BY product_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY n_prices DESC, product_id::BLOB ASC) AS INTEGER) AS rank,
             product_id, n_prices, n_prices / (SELECT count(*) FROM p) AS share FROM c),
cat AS ({CURRENT_CATALOG_SQL})
SELECT r.rank, r.product_id, r.n_prices, r.share, cat.name FROM r LEFT JOIN cat USING (product_id)
WHERE r.rank <= 10
"""
