"""Streaming jobs that keep stored tables current: incremental copies,
merges keyed by ``seq`` or product, windowed rollups, raw message ingest and
the hand-off from a batch backfill to the live enrichment job.

Merges only add to a table (see :mod:`tributary.streaming.merge`), so a crash
at any time loses nothing that was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary import schemas
from tributary.config import job_dir
from tributary.functions.columns import event_time
from tributary.operators import metrics as metric_ops
from tributary.operators.enrich import priced_products
from tributary.operators.topics import TOPIC_FIELDS, decode_feed_records
from tributary.sources.feeds import read_table_files, split_valid, stream_table
from tributary.streaming.arrivals import versions
from tributary.streaming.jobs import hot_products, run_enrichment
from tributary.streaming.merge import fold_batch, folded, latest_per_product, made_once, merge_by_seq
from tributary.streaming.publish import sign
from tributary.streaming.runner import path_exists, read_batches, run_until_caught_up, write_batch


INGESTED = ("topic string, partition int, offset long, product_id string, country_code string, name string, "
            "amount double, created_at long, is_delete boolean")


def _exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path)


def _valid_prices(stream: DataFrame) -> DataFrame:
    return split_valid(stream, "prices")[0]


def resumable_ingest(spark: SparkSession, tables_dir: str, run_id: str | None = None,
                     max_files: int | None = None) -> DataFrame:
    """Copy new price rows into a stored table, continuing from the saved
    position.  The file sink commits each micro-batch exactly once."""
    base = job_dir(spark, "resumable_ingest", run_id)
    stream = stream_table(spark, tables_dir, "prices", max_files)
    run_until_caught_up(stream, f"{base}/checkpoint", sink_path=f"{base}/table")
    if not _exists(spark, f"{base}/table/_spark_metadata"):
        return spark.createDataFrame([], schemas.PRICE)
    return spark.read.schema(schemas.PRICE).parquet(f"{base}/table")


def dedup_stream(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """Drop redelivered price records on the stream: each is compared with the
    stored rows of its own day, so a first delivery is kept however late it is.
    Rows without a time are compared with each other."""
    base = job_dir(spark, "dedup_stream", run_id)
    prices = stream_table(spark, tables_dir, "prices")
    run_until_caught_up(prices, f"{base}/checkpoint", lambda b, i: merge_by_seq(spark, b, f"{base}/table"))
    return read_batches(spark, f"{base}/table", schemas.PRICE)


def price_candles_stream(spark: SparkSession, tables_dir: str, run_id: str | None = None,
                         lateness: str = "1 day") -> DataFrame:
    """Per-minute candles on the live price stream, each minute appended once
    when the watermark passes its end."""
    base = job_dir(spark, "price_candles_stream", run_id)
    p = _valid_prices(stream_table(spark, tables_dir, "prices"))
    p = p.withColumn("event_time", event_time()).withWatermark("event_time", lateness)
    p = p.dropDuplicatesWithinWatermark(["seq"])
    order = F.struct("created_at", "seq")
    candles = p.groupBy("product_id", F.window("event_time", "1 minute").alias("w")).agg(
        F.min_by("amount", order).alias("open"), F.max("amount").alias("high"), F.min("amount").alias("low"),
        F.max_by("amount", order).alias("close"), F.count(F.lit(1)).alias("n"))
    candles = candles.select("product_id", F.col("w.start").alias("minute_start"), "open", "high", "low", "close", "n")
    run_until_caught_up(candles, f"{base}/checkpoint", sink_path=f"{base}/table")
    schema = "product_id string, minute_start timestamp, open double, high double, low double, close double, n long"
    if not _exists(spark, f"{base}/table/_spark_metadata"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{base}/table")


def metric_rollup_stream(spark: SparkSession, tables_dir: str, run_id: str | None = None,
                         lateness: str = "1 hour") -> DataFrame:
    """The per-minute metric rollup kept current as lines stream in: the last
    value per path and second, then per minute; a minute is written once,
    when the watermark passes its end."""
    base = job_dir(spark, "metric_rollup_stream", run_id)
    log = stream_table(spark, tables_dir, "metric_log")
    points, _ = metric_ops.parse_lines(log)
    points = points.withColumn("event_time", F.timestamp_seconds("epoch_s")).withWatermark("event_time", lateness)
    per_second = points.groupBy("path", F.window("event_time", "1 second").alias("s")).agg(
        F.max(F.struct("received_at", "value")).alias("_p"))
    per_second = per_second.select("path", F.window_time("s").alias("t"), F.col("_p.value").alias("value"))
    rollup = per_second.groupBy("path", F.window("t", "1 minute").alias("m")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("avg_value"), F.min("value").alias("min_value"),
        F.max("value").alias("max_value"))
    rollup = rollup.select("path", F.col("m.start").alias("minute_start"), "n", "avg_value", "min_value", "max_value")
    run_until_caught_up(rollup, f"{base}/checkpoint", sink_path=f"{base}/table")
    schema = "path string, minute_start timestamp, n long, avg_value double, min_value double, max_value double"
    if not _exists(spark, f"{base}/table/_spark_metadata"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{base}/table")


def price_history_merge(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """A day-partitioned price history kept current from the stream; late
    rows land in their own day, redelivered rows change nothing."""
    base = job_dir(spark, "price_history_merge", run_id)
    table = f"{base}/table"
    p = _valid_prices(stream_table(spark, tables_dir, "prices"))
    run_until_caught_up(p, f"{base}/checkpoint", lambda b, i: merge_by_seq(spark, b, table))
    schema = "seq long, product_id string, amount double, created_at long, day date"
    if not _exists(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(table).select("seq", "product_id", "amount", "created_at", "day")


def catalog_upsert(spark: SparkSession, tables_dir: str, run_id: str | None = None,
                   max_files: int | None = None) -> DataFrame:
    """A current product catalog table merged from the product stream."""
    base = job_dir(spark, "catalog_upsert", run_id)
    table = f"{base}/table"
    stream = stream_table(spark, tables_dir, "products", max_files)
    run_until_caught_up(stream, f"{base}/checkpoint", lambda b, i: fold_batch(b, table, i, latest_per_product))
    if not _exists(spark, table):
        return spark.createDataFrame([], schemas.PRODUCT)
    return folded(spark, table, latest_per_product).select("product_id", "name", "created_at", "seq")


def topic_columns(topic: str) -> list[str]:
    """The columns of a topic's typed table."""
    return ["partition", "offset", *TOPIC_FIELDS[topic], "is_delete"]


def ingest_feed_records(spark: SparkSession, tables_dir: str, run_id: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Raw topic messages into one typed table per topic (``<topic>`` below the job's
    folder), bad messages into ``quarantine``; resumes from its checkpoint. Returns
    the rows of all typed tables, with null where a topic lacks a field."""
    base = job_dir(spark, "ingest_feed_records", run_id)
    stream = stream_table(spark, tables_dir, "feed_records", max_files)

    def sink(batch: DataFrame, batch_id: int) -> None:
        typed, quarantine = decode_feed_records(batch)
        typed.persist()
        try:
            for topic in TOPIC_FIELDS:
                write_batch(typed.where(F.col("topic") == topic).select(topic_columns(topic)), f"{base}/{topic}", batch_id)
            write_batch(quarantine, f"{base}/quarantine", batch_id)
        finally:
            typed.unpersist()

    run_until_caught_up(stream, f"{base}/checkpoint", sink)
    out = spark.createDataFrame([], INGESTED)
    for topic in TOPIC_FIELDS:
        if _exists(spark, f"{base}/{topic}"):
            rows = spark.read.parquet(f"{base}/{topic}").select(F.lit(topic).alias("topic"), *topic_columns(topic))
            out = out.unionByName(rows, allowMissingColumns=True)
    return out


def backfill_handoff(spark: SparkSession, tables_dir: str, cut_seq: int | None = None,
                     run_id: str | None = None, max_files: int | None = None) -> DataFrame:
    """Backfill up to ``cut_seq`` in batch, then continue on the live stream.

    Prices at or below the cut are enriched as of their event time from
    versions at or below it; later rows are streamed, each key starting from
    its version of largest seq at or below the cut.  Both parts go to one
    table; each price appears once. The cut and the batch part are those of the
    first run, also if it was stopped and more prices came since."""
    base = job_dir(spark, "backfill_handoff", run_id)
    products = read_table_files(spark, tables_dir, "products")
    prices = read_table_files(spark, tables_dir, "prices")
    median = F.percentile_approx("seq", 0.5, 100_000)
    cut = made_once(spark, f"{base}/cut", lambda: prices.agg(
        F.coalesce(median if cut_seq is None else F.lit(cut_seq), F.lit(0)).cast("long").alias("seq")))
    cut_seq = cut.first()["seq"]
    made_once(spark, f"{base}/rows/batch=-1", lambda: priced_products(
        products.where(F.col("seq") <= cut_seq), prices.where(F.col("seq") <= cut_seq)))
    sign(spark, base, -1)
    start = products.where((F.col("seq") <= cut_seq) & F.col("product_id").isNotNull() & F.col("created_at").isNotNull())
    start = start.groupBy("product_id").agg(F.max(F.struct("seq", "name", "created_at")).alias("_v")).select(
        "product_id", F.col("_v.name").alias("name"), F.col("_v.created_at").alias("created_at"),
        F.col("_v.seq").alias("seq"))
    live_products = stream_table(spark, tables_dir, "products", max_files).where(F.col("seq") > cut_seq)
    live_prices = stream_table(spark, tables_dir, "prices", max_files).where(F.col("seq") > cut_seq)
    return run_enrichment(spark, live_products, live_prices, base, initial_rows=versions(start), hot_keys=hot_products(prices))


# Reference SQL for the final tables whose content does not depend on timing.
DEDUP_STREAM_SQL = "SELECT DISTINCT product_id, amount, created_at, seq FROM prices"

RESUMABLE_INGEST_SQL = "SELECT product_id, amount, created_at, seq FROM prices"

PRICE_HISTORY_MERGE_SQL = """
SELECT seq, product_id, amount, created_at, CAST(make_timestamp(created_at * 1000) AS DATE) AS day
FROM (SELECT DISTINCT * FROM prices
      WHERE product_id IS NOT NULL AND amount IS NOT NULL AND created_at IS NOT NULL)
"""

CATALOG_UPSERT_SQL = """
SELECT product_id, name, created_at, seq FROM (SELECT DISTINCT * FROM products WHERE product_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY seq DESC) = 1
"""

_INT = "('UBIGINT', 'BIGINT')"
_NUM = "('UBIGINT', 'BIGINT', 'DOUBLE')"

INGEST_FEED_RECORDS_SQL = f"""
WITH m AS (SELECT topic, partition, "offset", key, value,
             CASE WHEN value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                  THEN decode(value) END AS o
           FROM feed_records),
t AS (SELECT *, json_type(o, '$.product_id') AS tp, json_type(o, '$.country_code') AS tc,
             json_type(o, '$.name') AS tn, json_type(o, '$.amount') AS ta, json_type(o, '$.created_at') AS tt FROM m)
SELECT topic, partition, "offset",
  CASE WHEN value IS NULL AND topic = 'products' THEN decode(key)
       WHEN value IS NOT NULL AND topic IN ('prices', 'products', 'purchase_requests')
       THEN json_extract_string(o, '$.product_id') END AS product_id,
  CASE WHEN value IS NULL AND topic = 'tax_rates' THEN decode(key)
       WHEN value IS NOT NULL AND topic IN ('purchase_requests', 'tax_rates')
       THEN json_extract_string(o, '$.country_code') END AS country_code,
  CASE WHEN value IS NOT NULL AND topic = 'products' THEN json_extract_string(o, '$.name') END AS name,
  CASE WHEN value IS NOT NULL AND topic IN ('prices', 'tax_rates') THEN CAST(json_extract(o, '$.amount') AS DOUBLE)
       END AS amount,
  CASE WHEN value IS NOT NULL THEN CAST(json_extract(o, '$.created_at') AS BIGINT) END AS created_at,
  value IS NULL AS is_delete
FROM t
WHERE (value IS NULL AND topic IN ('products', 'tax_rates'))
   OR (o IS NOT NULL AND (
        (topic = 'prices' AND tp = 'VARCHAR' AND ta IN {_NUM} AND tt IN {_INT})
     OR (topic = 'products' AND tp = 'VARCHAR' AND tn IN ('VARCHAR', 'NULL') AND tt IN {_INT})
     OR (topic = 'purchase_requests' AND tp = 'VARCHAR' AND tc = 'VARCHAR' AND tt IN {_INT})
     OR (topic = 'tax_rates' AND tc = 'VARCHAR' AND ta IN {_NUM} AND tt IN {_INT})))
"""
