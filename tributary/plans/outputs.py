"""Publishing jobs: topic records and metric points written to their sinks
and read back, and the metrics tap that feeds both from one computation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary import schemas
from tributary.config import job_dir
from tributary.operators import metrics as metric_ops
from tributary.operators.enrich import priced_products
from tributary.operators.topics import from_records, to_records
from tributary.plans.metrics import graphite_sink_df, priced_points
from tributary.sinks import graphite
from tributary.sinks.topic import read_records, write_records
from tributary.sources.feeds import read_table

PRICED_TOPIC = "product_with_price"
PRICED_RECORD_FIELDS = ["product_id", "name", "amount", "product_created_at", "price_created_at", "created_at"]
REQUEST_FIELDS = ["product_id", "country_code", "created_at", "seq"]


def priced_products_topic(spark: SparkSession, tables_dir: str, run_id: str | None = None,
                          kafka_options: dict | None = None) -> DataFrame:
    """Append the backfilled priced products to topic product_with_price (or to
    files where no broker exists) and return the records: key product_id, JSON
    value, event time in a header."""
    priced = priced_products(read_table(spark, tables_dir, "products"), read_table(spark, tables_dir, "prices"))
    records = to_records(priced, "product_id", PRICED_RECORD_FIELDS, topic=PRICED_TOPIC)
    path = f"{job_dir(spark, 'priced_products_topic', run_id)}/records"
    write_records(records, path, kafka_options)
    return records if kafka_options else read_records(spark, path)


def topic_sink(spark: SparkSession, tables_dir: str, run_id: str | None = None,
               kafka_options: dict | None = None) -> DataFrame:
    """Append purchase requests as keyed records to topic purchase_requests
    (or to files where no broker exists) and return what a reader decodes."""
    path = f"{job_dir(spark, 'topic_sink', run_id)}/records"
    requests = read_table(spark, tables_dir, "purchase_requests")
    records = to_records(requests, "product_id", REQUEST_FIELDS, topic="purchase_requests")
    write_records(records, path, kafka_options)
    back = read_records(spark, path, kafka_options).where(F.col("topic") == "purchase_requests")
    return from_records(back, "product_id string, country_code string, created_at long, seq long")


def graphite_sink(spark: SparkSession, tables_dir: str, endpoint: str | None = None,
                  run_id: str | None = None) -> DataFrame:
    """Send the points of the metrics messages as plaintext lines; return the
    lines the endpoint received, parsed."""
    endpoint = endpoint or f"file://{job_dir(spark, 'graphite_sink', run_id)}/received"
    points = metric_ops.expand_sets(read_table(spark, tables_dir, "metric_batches"))
    return graphite_sink_df(spark, points.select("path", "value", "epoch_s"), endpoint)


def metrics_tap(spark: SparkSession, tables_dir: str, endpoint: str | None = None, run_id: str | None = None,
                kafka_options: dict | None = None) -> DataFrame:
    """Priced product rows passed on unchanged, each sent as one metric point
    and published to the topic.  The rows are computed once and checkpointed
    (lineage cut in the shared checkpoint folder), so both sinks and the
    returned rows see the same rows."""
    base = job_dir(spark, "metrics_tap", run_id)
    priced = priced_products(read_table(spark, tables_dir, "products"), read_table(spark, tables_dir, "prices"))
    rows = priced.checkpoint()
    graphite.send_points(priced_points(rows).select("path", "value", "epoch_s"),
                         endpoint or f"file://{base}/metrics")
    write_records(to_records(rows, "product_id", PRICED_RECORD_FIELDS, topic=PRICED_TOPIC), f"{base}/topic",
                  kafka_options)
    return rows.select(*[f.name for f in schemas.PRICED_PRODUCT.fields])
