"""The enrichment of prices that come as raw topic messages."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.config import job_dir
from tributary.operators.topics import decode_feed_records
from tributary.sources.feeds import stream_table
from tributary.streaming.jobs import hot_products, run_enrichment
from tributary.streaming.runner import path_exists, run_until_caught_up, write_batch

MESSAGE = ("topic string, partition int, offset long, product_id string, name string, amount double, created_at long, "
           "seq long, batch int")
# A message's number: its micro-batch, its range in it, and its place in the range.
RANGE_BITS, PLACE_BITS = 14, 30


def numbered(messages: DataFrame, batch_id: int) -> DataFrame:
    """Messages with a ``seq`` that grows in order of arrival: by timestamp,
    partition and offset, product messages first at equal times."""
    ordered = messages.repartitionByRange("timestamp", F.col("topic") == "prices", "partition", "offset")
    ordered = ordered.sortWithinPartitions("timestamp", F.col("topic") == "prices", "partition", "offset")
    place = F.monotonically_increasing_id()
    seq = (F.lit(batch_id << RANGE_BITS).cast("long") + F.shiftright(place, 33)) * (1 << PLACE_BITS) + place % (1 << 33)
    return ordered.withColumn("seq", seq)


def enrich_topics(spark: SparkSession, records: DataFrame, base: str, on_orphan: str = "keep",
                  stop: Callable[[], bool] | None = None, **outputs) -> DataFrame:
    """Enrich the prices in a stream of topic records (any source with topic,
    partition, offset, timestamp, key and value) and publish them.

    Typed messages are stored in ``messages`` below ``base``, invalid ones in
    ``quarantine`` with a reason. Deletions are skipped: a product once known stays
    known. Without ``stop`` the job ends when the input is used up; otherwise it stays
    alive until ``stop()`` is true. Returns the priced products by partition and offset."""
    def take(batch: DataFrame, batch_id: int) -> None:
        if path_exists(spark, f"{base}/messages/batch={batch_id}/_SUCCESS"):
            return
        batch = batch.where(F.col("topic").isin("products", "prices"))
        typed, quarantine = decode_feed_records(batch, keep=("timestamp",))
        write_batch(quarantine, f"{base}/quarantine", batch_id)
        typed = numbered(typed.where("NOT is_delete"), batch_id)
        write_batch(typed.select([c.split()[0] for c in MESSAGE.split(", ")[:-1]]), f"{base}/messages", batch_id)

    def read() -> None:
        run_until_caught_up(records, f"{base}/messages_checkpoint", take)

    read()
    messages = spark.readStream.schema(MESSAGE).parquet(f"{base}/messages")
    products = messages.where("topic = 'products'").select("product_id", "name", "created_at", "seq")
    prices = messages.where("topic = 'prices'").select("product_id", "amount", "created_at", "seq")
    known = spark.read.schema(MESSAGE).parquet(f"{base}/messages").where("topic = 'prices'")

    def stopped() -> bool:
        read()
        return stop()

    rows = run_enrichment(spark, products, prices, base, hot_keys=hot_products(known), on_orphan=on_orphan,
                          stop=stopped if stop else None, **outputs)
    known = spark.read.schema(MESSAGE).parquet(f"{base}/messages").where("topic = 'prices'")
    return known.select("partition", "offset", "seq").join(rows, "seq").drop("seq")


def topic_enrichment_stream(spark: SparkSession, tables_dir: str, run_id: str | None = None, on_orphan: str = "keep",
                            stop: Callable[[], bool] | None = None, max_files: int | None = None, **outputs) -> DataFrame:
    """The main job on raw messages of the topics ``products`` and ``prices``: each
    price with the product known when it arrived (see :func:`enrich_topics`)."""
    base = job_dir(spark, "topic_enrichment_stream", run_id)
    return enrich_topics(spark, stream_table(spark, tables_dir, "feed_records", max_files), base, on_orphan, stop, **outputs)
