"""Moving the live enrichment to another number of partitions.

A stateful stream keeps the number of partitions of its first run. The job that
takes over starts a log of its own with what the old one knew: the product
versions, which prices were seen, and those that still wait. The old job is only
read, so it can go on if a move fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.config import job_dir
from tributary.sources.feeds import read_table_files, stream_table
from tributary.streaming.arrivals import PRICE_SIDE, ArrivalLog
from tributary.streaming.jobs import hot_products, run_enrichment
from tributary.streaming.merge import made_once
from tributary.streaming.runner import path_exists

PARTITIONS = "spark.sql.shuffle.partitions"


def known_rows(spark: SparkSession, base: str) -> DataFrame | None:
    """What the enrichment stopped at ``base`` knows, as rows for a new log; None if it
    never had any input."""
    commits = f"{base}/checkpoint/commits"
    if not path_exists(spark, commits) or spark.read.text(commits).isEmpty():
        return None
    waiting = (spark.read.format("statestore").option("stateVarName", "waiting").load(f"{base}/checkpoint")
               .select(F.inline("list_element.prices")).select(
                   F.lit(PRICE_SIDE).alias("side"), "product_id", F.lit(None).cast("string").alias("name"), "amount",
                   "created_at", "seq"))
    return ArrivalLog(spark, base).history().join(waiting.select("seq"), "seq", "left_anti").unionByName(waiting)


def enrichment_state_move(spark: SparkSession, tables_dir: str, cut_seq: int | None = None, n_partitions: int = 12,
                          run_id: str | None = None) -> DataFrame:
    """Enrich the prices up to ``cut_seq`` (the median by default) in one job, stop it,
    and go on with the later ones in a job of ``n_partitions`` partitions. Returns the
    priced products of both. Products known to the first job stay known, its waiting
    prices get their rows, and copies of its prices give none."""
    base = job_dir(spark, "enrichment_state_move", run_id)
    prices = read_table_files(spark, tables_dir, "prices")
    median = F.percentile_approx("seq", 0.5, 100_000)
    cut = made_once(spark, f"{base}/cut", lambda: prices.agg(
        F.coalesce(median if cut_seq is None else F.lit(cut_seq), F.lit(0)).cast("long").alias("seq"))).first()["seq"]

    def run(name: str, which: str, initial_rows: DataFrame | None = None) -> DataFrame:
        feeds = [stream_table(spark, tables_dir, feed).where(which) for feed in ("products", "prices")]
        return run_enrichment(spark, *feeds, f"{base}/{name}", initial_rows=initial_rows,
                              hot_keys=hot_products(prices.where(which)))

    before = run("before", f"seq <= {cut}")
    partitions = spark.conf.get(PARTITIONS)
    spark.conf.set(PARTITIONS, n_partitions)
    try:
        after = run("after", f"seq > {cut}", known_rows(spark, f"{base}/before"))
    finally:
        spark.conf.set(PARTITIONS, partitions)
    return before.unionByName(after)
