"""A day-partitioned table that a stream fills and that stays fast to read.

Each micro-batch adds a few small files to each day. A day with too many of them
is written again in larger ones. Nothing is replaced in place: a snapshot lists
which run's files are valid for each day, and readers take the last snapshot, so
they see every row once at any time. Replaced files stay until the next compaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.config import job_dir, shuffle_partitions
from tributary.functions.columns import utc_day
from tributary.sources.feeds import read_table_files, split_valid
from tributary.streaming.merge import made_once
from tributary.streaming.runner import path_exists, run_until_caught_up, write_batch

TARGET_BYTES = 128 << 20
# Micro-batches that fill a table from stored rows, and after how many it is compacted.
BATCHES, COMPACT_EVERY = 20, 5
STORED = "seq long, product_id string, amount double, created_at long, run int, day date"


class HistoryTable:
    """Prices by day below ``base``, keyed by seq.

    Micro-batch ``i`` writes run ``2 i`` and snapshot ``2 i``; a compaction after it
    has the number ``2 i + 1``. A run that no snapshot names is written again."""

    def __init__(self, spark: SparkSession, base: str, target_bytes: int = TARGET_BYTES):
        self.spark, self.base, self.target_bytes = spark, base, target_bytes
        self.made: set[int] = set()
        self.replaced: list[str] = []

    def _valid(self) -> list[tuple[int, str]]:
        """(run, day) of the files in the last snapshot: a few runs for each day."""
        path = f"{self.base}/snapshots"
        if not path_exists(self.spark, path):
            return []
        entries = self.spark.read.parquet(path)
        last = entries.agg(F.max("batch")).first()[0]
        return [(r["run"], r["day"]) for r in entries.where(F.col("batch") == last).collect()]

    def _folder(self, run: int, day: str) -> str:
        return f"{self.base}/data/run={run}/day={day}"

    def read(self, days: list[str] | None = None) -> DataFrame:
        """The rows written so far, each once; only those of ``days``, if given."""
        folders = [self._folder(run, day) for run, day in self._valid() if days is None or day in days]
        if not folders:
            return self.spark.createDataFrame([], STORED)
        return self.spark.read.schema(STORED).option("basePath", f"{self.base}/data").parquet(*folders)

    def _has(self, number: int) -> bool:
        return path_exists(self.spark, f"{self.base}/snapshots/batch={number}/_SUCCESS")

    def _publish(self, rows: DataFrame, number: int, valid: list[tuple[int, str]], *part: str) -> None:
        """Write a run, then a snapshot of it and of what else is ``valid``."""
        run = f"{self.base}/data/run={number}"
        rows.repartition("day", *part).drop(*part).write.mode("overwrite").partitionBy("day").parquet(run)
        self.made.add(number)
        days = [] if rows.isEmpty() else self.spark.read.parquet(run).select(F.col("day").cast("string")).distinct().collect()
        entries = self.spark.createDataFrame([*valid, *((number, r["day"]) for r in days)], "run int, day string")
        write_batch(entries.coalesce(1), f"{self.base}/snapshots", number)

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Insert rows whose seq the table lacks, once however often this is repeated."""
        if self._has(2 * batch_id):
            return
        rows = batch.dropDuplicates(["seq"]).withColumn("day", utc_day("created_at")).select(
            "seq", "product_id", "amount", "created_at", "day").checkpoint()
        # Copies share their time, so a row can only be in its own day.
        days = [str(r["day"]) for r in rows.select("day").distinct().collect()]
        new = rows.join(self.read(days).select("seq"), "seq", "left_anti")
        self._publish(new, 2 * batch_id, self._valid())

    def files(self) -> DataFrame:
        """day, n_files and n_bytes of the files that readers open."""
        files = self.read().select("day", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"))
        return files.distinct().groupBy("day").agg(F.count(F.lit(1)).alias("n_files"), F.sum("size").alias("n_bytes"))

    def compact(self, batch_id: int) -> None:
        """Rewrite the days that have more files than their size calls for."""
        number, valid = 2 * batch_id + 1, self._valid()
        if self._has(number) or not valid:
            return
        size = F.col("n_bytes") / self.target_bytes
        crowded = self.files().where(F.col("n_files") > 1 + 2 * size).select(
            F.col("day").cast("string"), F.greatest(F.lit(1), F.floor(size)).cast("int").alias("parts")).collect()
        if not crowded:
            return
        days = [r["day"] for r in crowded]
        parts = self.spark.createDataFrame(crowded, "day string, parts int").select(F.col("day").cast("date"), "parts")
        rows = self.read(days).drop("run").join(F.broadcast(parts), "day").withColumn("part", F.pmod(F.hash("seq"), "parts")).drop("parts")
        self._publish(rows, number, [(run, day) for run, day in valid if day not in days], "part")
        self._remove(self.replaced)
        self.replaced = [self._folder(run, day) for run, day in valid if day in days and run in self.made]

    def _remove(self, folders: list[str]) -> None:
        """Delete folders that this object wrote and that the last two snapshots lack."""
        for folder in folders:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def price_history_compaction(spark: SparkSession, tables_dir: str, target_bytes: int = TARGET_BYTES,
                             run_id: str | None = None) -> DataFrame:
    """Fill a price history in many micro-batches, compacting it on the way, and
    report for each day: n_rows, first_seq, last_seq, n_files, n_bytes."""
    base = job_dir(spark, "price_history_compaction", run_id)
    files = max(BATCHES, shuffle_partitions(spark))
    prices = made_once(spark, f"{base}/arrived", lambda: split_valid(
        read_table_files(spark, tables_dir, "prices"), "prices")[0].repartition(files))
    table = HistoryTable(spark, f"{base}/table", target_bytes)
    last = -1

    def sink(batch: DataFrame, batch_id: int) -> None:
        nonlocal last
        last = batch_id
        table.add(batch, batch_id)
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            table.compact(batch_id)

    stream = spark.readStream.schema(prices.schema).option("maxFilesPerTrigger", files // BATCHES).parquet(f"{base}/arrived")
    run_until_caught_up(stream, f"{base}/checkpoint", sink)
    if last >= 0:
        table.compact(last)
    rows = table.read().groupBy("day").agg(F.count(F.lit(1)).alias("n_rows"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
    return rows.join(table.files(), "day")


# Reference SQL for the part of the report that doesn't depend on files.
PRICE_HISTORY_DAYS_SQL = """
SELECT CAST(make_timestamp(created_at * 1000) AS DATE) AS day, count(DISTINCT seq) AS n_rows, min(seq) AS first_seq,
       max(seq) AS last_seq
FROM prices WHERE product_id IS NOT NULL AND amount IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL
"""
