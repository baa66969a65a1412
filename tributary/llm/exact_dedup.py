"""Exact deduplication of a growing document table with keyed streaming state.

Two streams run until they have caught up with the table, and continue where
they stopped when the same ``run_id`` is given again:

1. each new document is reduced to a digest of its normalised text, its id and
   a locator (file and row) of its content;
2. the digests update a state store on disk (RocksDB) that holds, for every
   text ever seen and without expiry, the smallest document id, the locator of
   that document and the number of copies.

A digest seen twice is only a candidate: the full texts behind it are then
compared byte for byte. Everything runs in built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.config import configure, job_dir

# How much new input one micro-batch takes.
BATCH_BYTES = 256 << 30
# An open state store reserves 4 MB of disk, however little it holds. With one large
# micro-batch at a time, a store that is closed at once costs nothing to open again.
UNLOAD = "spark.sql.streaming.stateStore.unloadOnCommit"


def normalised(text: Column) -> Column:
    """Runs of ASCII white space become one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _run(stream: DataFrame, checkpoint: str, mode: str, **sink: str) -> None:
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.format(sink.pop("format")).options(**sink)
    session, before = stream.sparkSession, stream.sparkSession.conf.get(UNLOAD)
    session.conf.set(UNLOAD, "true")
    try:
        writer.trigger(availableNow=True).start().awaitTermination()
    finally:
        session.conf.set(UNLOAD, before)


def deduplicate(spark: SparkSession, path: str, run_id: str | None = None) -> DataFrame:
    """One row per row of the document table at ``path`` (a parquet file or a
    folder of them, with ``doc_id`` and ``text``; other columns are ignored):

    doc_id, keep_id (smallest doc_id with an equal text), group_size, kept,
    text_sha256 (of the normalised text).

    A null text equals an empty one. Of rows that share both text and doc_id,
    the first by file and row is kept; a null doc_id sorts first. An empty
    table gives no rows. Should two different texts ever share a digest, the
    query fails rather than drop one of them."""
    configure(spark)
    home = job_dir(spark, "exact_dedup", run_id)
    # The bracket makes the path a pattern, which a stream accepts for a single
    # file as well as for a folder.
    pattern = f"{path[:-1]}[{path[-1]}]"
    table = spark.read.parquet(path)
    arriving = (spark.readStream.schema(table.select("doc_id", "text").schema)
                .option("maxBytesPerTrigger", BATCH_BYTES).parquet(pattern))
    digests = arriving.select(
        "doc_id", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"),
        F.sha2(normalised(F.col("text")), 256).alias("text_sha256"))
    _run(digests, f"{home}/digests-checkpoint", "append", format="parquet", path=f"{home}/digests")

    seen = spark.readStream.schema(digests.schema).parquet(f"{home}/digests")
    state = seen.groupBy("text_sha256").agg(F.min(F.struct("doc_id", "file", "row")).alias("first"),
                                            F.count(F.lit(1)).alias("copies"))
    _run(state, f"{home}/state", "update", format="noop")

    rows = spark.read.schema(digests.schema).parquet(f"{home}/digests")
    entries = spark.read.format("statestore").load(f"{home}/state").select("key.*", "value.*")
    entries = entries.toDF("text_sha256", "first", "group_size")
    return _resolve(rows, entries, table)


def _resolve(rows: DataFrame, entries: DataFrame, table: DataFrame) -> DataFrame:
    """Join every row to the state entry of its text, after comparing the full
    texts of entries with more than one row."""
    hits = rows.join(entries.where("group_size > 1").select("text_sha256"), "text_sha256", "left_semi")
    content = table.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"), "text")
    compared = (content.join(hits.select("file", "row", "text_sha256"), ["file", "row"])
                .withColumn("text", normalised(F.col("text")))
                .groupBy("text_sha256").agg((F.min("text") == F.max("text")).alias("same")))
    groups = entries.join(compared, "text_sha256", "left")
    same = F.coalesce("same", F.col("group_size") == 1)
    keep = F.when(same, F.col("first.doc_id")).otherwise(
        F.raise_error(F.concat(F.lit("different texts share the digest "), "text_sha256")))
    return rows.join(groups, "text_sha256").select(
        "doc_id", keep.alias("keep_id"), "group_size",
        ((F.col("file") == F.col("first.file")) & (F.col("row") == F.col("first.row"))).alias("kept"), "text_sha256")


def deduplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates in the ``documents`` table."""
    return deduplicate(spark, f"{tables_dir.rstrip('/')}/documents.parquet")
