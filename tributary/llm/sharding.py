"""Sharding by rendezvous hashing.

Each record draws one hash per shard and goes to the shard with the lowest
weighted cost. A record's place depends only on its key and the shard list, so
an added shard takes records only into itself, and each shard receives a share
of keys in proportion to its weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.common import read_table, unit_hash

SHARDS = 8
# Rows that one task numbers at a time within a shard.
ROWS_PER_BLOCK = 16_384


def rendezvous(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0-based) of ``key`` among shards with the given weights.

    All null keys share one shard."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    costs = [F.struct((-F.log(unit_hash(key, F.lit(i))) / F.lit(float(w))).alias("cost"), F.lit(i).alias("shard"))
             for i, w in enumerate(weights)]
    return (F.least(*costs) if len(costs) > 1 else costs[0])["shard"]


def shard_documents(docs: DataFrame, weights: Sequence[float] = (1.0,) * SHARDS) -> DataFrame:
    """Place every row of ``docs`` (doc_id, text; other columns are ignored).

    Returns doc_id, size (UTF-8 bytes of the text plus 1; a null text has
    none), text_crc32, law (``key``: doc_id and the shard list decide), shard,
    slot (the row's gapless position in its shard) and grown_shard (the shard
    were there one more of mean weight). Rows with equal doc_id share a shard
    and have slots of their own. An empty table gives no rows."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"))
    blocks = rows.count() // ROWS_PER_BLOCK + 1
    grown = [*weights, sum(weights) / len(weights)]
    rows = rows.select(
        "*", F.lit("key").alias("law"), rendezvous(F.col("doc_id"), weights).alias("shard"),
        rendezvous(F.col("doc_id"), grown).alias("grown_shard"),
        F.pmod(F.xxhash64("text_crc32", "doc_id", "size"), F.lit(blocks)).alias("block"))
    # A shard is numbered block by block: the counts of its earlier blocks are
    # added to the position within the block.
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("n"))
              .select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    within = Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32", "size")
    return (rows.withColumn("position", F.row_number().over(within) - 1).join(starts, ["shard", "block"])
            .select("doc_id", "size", "text_crc32", "law", "shard",
                    (F.col("start") + F.col("position")).alias("slot"), "grown_shard"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table over eight equal shards."""
    return shard_documents(read_table(spark, tables_dir, "documents"))
