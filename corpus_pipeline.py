"""From raw documents to training shards.

Each stage takes all rows that the stage before kept, is written as Parquet and
read again by the next one, so a lost executor or a restart costs one stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.config import job_dir
from tributary.llm.common import read_table
from tributary.llm.decontamination import drop_contaminated
from tributary.llm.mixing import mix
from tributary.llm.quality import keep_good
from tributary.llm.sharding import shard_documents
from tributary.llm.simhash import drop_near_duplicates


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good(docs, read_table(spark, tables_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mixture(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated to meet the weights of their sources, in random order."""
    return mix(docs).drop("copy")


def shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The shard and slot of every document."""
    return shard_documents(docs)


STAGES = [
    ("quality classifier", quality),
    ("near duplicates", near_duplicates),
    ("benchmark leaks", benchmark_leaks),
    ("source mixture", mixture),
    ("shards", shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the last one's result."""
    home = job_dir(spark, "corpus_pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{home}/{number}")
        docs = spark.read.parquet(f"{home}/{number}")
    return docs
