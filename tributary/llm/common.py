"""Helpers shared by the corpus operators: reading tables, storing small
intermediate tables in the shared folder, and hashing to the unit interval."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.config import configure, job_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    The result survives lost executors, is computed once however often it is
    used, and has a known size, so Catalyst broadcasts it in a join only when
    it is below ``spark.sql.autoBroadcastJoinThreshold``."""
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def briefly_stored(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``stored`` for the body of a ``with`` statement: its files, which are new
    ones in a folder of their own, are deleted afterwards. Nothing that is read
    later may depend on them."""
    spark, path = df.sparkSession, job_dir(df.sparkSession, name)
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def no_old_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark drop the shuffle files of each stored table as soon as it is
    written, for jobs whose shuffles are together larger than the texts."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def unit_hash(*keys: Column | str) -> Column:
    """A double in the open interval (0, 1) that depends only on ``keys``."""
    bits = F.shiftrightunsigned(F.xxhash64(*keys), 12)
    return (bits.cast("double") + 0.5) / float(1 << 52)
