"""Writing job results as stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.functions.columns import utc_day


def write_table(df: DataFrame, path: str, partition_by_day: str | None = None, mode: str = "errorifexists") -> None:
    """Write ``df`` as a parquet table; with ``partition_by_day`` naming an
    epoch-millisecond column, partitioned by its UTC day so later runs can
    rewrite or merge single days.  An existing table is left alone unless the
    caller chooses a ``mode`` such as ``"overwrite"`` or ``"append"``."""
    if partition_by_day:
        df = df.withColumn("day", utc_day(F.col(partition_by_day)))
        df.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)
    else:
        df.write.mode(mode).parquet(path)


def store_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new table and return the stored rows."""
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
