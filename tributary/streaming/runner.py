"""Running streaming jobs to a stored table.

A job's output goes to ``<table>/batch=<id>`` folders written with overwrite,
so a micro-batch that Spark retries after a failure rewrites the same folder
instead of adding a second copy; together with the checkpoint this gives
exactly-once output from an at-least-once ``foreachBatch``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def run_until_caught_up(stream: DataFrame, checkpoint: str, batch_fn: Callable[[DataFrame, int], None] | None = None,
                        sink_path: str | None = None, output_mode: str = "append") -> None:
    """Process everything available now, then stop.  Restarting with the same
    checkpoint continues where the last run stopped."""
    w = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if batch_fn is not None:
        w = w.foreachBatch(batch_fn)
    else:
        w = w.format("parquet").option("path", sink_path)
    q = w.trigger(availableNow=True).start()
    q.awaitTermination()
    exc = q.exception()
    if exc is not None:
        raise RuntimeError(f"streaming job failed: {exc}")


def start_live(stream: DataFrame, checkpoint: str, batch_fn: Callable[[DataFrame, int], None], every_s: int) -> StreamingQuery:
    """Process input as it comes, in a micro-batch at most every ``every_s`` seconds."""
    w = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(batch_fn)
    return w.trigger(processingTime=f"{every_s} seconds").start()


def stop_live(query: StreamingQuery) -> None:
    """Finish what has arrived, then stop; fails if the query has failed."""
    if query.isActive:
        query.processAllAvailable()
        query.stop()
    query.awaitTermination()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through the ordinary reader: resolving a
    text source lists the path and reports a missing one."""
    try:
        spark.read.text(path)
        return True
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return False
        raise


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Idempotent per-batch output folder."""
    df.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")


def read_batches(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """All batch folders of a table as one DataFrame (empty if none yet)."""
    try:
        df = spark.read.parquet(table)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
