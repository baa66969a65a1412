"""Time ranges of equal row count for very busy keys.

Fixed days bound the work of one task only while no day of a key is busy.  For
keys above a row limit a quantile sketch of their times gives cuts between
ranges that hold about equally many rows, however they lie in time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.config import job_dir
from tributary.sinks.table import store_table

# Rows of a key that one task should hold, and ranges of one key at most.
RANGE_ROWS = 1_000_000
MAX_RANGES = 1024
# Cuts are searched in two steps: first every STEP-th one, then those after it.
STEP = 32


def busy_ranges(df: DataFrame, key: str, time: str = "created_at", rows: int = RANGE_ROWS) -> DataFrame | None:
    """For each key with more than ``rows`` rows: the sorted first times
    (``_starts``) of all its ranges but the first, and every STEP-th of them
    (``_heads``).  None if no key is that busy.

    Rows of one key and millisecond always share a range.  The table has at most
    one row per ``rows`` rows of ``df``; it is stored, so its size is known and
    Catalyst broadcasts it only while it is small."""
    spark = df.sparkSession
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > rows)
    busy = store_table(counts, job_dir(spark, "busy_keys"))
    if busy.isEmpty():
        return None
    shares = [i / MAX_RANGES for i in range(1, MAX_RANGES)]
    sketched = df.select(key, time).join(busy, key).groupBy(key).agg(
        F.max("_n").alias("_n"), F.percentile_approx(time, shares, 10 * MAX_RANGES).alias("_q"))
    ranges = F.least(F.lit(MAX_RANGES), F.ceil(F.col("_n") / rows))
    cuts = F.transform(F.sequence(F.lit(1).cast("long"), ranges - 1),
                       lambda i: F.get("_q", (F.floor(i * MAX_RANGES / ranges) - 1).cast("int")))
    starts = sketched.select(key, F.array_sort(F.array_distinct(cuts)).alias("_starts"))
    return store_table(starts.withColumn("_heads", F.filter("_starts", lambda _, i: i % STEP == 0)), job_dir(spark, "busy_ranges"))


def range_of(time: Column) -> Column:
    """The number of the range that holds ``time``, from ``_starts`` and
    ``_heads`` of the same row; rises with time."""
    head = F.size(F.filter("_heads", lambda start: start <= time))
    near = F.slice("_starts", (head - 1) * STEP + 1, STEP)
    return F.when(head == 0, 0).otherwise((head - 1) * STEP + F.size(F.filter(near, lambda start: start <= time))).cast("long")
