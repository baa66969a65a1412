"""Mixing corpus sources to target weights by Poisson replication.

Every document is repeated a Poisson-distributed number of times whose mean is
the repetition rate of its source. The draw inverts the distribution at a hash
of the document, so a rerun or a retried task repeats it exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import read_table, stored, unit_hash

SEED = 17
# Share of a source grows as its size to this power: below 1 lifts small sources.
SMOOTHING = 0.7
# Rates above this are drawn as a sum of several smaller Poisson variables,
# whose distributions don't underflow.
LARGEST_RATE = 32.0


def _distributions(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add to each source the number of draws and P(count <= k), k = 0, 1, ..."""
    for frame in frames:
        draws, tables = [], []
        for rate in frame["rate"]:
            parts = max(1, math.ceil(rate / LARGEST_RATE))
            mean = rate / parts
            term = total = math.exp(-mean)
            table = [total]
            while mean > 0 and (len(table) <= mean or term > 1e-18):
                term *= mean / len(table)
                total += term
                table.append(total)
            draws.append(parts)
            tables.append(table)
        yield frame.assign(draws=draws, at_most=tables)


def repetition_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, size: float = 1.0) -> DataFrame:
    """source, rate: how often a document of each source is repeated on average,
    so that sources reach their weights in an output of ``size`` times the input.

    Without ``weights``, a source's weight is its row count to the power
    ``SMOOTHING``. A source that ``weights`` doesn't name has weight 0."""
    counts = docs.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    if weights is None:
        weighed = counts.withColumn("weight", F.pow("n", F.lit(SMOOTHING)))
    else:
        given = docs.sparkSession.createDataFrame([(k, float(v)) for k, v in weights.items()], "name string, weight double")
        weighed = (counts.join(given, F.col("source").eqNullSafe(F.col("name")), "left")
                   .select("source", "n", F.coalesce("weight", F.lit(0.0)).alias("weight")))
    weighed = stored(weighed, "mixing_sources")
    totals = weighed.agg(F.sum("n").alias("rows"), F.sum("weight").alias("weights"))
    rate = F.col("weight") / F.col("weights") * F.col("rows") * size / F.col("n")
    # ``totals`` is one row, so this join only adds two columns.
    return weighed.join(F.broadcast(totals), F.lit(True)).select("source", F.coalesce(rate, F.lit(0.0)).alias("rate"))


def mix(docs: DataFrame, weights: Mapping[str, float] | None = None, size: float = 1.0, seed: int = SEED) -> DataFrame:
    """``docs`` with each row repeated to meet its source's weight, in random order.

    Adds ``copy`` (1, 2, ... of a document; replaces an input column of that
    name). A null source is a source of its own; rows equal in doc_id and text
    are repeated equally often. Needs doc_id, text and source; an empty table
    gives no rows."""
    docs = docs.drop("copy")
    # The input's columns stay inside one struct, so none can clash with those added here.
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    rates = repetition_rates(docs, weights, size)
    tables = stored(rates.mapInPandas(_distributions, "source string, rate double, draws int, at_most array<double>"),
                    "mixing_rates")
    joined = rows.join(tables, F.col("row.source").eqNullSafe(F.col("source")))
    count = F.aggregate(
        F.sequence(F.lit(1), F.col("draws")), F.lit(0),
        lambda total, part: total + F.size(F.filter(
            "at_most", lambda p: p <= unit_hash(F.lit(seed), "row.doc_id", "row.text", part))))
    copies = joined.select("row", F.array_repeat(F.lit(0), count).alias("copies"))
    mixed = copies.select("row", F.posexplode("copies").alias("copy", "zero")).select("row", (F.col("copy") + 1).alias("copy"))
    # A random task for each copy and a random place within it.
    return (mixed.repartition(F.xxhash64(F.lit(seed), "row.doc_id", "copy"))
            .sortWithinPartitions(F.xxhash64("copy", "row.doc_id", F.lit(seed))).select("row.*", "copy"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table with its sources smoothed towards equal shares."""
    return mix(read_table(spark, tables_dir, "documents"))
