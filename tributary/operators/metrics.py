"""Metric points: parsing plaintext lines, expanding metric sets, building
points from rows, and the time-series views over points.

A point is ``(path, value, epoch_s)``; its plaintext line is
``path value epoch_s``.  Everything here is built-in column expressions and
aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions.columns import epoch_seconds, sanitize_path, value_text

# A finite decimal number, exponent forms included ("19", "19.0", "1.9E7").
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# Epoch seconds: an integer of at most ten digits.
SECONDS_PATTERN = r"^[0-9]{1,10}$"


def parse_lines(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(points, quarantine).  A line is trimmed of surrounding white space,
    split on runs of white space and valid when it has exactly a path, a
    finite number and epoch seconds.  Quarantined lines keep their text and a
    reason.

    Each step is its own named column, and rows are kept by exploding a
    zero-or-one element array rather than by a filter: a filter on the
    computed reason would be pushed below the projections and run the split
    and the regular expressions once per reference instead of once per line."""
    trimmed = F.regexp_replace(F.col("line"), r"^\s+|\s+$", "")
    tokens = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"\s+"))
    t = log.select("*", tokens.alias("_tok"))
    t = t.select("*", F.size("_tok").alias("_n"), F.get("_tok", 0).alias("_path"),
                 F.get("_tok", 1).alias("_raw_value"), F.get("_tok", 2).alias("_raw_time"))
    t = t.select("*", F.when(F.col("_raw_value").rlike(NUMBER_PATTERN), F.col("_raw_value").cast("double"))
                 .alias("_value"), F.col("_raw_time").rlike(SECONDS_PATTERN).alias("_time_ok"))
    value = F.col("_value")
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    reason = (
        F.when(F.col("_n") == 0, "empty")
        .when(F.col("_n") != 3, "token_count")
        .when(~finite, "bad_value")
        .when(~F.col("_time_ok"), "bad_time")
    )
    t = t.withColumn("_reason", reason)
    point = F.struct(F.col("_path").alias("path"), value.alias("value"),
                     F.col("_raw_time").cast("long").alias("epoch_s"), "received_at", "sender")
    bad = F.struct("line", "received_at", "sender", F.col("_reason").alias("reason"))
    points = t.select(F.explode(F.when(F.col("_reason").isNull(), F.array(point))).alias("_p")).select("_p.*")
    quarantine = t.select(F.explode(F.when(F.col("_reason").isNotNull(), F.array(bad))).alias("_q")).select("_q.*")
    return points, quarantine


def quarantine_counts(quarantine: DataFrame) -> DataFrame:
    return quarantine.groupBy("reason").agg(F.count(F.lit(1)).alias("n"))


def expand_sets(batches: DataFrame) -> DataFrame:
    """One point per (batch, name).  Elements with a null name or value are
    skipped; a name repeated in one set keeps its last element.  The dedup
    runs inside each row with higher-order functions, so no shuffle."""
    m = F.filter("metrics", lambda x: x["name"].isNotNull() & x["value"].isNotNull())
    # Keep an element only if no later element of the set has the same name.
    last = F.filter(m, lambda x, i: ~F.exists(F.slice(m, i + 2, F.size(m)), lambda y: y["name"] == x["name"]))
    e = batches.select("batch_id", "sent_at", "epoch_s", F.explode(last).alias("_m"))
    seconds = F.coalesce(F.col("epoch_s"), F.floor(F.unix_micros("sent_at") / F.lit(1_000_000)).cast("long"))
    return e.select("batch_id", sanitize_path("_m.name", extra=".").alias("path"),
                    F.col("_m.value").alias("value"), seconds.alias("epoch_s"))


def row_points(df: DataFrame, prefix: str, name: str | Column, value: str = "amount",
               time: str = "created_at") -> DataFrame:
    """A point per row: path ``prefix.<name>`` (name sanitised), the value
    and the row's event time in whole seconds, plus its plaintext line."""
    name_col = F.col(name) if isinstance(name, str) else name
    path = F.concat(F.lit(prefix + "."), sanitize_path(name_col))
    out = df.select("*", path.alias("path"), F.col(value).alias("value"), epoch_seconds(time).alias("epoch_s"))
    return out.withColumn("line", F.concat_ws(" ", "path", value_text("value"), F.col("epoch_s").cast("string")))


def last_per_second(points: DataFrame) -> DataFrame:
    """One value per path and second: the one received last (ties: largest)."""
    g = points.groupBy("path", "epoch_s").agg(F.max(F.struct("received_at", "value")).alias("_p"))
    return g.select("path", "epoch_s", F.col("_p.value").alias("value"))


def rollup(per_second: DataFrame, unit_s: int = 60, start_name: str = "minute_start") -> DataFrame:
    start = F.timestamp_seconds(F.col("epoch_s") - F.pmod("epoch_s", F.lit(unit_s)))
    return per_second.groupBy("path", start.alias(start_name)).agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("avg_value"), F.min("value").alias("min_value"),
        F.max("value").alias("max_value"))


def latest(points: DataFrame) -> DataFrame:
    g = points.groupBy("path").agg(F.max(F.struct("epoch_s", "received_at", "value")).alias("_p"))
    return g.select("path", F.col("_p.value").alias("value"), F.col("_p.epoch_s").alias("epoch_s"),
                    F.col("_p.received_at").alias("received_at"))


def value_quantiles(points: DataFrame, accuracy: int = 10_000) -> DataFrame:
    start = F.timestamp_seconds(F.col("epoch_s") - F.pmod("epoch_s", F.lit(3600)))
    q = F.percentile_approx("value", [0.5, 0.99], accuracy)
    g = points.groupBy("path", start.alias("hour_start")).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select("path", "hour_start", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99"))
