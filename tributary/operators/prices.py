"""Price analytics per product: moves, candles, moving averages, EWMA,
statistics, outliers and activity sessions.

Per-product ordered computations run per ``(product, time bucket)`` so that a
product holding a large share of all prices is spread over many tasks (see
:mod:`tributary.operators.temporal`).  Aggregations use map-side partial
aggregation.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions.columns import MS_PER_DAY, MS_PER_HOUR, floor_to, utc_day
from tributary.operators.temporal import DEFAULT_BUCKET_MS, asof_join, neighbour


def price_changes(prices: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Each price compared with the previous price of its product in
    (created_at, seq) order.  The first price of a product gives no row."""
    p = neighbour(prices.select("product_id", "amount", "created_at", "seq"), "product_id", ["amount"],
                  bucket_ms=bucket_ms, name="_prev")
    p = p.where(F.col("_prev").isNotNull())
    prev = F.col("_prev.amount")
    change = F.col("amount") - prev
    return p.select(
        "seq", "product_id", "created_at", prev.alias("prev_amount"), "amount", change.alias("change"),
        F.when(prev != 0, change / prev * 100).alias("pct_change"),
    )


def candles(prices: DataFrame, unit_ms: int, start_name: str) -> DataFrame:
    """Open, high, low, close and count per product and time unit.  Open and
    close are the first and last price by (created_at, seq)."""
    order = F.struct("created_at", "seq")
    return prices.groupBy("product_id", F.timestamp_millis(floor_to("created_at", unit_ms)).alias(start_name)).agg(
        F.min_by("amount", order).alias("open"), F.max("amount").alias("high"),
        F.min("amount").alias("low"), F.max_by("amount", order).alias("close"),
        F.count(F.lit(1)).alias("n"),
    )


def moving_average(prices: DataFrame, window_ms: int = MS_PER_HOUR) -> DataFrame:
    """Trailing mean and count of the product's prices with created_at in
    ``(t - window_ms, t]`` at each price.

    Rows are bucketed by ``window_ms``; each row is also copied into the next
    bucket, so every window lies inside one (product, bucket) partition and no
    task holds more than two buckets of one product. A window is the end of one
    bucket and the start of the next. Both are running sums, one from the latest
    row back and one forwards, so a row costs the same however many prices its
    window holds."""
    b = (floor_to("created_at", window_ms) / F.lit(window_ms)).cast("long")
    own = prices.select("product_id", "amount", "seq", F.col("created_at").alias("_t"), b.alias("_b"), F.lit(True).alias("_own"))
    # A copied row is outside the window from ``_t`` on.
    before = prices.select("product_id", "amount", F.lit(None).cast("long").alias("seq"), (F.col("created_at") + window_ms).alias("_t"),
                           (b + 1).alias("_b"), F.lit(False).alias("_own"))
    bucket = Window.partitionBy("product_id", "_b")
    back = bucket.orderBy(F.desc("_t"), F.desc("_own")).rowsBetween(Window.unboundedPreceding, 0)
    forwards = bucket.orderBy("_t").rangeBetween(Window.unboundedPreceding, 0)
    earlier, own_amount = F.when(~F.col("_own"), F.col("amount")), F.when(F.col("_own"), F.col("amount"))
    out = own.unionByName(before).select(
        "*", F.sum(earlier).over(back).alias("_sum_before"), F.count(earlier).over(back).alias("_n_before"),
        F.sum(own_amount).over(forwards).alias("_sum"), F.count(own_amount).over(forwards).alias("_n")).where("_own")
    n = F.col("_n_before") + F.col("_n")
    total = F.coalesce("_sum_before", F.lit(0.0)) + F.col("_sum")
    return out.select("seq", "product_id", F.col("_t").alias("created_at"), "amount", (total / n).alias("avg_1h"), n.alias("n_1h"))


def daily_stats(prices: DataFrame) -> DataFrame:
    return prices.groupBy("product_id", utc_day("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.min("amount").alias("min_amount"), F.max("amount").alias("max_amount"),
        F.avg("amount").alias("mean_amount"), F.stddev_samp("amount").alias("stddev_amount"),
    )


def outliers(prices: DataFrame, k: float = 4.0, min_prices: int = 10) -> DataFrame:
    """Prices more than ``k`` sample standard deviations from their product's
    mean (products with at least ``min_prices`` prices and a positive sd).

    The statistics have one row per product; AQE broadcasts them once their
    measured size is small and splits the hot product's partition otherwise."""
    stats = prices.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("amount").alias("mean_amount"), F.stddev_samp("amount").alias("sd_amount"))
    stats = stats.where((F.col("_n") >= min_prices) & (F.col("sd_amount") > 0)).drop("_n")
    j = prices.join(stats, "product_id")
    j = j.where(F.abs(F.col("amount") - F.col("mean_amount")) > F.lit(k) * F.col("sd_amount"))
    return j.select("seq", "product_id", "created_at", "amount", "mean_amount", "sd_amount",
                    ((F.col("amount") - F.col("mean_amount")) / F.col("sd_amount")).alias("z"))


def update_sessions(prices: DataFrame, gap_ms: int = 1_800_000, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Sessions of price activity per product: a price less than ``gap_ms``
    after the previous one continues the session.

    Built from skew-safe pieces rather than one window per product: the
    bucketed previous-row scan marks session starts, the bucketed as-of join
    gives every price the latest start at or before it, and the per-session
    aggregate combines map side.  Copies of a row count once."""
    p = prices.select("product_id", "amount", "created_at", "seq")
    nb = neighbour(p, "product_id", [], bucket_ms=bucket_ms, name="_prev")
    starts = nb.where(F.col("_prev").isNull() | (F.col("created_at") - F.col("_prev.created_at") >= gap_ms))
    starts = starts.select("product_id", F.col("created_at").alias("start"), "created_at", "seq")
    rows = nb.select("product_id", "amount", "created_at", "seq")
    j = asof_join(rows, starts, "product_id", ["start"], bucket_ms=bucket_ms)
    return j.groupBy("product_id", F.col("_dim.start").alias("session_start")).agg(
        F.max("created_at").alias("session_end"), F.count(F.lit(1)).alias("n"),
        F.min("amount").alias("min_amount"), F.max("amount").alias("max_amount"))


# Exponentially weighted moving average -------------------------------------
#
# y_0 = x_0, y_i = a * x_i + (1 - a) * y_(i-1) is linear in the starting value,
# so a bucket of n prices maps a start value E to (1 - a)^n * E + B, where B is
# the bucket's result when started from 0.  Buckets are summarised in
# parallel, the starting value of each bucket is found by a scan over the
# (few) bucket summaries of a product, and a final parallel pass per bucket
# computes every row.

_ROWS = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("product_id", T.StringType()),
    T.StructField("created_at", T.LongType()), T.StructField("amount", T.DoubleType()),
    T.StructField("_b", T.LongType()), T.StructField("_i", T.LongType()), T.StructField("_z", T.DoubleType()),
])
_START = T.StructType([
    T.StructField("product_id", T.StringType()), T.StructField("_b", T.LongType()),
    T.StructField("start", T.DoubleType()),
])


def _sorted_groups(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Co-locate each group and sort it, so one Python pass per partition can
    walk the groups in order (no per-group pandas frames)."""
    return df.repartition(*keys).sortWithinPartitions(*keys, *order)


def _from_zero(alpha: float):
    """Per row: its index in its bucket and the bucket's recurrence started
    from 0, in one pass over rows sorted by bucket and time."""
    keep = 1.0 - alpha

    def run(batches):
        key, i, z = None, 0, 0.0
        for pdf in batches:
            idx, zs = [], []
            for pid, b, x in zip(pdf["product_id"].tolist(), pdf["_b"].tolist(), pdf["amount"].tolist()):
                if (pid, b) != key:
                    key, i, z = (pid, b), 0, 0.0
                z = alpha * x + keep * z
                idx.append(i)
                zs.append(z)
                i += 1
            yield pdf.assign(_i=idx, _z=zs)[_ROWS.fieldNames()]
    return run


def _starts(alpha: float):
    keep = 1.0 - alpha

    def run(batches):
        pid_seen, value = None, None
        for pdf in batches:
            out = []
            for pid, b, n, z, first in zip(pdf["product_id"].tolist(), pdf["_b"].tolist(), pdf["n"].tolist(),
                                           pdf["from_zero"].tolist(), pdf["first_amount"].tolist()):
                if pid != pid_seen:
                    pid_seen, value = pid, first
                out.append((pid, b, value))
                value = keep ** n * value + z
            yield pd.DataFrame(out, columns=_START.fieldNames())
    return run


def ewma(prices: DataFrame, alpha: float = 0.2, bucket_ms: int = MS_PER_DAY) -> DataFrame:
    """EWMA of each product's price at every price, in (created_at, seq) order.

    One Python pass over rows sorted by Spark gives each row its in-bucket
    value started from 0 (``z``) and index ``i``; bucket summaries are plain
    aggregates of that; a scan over a product's bucket summaries (bounded by
    its number of buckets) gives each bucket's start value ``E``; then, by
    linearity, ``ewma = z + (1 - alpha)^(i + 1) * E`` in the JVM."""
    if not 0 < alpha <= 1:
        raise ValueError("alpha must lie in (0, 1]")
    p = prices.select("seq", "product_id", "created_at", "amount").withColumn(
        "_b", (floor_to("created_at", bucket_ms) / F.lit(bucket_ms)).cast("long"))
    rows = _sorted_groups(p, ["product_id", "_b"], ["created_at", "seq"]).mapInPandas(_from_zero(alpha), _ROWS)
    summary = rows.groupBy("product_id", "_b").agg(
        (F.max("_i") + 1).alias("n"), F.max_by("_z", "_i").alias("from_zero"),
        F.min_by("amount", "_i").alias("first_amount"))
    start = _sorted_groups(summary, ["product_id"], ["_b"]).mapInPandas(
        _starts(alpha), _START)
    j = rows.join(start, ["product_id", "_b"])
    value = F.col("_z") + F.pow(F.lit(1.0 - alpha), F.col("_i") + 1) * F.col("start")
    return j.select("seq", "product_id", "created_at", "amount", value.alias("ewma"))


def hourly_candles(prices: DataFrame) -> DataFrame:
    return candles(prices, MS_PER_HOUR, "hour_start")

