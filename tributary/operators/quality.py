"""Data quality reports over the typed feeds, and the arrival-order scans
behind watermarks and lateness.

"The largest event time among rows that arrived earlier" is a prefix maximum
over the whole feed in arrival (``seq``) order.  A window without a partition
would run it in one task; instead rows are cut into ``n_chunks`` ranges of
``seq`` at approximate quantiles, each chunk is scanned in its own task, and
each chunk starts from the maximum of all earlier chunks (a table of
``n_chunks`` rows per feed, broadcast with that proven bound).
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.columns import utc_day

FEED_STRING_COLUMNS = {
    "products": ["product_id", "name"],
    "prices": ["product_id"],
    "tax_rates": ["country_code"],
    "purchase_requests": ["product_id", "country_code"],
}


def with_chunks(df: DataFrame, order: str = "seq", n_chunks: int = 64, rel_error: float = 0.001) -> DataFrame:
    """Add ``_chunk``: the index of ``order``'s range among ``n_chunks``
    ranges cut at approximate quantiles (one sketch pass over the data; only
    the ``n_chunks - 1`` cut points reach the driver).  Chunks are monotone in
    ``order``."""
    probs = [i / n_chunks for i in range(1, n_chunks)]
    cuts = df.approxQuantile(order, probs, rel_error) if n_chunks > 1 else []
    splits = sorted(set(float(c) for c in cuts if c is not None))
    splits = [float("-inf"), *splits, float("inf")]
    b = Bucketizer(splits=splits, inputCol="_order_d", outputCol="_chunk_d")
    out = b.transform(df.withColumn("_order_d", F.col(order).cast("double")))
    return out.withColumn("_chunk", F.col("_chunk_d").cast("int")).drop("_order_d", "_chunk_d")


def max_before(df: DataFrame, value: str, parts: list[str], order: str = "seq", n_chunks: int = 64,
               name: str = "max_before") -> DataFrame:
    """Add ``name``: the largest ``value`` among rows of the same ``parts``
    with a smaller ``order`` (null for the first).  Exact copies (same
    ``order``) count once and are returned once."""
    c = with_chunks(df, order, n_chunks)
    chunk_max = c.groupBy(*parts, "_chunk").agg(F.max(value).alias("_cmax"))
    wc = Window.partitionBy(*parts).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunk_max.select(*parts, "_chunk", F.max("_cmax").over(wc).alias("_carry"))
    w = Window.partitionBy(*parts, "_chunk").orderBy(order)
    inner = F.max(value).over(w.rowsBetween(Window.unboundedPreceding, -1))
    c = c.withColumn("_inner", inner).withColumn("_prev_order", F.lag(order).over(w))
    c = c.where(F.col("_prev_order").isNull() | (F.col("_prev_order") != F.col(order)))
    c = c.join(F.broadcast(carry), [*parts, "_chunk"], "left")
    return c.withColumn(name, F.greatest("_carry", "_inner")).drop("_chunk", "_inner", "_prev_order", "_carry")


def watermark_flags(prices: DataFrame, delay_ms: int = 5000, n_chunks: int = 64) -> DataFrame:
    """Each price with the watermark in force when it arrived and whether it
    was behind it."""
    p = prices.where(F.col("created_at").isNotNull()).select("seq", "created_at")
    m = max_before(p, "created_at", [], n_chunks=n_chunks)
    wm = F.col("max_before") - F.lit(delay_ms)
    return m.select(
        "seq", F.timestamp_millis("created_at").alias("event_time"), F.timestamp_millis(wm).alias("watermark"),
        F.coalesce(F.col("created_at") < wm, F.lit(False)).alias("is_late"))


def late_rows(feeds: dict[str, DataFrame], delay_ms: int = 5000, n_chunks: int = 64) -> DataFrame:
    """Per feed and UTC day: rows, rows behind the watermark at arrival and the
    worst lateness."""
    union = reduce(DataFrame.unionByName, [
        df.where(F.col("created_at").isNotNull()).select(F.lit(name).alias("feed"), "seq", "created_at")
        for name, df in feeds.items()])
    m = max_before(union, "created_at", ["feed"], n_chunks=n_chunks)
    late = F.col("created_at") < F.col("max_before") - F.lit(delay_ms)
    lateness = F.when(late, F.col("max_before") - F.col("created_at"))
    return m.groupBy("feed", utc_day("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(lateness).alias("n_late"), F.max(lateness).alias("max_lateness_ms"))


def redeliveries(feeds: dict[str, DataFrame]) -> DataFrame:
    """Records (feed, seq) delivered more than once, with their copy count."""
    union = reduce(DataFrame.unionByName, [df.select(F.lit(n).alias("feed"), "seq") for n, df in feeds.items()])
    g = union.groupBy("feed", "seq").agg(F.count(F.lit(1)).alias("copies"))
    return g.where(F.col("copies") > 1)


def key_skew(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per product-keyed feed: distinct rows, keys, the busiest key and its share."""
    union = reduce(DataFrame.unionByName, [
        df.where(F.col("product_id").isNotNull()).select(F.lit(n).alias("feed"), "product_id", "seq")
        for n, df in feeds.items()])
    per_key = union.dropDuplicates(["feed", "seq"]).groupBy("feed", "product_id").agg(F.count(F.lit(1)).alias("_c"))
    # Busiest key: largest count, then smallest id -> smallest (-count, id).
    g = per_key.groupBy("feed").agg(
        F.sum("_c").alias("n_rows"), F.count(F.lit(1)).alias("n_keys"),
        F.min(F.struct((-F.col("_c")).alias("neg"), F.col("product_id").alias("id"))).alias("_top"))
    return g.select("feed", "n_rows", "n_keys", F.col("_top.id").alias("top_key"),
                    (-F.col("_top.neg") / F.col("n_rows")).alias("top_share"))


def quality_counts(feed: str, df: DataFrame) -> DataFrame:
    """Long-format check counts (feed, check, n) for one typed feed."""
    cols = [c for c in df.columns]
    distinct = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    checks = {"repeated": F.sum(F.col("_copies") - 1)}
    for c in cols:
        if c != "seq":
            checks[f"null_{c}"] = F.count_if(F.col(c).isNull())
    for c in FEED_STRING_COLUMNS[feed]:
        checks[f"padded_{c}"] = F.count_if(F.coalesce(F.col(c).rlike(r"^\s|\s$"), F.lit(False)))
    if feed in ("prices", "tax_rates"):
        checks["nonpositive_amount"] = F.count_if(F.coalesce(F.col("amount") <= 0, F.lit(False)))
    if feed in ("purchase_requests", "tax_rates"):
        checks["noncanonical_country"] = F.count_if(
            F.coalesce(~F.col("country_code").rlike("^[a-z]{3}$"), F.lit(False)))
    row = distinct.agg(*[F.coalesce(e, F.lit(0)).cast("long").alias(k) for k, e in checks.items()])
    long = row.unpivot([], list(checks), "check", "n")
    return long.select(F.lit(feed).alias("feed"), "check", "n")


def quality_report(feeds: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [quality_counts(n, df) for n, df in feeds.items()])

