"""Price analytics jobs over the validated price feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators import prices as ops
from tributary.sources import feeds


def _valid(spark: SparkSession, tables_dir: str, dedup: bool = True) -> DataFrame:
    return feeds.feed(spark, tables_dir, "prices", dedup=dedup, with_event_time=False)


def price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each price update against the product's previous price."""
    # Copies are removed inside the keyed scan, so no separate distinct.
    return ops.price_changes(_valid(spark, tables_dir, dedup=False))


def price_candles_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open, high, low, close and count per product and UTC hour."""
    return ops.hourly_candles(_valid(spark, tables_dir))


def price_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing one-hour mean price at each price update."""
    return ops.moving_average(_valid(spark, tables_dir))


def price_ewma(spark: SparkSession, tables_dir: str, alpha: float = 0.2) -> DataFrame:
    """Exponentially weighted moving average per product in event-time order."""
    return ops.ewma(_valid(spark, tables_dir), alpha)


def price_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, min, max, mean and sample standard deviation per product and day."""
    return ops.daily_stats(_valid(spark, tables_dir))


def price_outliers(spark: SparkSession, tables_dir: str, k: float = 4.0) -> DataFrame:
    """Prices more than ``k`` standard deviations from their product's mean."""
    return ops.outliers(_valid(spark, tables_dir), k)


def price_update_sessions(spark: SparkSession, tables_dir: str, gap_ms: int = 1_800_000) -> DataFrame:
    """Bursts of price activity per product, closed by ``gap_ms`` of silence."""
    # Copies are removed inside the keyed scans, so no separate distinct.
    return ops.update_sessions(_valid(spark, tables_dir, dedup=False), gap_ms)


def price_quantiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile price per product.

    Quantile sketches merge map side, so a hot product costs one sketch per
    map task in the shuffle; ``accuracy`` bounds the rank error at n/accuracy."""
    p = _valid(spark, tables_dir)
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    out = p.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("product_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def distinct_products_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct products priced per UTC day (HyperLogLog++)."""
    from tributary.functions.columns import utc_day
    p = _valid(spark, tables_dir)
    return p.groupBy(utc_day("created_at").alias("day")).agg(
        F.approx_count_distinct("product_id", rsd).alias("approx_products"))


def heavy_hitters_approx(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all price updates.

    Counts are combined map side, so the shuffle carries one row per product
    and map task; the threshold is applied to exact counts."""
    p = _valid(spark, tables_dir)
    total = p.select(F.count(F.lit(1))).scalar()
    counts = p.groupBy("product_id").agg(F.count(F.lit(1)).alias("est_count"))
    return counts.where(F.col("est_count") >= total * F.lit(share))


_PRICE_FEED = """(SELECT DISTINCT product_id, amount, created_at, seq FROM prices
WHERE product_id IS NOT NULL AND amount IS NOT NULL AND created_at IS NOT NULL)"""

PRICE_CHANGES_SQL = f"""
SELECT * FROM (
  SELECT seq, product_id, created_at, lag(amount) OVER w AS prev_amount, amount,
         amount - lag(amount) OVER w AS change,
         CASE WHEN lag(amount) OVER w <> 0 THEN (amount - lag(amount) OVER w) / lag(amount) OVER w * 100 END
           AS pct_change,
         row_number() OVER w AS rn
  FROM {_PRICE_FEED} WINDOW w AS (PARTITION BY product_id ORDER BY created_at, seq))
WHERE rn > 1
"""

PRICE_CANDLES_HOURLY_SQL = f"""
SELECT product_id, make_timestamp((created_at - created_at % 3600000) * 1000) AS hour_start,
       arg_min(amount, (created_at, seq)) AS open, max(amount) AS high, min(amount) AS low,
       arg_max(amount, (created_at, seq)) AS close, count(*) AS n
FROM {_PRICE_FEED} GROUP BY ALL
"""

PRICE_MOVING_AVERAGE_SQL = f"""
SELECT seq, product_id, created_at, amount,
       avg(amount) OVER w AS avg_1h, count(*) OVER w AS n_1h
FROM {_PRICE_FEED}
WINDOW w AS (PARTITION BY product_id ORDER BY created_at RANGE BETWEEN 3599999 PRECEDING AND CURRENT ROW)
"""

PRICE_EWMA_SQL = f"""
WITH RECURSIVE p AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY created_at, seq) AS rn FROM {_PRICE_FEED}),
e AS (
  SELECT seq, product_id, created_at, amount, rn, amount AS ewma FROM p WHERE rn = 1
  UNION ALL
  SELECT p.seq, p.product_id, p.created_at, p.amount, p.rn, 0.2 * p.amount + 0.8 * e.ewma
  FROM e JOIN p ON p.product_id = e.product_id AND p.rn = e.rn + 1)
SELECT seq, product_id, created_at, amount, ewma FROM e
"""

PRICE_DAILY_STATS_SQL = f"""
SELECT product_id, CAST(make_timestamp(created_at * 1000) AS DATE) AS day, count(*) AS n,
       min(amount) AS min_amount, max(amount) AS max_amount, avg(amount) AS mean_amount,
       stddev_samp(amount) AS stddev_amount
FROM {_PRICE_FEED} GROUP BY ALL
"""

PRICE_OUTLIERS_SQL = f"""
WITH s AS (SELECT product_id, avg(amount) AS mean_amount, stddev_samp(amount) AS sd_amount
           FROM {_PRICE_FEED} GROUP BY product_id HAVING count(*) >= 10 AND stddev_samp(amount) > 0)
SELECT p.seq, p.product_id, p.created_at, p.amount, s.mean_amount, s.sd_amount,
       (p.amount - s.mean_amount) / s.sd_amount AS z
FROM {_PRICE_FEED} p JOIN s USING (product_id)
WHERE abs(p.amount - s.mean_amount) > 4 * s.sd_amount
"""

PRICE_UPDATE_SESSIONS_SQL = f"""
WITH g AS (SELECT *, CASE WHEN created_at - lag(created_at) OVER w < 1800000 THEN 0 ELSE 1 END AS brk
           FROM {_PRICE_FEED} WINDOW w AS (PARTITION BY product_id ORDER BY created_at, seq)),
s AS (SELECT *, sum(brk) OVER (PARTITION BY product_id ORDER BY created_at, seq ROWS UNBOUNDED PRECEDING) AS sid
      FROM g)
SELECT product_id, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS n,
       min(amount) AS min_amount, max(amount) AS max_amount
FROM s GROUP BY product_id, sid
"""

HEAVY_HITTERS_APPROX_SQL = f"""
SELECT product_id, count(*) AS est_count FROM {_PRICE_FEED} GROUP BY product_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM {_PRICE_FEED})
"""
