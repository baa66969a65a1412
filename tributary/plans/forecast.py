"""Forecasts from the feeds: a product's mean price for the rest of the
period, and hourly demand per country for the next day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.config import job_dir
from tributary.functions.columns import MS_PER_DAY, MS_PER_HOUR, floor_to
from tributary.sinks.table import write_table
from tributary.sources import feeds

CUTOFF_MS = 1750636800000  # 2025-06-23 00:00 UTC


def price_forecast(spark: SparkSession, tables_dir: str, cutoff_ms: int = CUTOFF_MS, recent: int = 50,
                   min_before: int = 50, min_after: int = 10) -> DataFrame:
    """Forecast each busy product's mean price after ``cutoff_ms`` as the mean
    of its last ``recent`` prices before the cutoff: a level estimate that
    averages out the noise a single last price carries.

    Only prices before the cutoff feed the forecast; the count after it only
    selects which products are reported.  The per-product top ``recent`` rows
    are cut within each map partition before the shuffle, so a hot product
    sends at most ``recent`` rows per task."""
    p = feeds.price_feed(spark, tables_dir)
    before = p.where(F.col("created_at") < F.lit(cutoff_ms))
    w = Window.partitionBy("product_id").orderBy(F.desc("created_at"), F.desc("seq"))
    last = before.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= recent)
    level = last.groupBy("product_id").agg(F.avg("amount").alias("forecast"))
    counts = p.groupBy("product_id").agg(
        F.count_if(F.col("created_at") < F.lit(cutoff_ms)).alias("_before"),
        F.count_if(F.col("created_at") >= F.lit(cutoff_ms)).alias("_after"))
    busy = counts.where((F.col("_before") >= min_before) & (F.col("_after") >= min_after)).select("product_id")
    return level.join(busy, "product_id")


def price_forecast_eval(spark: SparkSession, tables_dir: str, cutoff_ms: int = CUTOFF_MS,
                        path: str | None = None) -> DataFrame:
    """How far the price forecast was off for each product, beside the last price taken
    as the forecast: mean absolute errors over the prices since the cutoff. The rows
    are kept at ``path`` (by default below the checkpoint folder), once for each cutoff."""
    p = feeds.price_feed(spark, tables_dir)
    is_test = F.col("created_at") >= F.lit(cutoff_ms)
    last = p.where(~is_test).groupBy("product_id").agg(F.max_by("amount", F.struct("created_at", "seq")).alias("last_price"))
    told = price_forecast(spark, tables_dir, cutoff_ms).join(last, "product_id")
    rows = p.where(is_test).join(told, "product_id").groupBy("product_id", "forecast", "last_price").agg(
        F.count(F.lit(1)).alias("n_test"), F.avg("amount").alias("actual_mean"),
        F.avg(F.abs(F.col("amount") - F.col("forecast"))).alias("mae_forecast"),
        F.avg(F.abs(F.col("amount") - F.col("last_price"))).alias("mae_baseline"))
    table = f"{path or job_dir(spark, 'price_forecast_eval')}/cutoff={cutoff_ms}"
    write_table(rows.select(F.lit(cutoff_ms).cast("long").alias("cutoff_ms"), *rows.columns), table)
    return spark.read.parquet(table)


# Reference SQL for what doesn't depend on how prices are forecast.
PRICE_FORECAST_BASELINE_SQL = f"""
WITH p AS (SELECT DISTINCT product_id, amount, created_at, seq FROM prices
           WHERE product_id IS NOT NULL AND amount IS NOT NULL AND created_at IS NOT NULL),
b AS (SELECT product_id, arg_max(amount, (created_at, seq)) AS last_price, count(*) AS n FROM p
      WHERE created_at < {CUTOFF_MS} GROUP BY product_id)
SELECT product_id, last_price, count(*) AS n_test, avg(amount) AS actual_mean, avg(abs(amount - last_price)) AS mae_baseline
FROM p JOIN b USING (product_id) WHERE created_at >= {CUTOFF_MS} AND n >= 50
GROUP BY product_id, last_price HAVING count(*) >= 10
"""


def demand_forecast(spark: SparkSession, tables_dir: str, history_days: int = 7,
                    as_of_ms: int | None = None) -> DataFrame:
    """Hourly purchase requests per country for one day: for each hour of the
    day, the mean count of that hour over the ``history_days`` days before it
    (hours without requests count as zero).  The day forecast starts at
    ``as_of_ms`` (rounded down to a day), by default the day after the last
    request; only requests before it are used."""
    r = feeds.purchase_request_feed(spark, tables_dir)
    if as_of_ms is None:
        last_ms = r.select(F.max("created_at")).scalar()
        next_day = floor_to(F.lit(last_ms), MS_PER_DAY) + F.lit(MS_PER_DAY)
    else:
        next_day = floor_to(F.lit(as_of_ms), MS_PER_DAY)
    start = next_day - F.lit(history_days * MS_PER_DAY)
    recent = r.where((F.col("created_at") >= start) & (F.col("created_at") < next_day))
    hod = (F.pmod(F.col("created_at"), F.lit(MS_PER_DAY)) / F.lit(MS_PER_HOUR)).cast("int")
    counts = recent.groupBy("country_code").agg(F.array(*[F.count_if(hod == h) for h in range(24)]).alias("_counts"))
    return counts.select("country_code", F.posexplode("_counts").alias("_hour", "_n")).select(
        "country_code", F.timestamp_millis(next_day + F.col("_hour") * F.lit(MS_PER_HOUR)).alias("hour_start"),
        (F.col("_n") / F.lit(history_days)).alias("forecast_requests"))
