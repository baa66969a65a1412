"""Jobs leave their output below the checkpoint folder when no path is given."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from tributary.config import job_dir
from tributary.plans import enrichment, forecast, metrics, outputs


def test_rejected_metric_lines_are_counted_by_reason(spark, sf001):
    run_id = f"q{time.time_ns()}"
    metrics.metric_log_parse(spark, sf001, run_id=run_id)
    counts = spark.read.parquet(f"{job_dir(spark, 'metric_log_parse', run_id)}/quarantine_counts")
    want = metrics.metric_log_quarantine(spark, sf001).groupBy("reason").count()
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, want.collect()))


def test_priced_products_reach_topic_and_metrics(spark, sf001):
    run_id = f"p{time.time_ns()}"
    records = outputs.priced_products_topic(spark, sf001, run_id=run_id).count()
    points = metrics.priced_product_metrics(spark, sf001, run_id=run_id).count()
    lines = spark.read.text(f"{job_dir(spark, 'priced_product_metrics', run_id)}/lines").count()
    priced = enrichment.priced_products_batch(spark, sf001)
    assert records == priced.count()
    # Rows without a name or an amount have no metric point.
    assert 0 < points == lines == priced.where("name IS NOT NULL AND amount IS NOT NULL").count()


def test_demand_forecast_has_every_hour(spark, sf001):
    hours = forecast.demand_forecast(spark, sf001).groupBy("country_code").agg(F.countDistinct("hour_start").alias("n"))
    assert {r["n"] for r in hours.collect()} == {24}
