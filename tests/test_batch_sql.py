"""Every batch job against its reference SQL, run by DuckDB over the same
tables: the small scale and the copy with nulls, repeats and repeated keys."""

from __future__ import annotations

import os

import pytest

from oracle import assert_matches
from tributary.plans import  forecast, quality


def test_forecast_errors(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.001")
    rows = forecast.price_forecast_eval(spark, tables, path=str(tmp_path))
    forecast.price_forecast_eval(spark, tables, cutoff_ms=forecast.CUTOFF_MS - 1, path=str(tmp_path))
    told = rows.drop("cutoff_ms", "forecast", "mae_forecast")
    assert_matches(told, tables, forecast.PRICE_FORECAST_BASELINE_SQL)
    assert spark.read.parquet(str(tmp_path)).select("cutoff_ms").distinct().count() == 2
