"""Accuracy promises of the approximate and forecasting reports, on the shared tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tallyforge import jobs


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_distinct_title_estimate_accuracy(spark, data_dir, which):
    folder = f"{data_dir}/{which}"
    exact = jobs.platform_sales_by_quarter(spark, folder).select("platform_name", "quarter_start", "titles")
    est = jobs.approx_distinct_titles_by_quarter(spark, folder)
    joined = exact.join(est, [exact.platform_name.eqNullSafe(est.platform_name), exact.quarter_start == est.quarter_start])
    rows = joined.select("titles", "titles_estimate").collect()
    assert len(rows) == exact.count() == est.count()
    errors = [abs(r.titles_estimate - r.titles) / r.titles for r in rows]
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert max(errors) <= 0.15


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_quantiles_within_rank_tolerance(spark, data_dir, which):
    folder = f"{data_dir}/{which}"
    latest = jobs.latest_ltd_by_title_platform(spark, folder).where(F.col("platform_name").isNotNull())
    values = {}
    for r in latest.select("platform_name", "ltd_units").collect():
        values.setdefault(r.platform_name, []).append(r.ltd_units)
    for r in jobs.approx_ltd_quantiles_by_platform(spark, folder).collect():
        vals = sorted(values[r.platform_name])
        n = len(vals)
        assert r.titles == n
        tol = max(1, math.ceil(0.01 * n))
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_forecast_never_below_last_and_beats_carry_forward(spark, sf001):
    forecast = jobs.ltd_forecast(spark, sf001)
    assert forecast.where(F.col("forecast_ltd_units") < F.col("last_ltd_units")).count() == 0
    back = jobs.ltd_forecast_backtest(spark, sf001).agg(
        F.avg("abs_error").alias("err"), F.avg("naive_abs_error").alias("naive"), F.count(F.lit(1)).alias("n")
    ).first()
    assert back.n > 0
    assert back.err <= back.naive
