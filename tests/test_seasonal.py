"""Seasonal forecasts: exact on repeating series, better than a straight line
on seasonal ones, and honest about the past."""

import datetime as dt

import numpy as np
import pytest

from starlens.operators.seasonal import backtest, season_forecast
from starlens.plans.curation import curated_star
from starlens.plans.workbook import forecast_backtest_of, volume_forecast_of
from tests.oracle import data_dir

SEASON = [10, 20, 30, 40, 55, 60, 0, 80, 70, 50, 40, 15]


def month(i):
    return dt.date(2020 + i // 12, i % 12 + 1, 1)


def test_repeating_and_growing_series_continue():
    point, reach = season_forecast(SEASON * 3, 14)
    assert point == pytest.approx((SEASON * 2)[:14]) and reach == pytest.approx(0)
    growing = [100 + s + 12 * (i // 12) for i, s in enumerate(SEASON * 3)]
    assert season_forecast(growing, 12)[0].mean() == pytest.approx(np.mean(growing[-12:]) + 12)
    assert season_forecast([7] * 30, 3)[0].tolist() == [7, 7, 7]
    with pytest.raises(ValueError):
        season_forecast([1] * 23, 1)


def test_season_beats_the_straight_line():
    draws = np.random.default_rng(5)
    season_error = line_error = 0.0
    for _ in range(30):
        values = draws.poisson(np.tile(SEASON, 4)).astype(float)
        known, future = values[:36], values[36:]
        season_error += np.abs(season_forecast(known, 12)[0] - future).sum()
        line_error += np.abs(np.polyval(np.polyfit(np.arange(36), known, 1), np.arange(36, 48)) - future).sum()
    assert season_error < line_error / 2


def test_backtest_of_a_repeating_series(spark):
    rows = [("A", month(i), SEASON[i % 12]) for i in range(30) if SEASON[i % 12]]  # July has no row
    rows += [("short", month(i), 5) for i in range(24)]
    found = backtest(spark.createDataFrame(rows, "name string, m date, n long"), "m", "n", ["name"], steps=4).collect()
    assert {(r.name, r.origin, r.month) for r in found} == {
        ("A", month(o), month(o + k)) for o in range(23, 29) for k in range(1, 5) if o + k < 30}
    for r in found:
        assert r.actual == r.last_year == SEASON[r.month.month - 1]
        assert r.forecast == pytest.approx(r.actual)


def test_backtest_of_facilities(spark):
    star = curated_star(spark, data_dir("sf0.01"))
    rows = forecast_backtest_of(star).collect()
    counts = {(r.facility_name, r.m): r["count"] for r in star.wide("facility_name").selectExpr(
        "facility_name", "CAST(trunc(admit_date, 'month') AS date) AS m").groupBy("facility_name", "m").count().collect()}
    for r in rows:
        assert r.actual == counts.get((r.facility_name, r.month), 0)
        assert r.last_year == counts.get((r.facility_name, r.month.replace(year=r.month.year - 1)), 0)
        assert r.lower <= r.forecast <= r.upper
    error = sum(abs(r.forecast - r.actual) for r in rows)
    assert error <= sum(abs(r.last_year - r.actual) for r in rows)
    assert np.mean([r.lower <= r.actual <= r.upper for r in rows]) >= 0.85
    assert sum(r.upper - r.lower for r in rows) <= 8 * error


def test_volume_forecast_has_a_season(spark):
    rows = volume_forecast_of(curated_star(spark, data_dir("sf0.01"))).orderBy("ds").collect()
    ahead = [r for r in rows if r.encounters is None]
    known = [r.encounters for r in rows if r.encounters is not None]
    assert [r.forecast for r in ahead] == pytest.approx(season_forecast(known, len(ahead))[0].tolist())
