"""Forecasts of monthly series that follow the season.

Each series is split, back from its last month, into years. A month's season is
its mean distance from the mean of its year. Season and yearly growth are drawn
towards zero as far as their size could be chance, which the years' disagreement
on the season tells: a series that repeats exactly is continued exactly, and one
without a season by its level. The band follows from the same disagreement.

A series is one array with a number a month, so Spark spreads the series and
numpy only sees short arrays.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

YEAR = 12
MIN_MONTHS = 2 * YEAR
# 97.5% quantile of Student's t for 11, 22, 33 and more degrees of freedom
T_QUANTILES = [2.201, 2.074, 2.035, 1.96]


def season_forecast(values: Sequence[float], steps: int) -> tuple[np.ndarray, np.ndarray]:
    """The next ``steps`` values after a series of at least two years, and how
    far a 95% band reaches to both sides."""
    years = len(values) // YEAR
    if years < 2:
        raise ValueError(f"a season needs {MIN_MONTHS} months, not {len(values)}")
    table = np.asarray(values, float)[-years * YEAR:].reshape(years, YEAR)
    levels = table.mean(axis=1)
    distance = table - levels[:, None]
    season = distance.mean(axis=0)
    noise = ((distance - season) ** 2).sum() / ((years - 1) * (YEAR - 1))
    seen = (season ** 2).sum() / (YEAR - 1)
    trust = max(0.0, 1 - noise / years / seen) if seen > 0 else 0.0
    growth = (levels[-1] - levels[0]) / (years - 1)
    chance = 2 * noise / YEAR / (years - 1) ** 2
    growth *= max(0.0, 1 - chance / growth ** 2) if growth else 0.0
    ahead = np.arange(steps)
    point = levels[-1] + growth * (ahead + (YEAR + 1) / 2) / YEAR + trust * season[ahead % YEAR]
    reach = T_QUANTILES[min(years - 2, len(T_QUANTILES) - 1)] * np.sqrt(noise * (1 + 1 / YEAR + trust / years))
    return np.maximum(point, 0.0), np.full(steps, reach)


BANDS = T.ArrayType(T.StructType([T.StructField(name, T.DoubleType()) for name in ("forecast", "lower", "upper")]))


@F.pandas_udf(BANDS)
def months_ahead(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """Forecast and band, not below 0, of the given number of months after an
    array of monthly counts."""
    for known, steps in batches:
        rows = []
        for values, count in zip(known, steps):
            point, reach = season_forecast(values, count)
            rows.append([{"forecast": p, "lower": max(0.0, p - r), "upper": p + r}
                         for p, r in zip(point.tolist(), reach.tolist())])
        yield pd.Series(rows, dtype=object)


def month_arrays(series: DataFrame, month: str, value: str, by: Sequence[str] = (), first: str | None = None,
                 last: str | None = None) -> DataFrame:
    """One row a series with ``first``, its first month, and ``values``, an array
    with a number for each month to its last one; missing months are 0.

    ``series`` has one row a month. Its columns ``first`` and ``last`` may name
    other first and last months.
    """
    held = series.groupBy(*by).agg(
        F.min(first or month).alias("first"), F.max(last or month).alias("__last"),
        F.map_from_entries(F.collect_list(F.struct(month, F.col(value).cast("double")))).alias("__held"))
    months = F.sequence("first", "__last", F.expr("INTERVAL 1 MONTH"))
    values = F.transform(months, lambda m: F.coalesce(F.try_element_at("__held", m), F.lit(0.0)))
    return held.where("first IS NOT NULL").select(*by, "first", values.alias("values"))


def season_forecast_rows(series: DataFrame, month: str, value: str, horizon: dt.date, by: Sequence[str] = ()) -> DataFrame:
    """Forecast rows (``by``, ``month``, forecast, lower, upper) to the month of
    ``horizon`` for each series of two years or more."""
    known = month_arrays(series, month, value, by).withColumn("end", F.add_months("first", F.size("values")))
    steps = F.months_between(F.trunc(F.lit(horizon), "month"), "end").cast("int") + 1
    known = known.withColumn("steps", steps).where((F.size("values") >= MIN_MONTHS) & (F.col("steps") > 0))
    ahead = known.select(*by, "end", F.posexplode(months_ahead("values", "steps")).alias("step", "to_come"))
    return ahead.select(*by, F.add_months("end", F.col("step")).alias(month), "to_come.*")


def backtest(series: DataFrame, month: str, value: str, by: Sequence[str], steps: int = 6,
             first: str | None = None, last: str | None = None) -> DataFrame:
    """What would have been forecast at the end of each month from a series'
    second year on, for up to ``steps`` months, beside what came: one row for
    each (``by``, origin, month)."""
    if not 1 <= steps <= YEAR:
        raise ValueError(f"steps must be 1 to {YEAR}, not {steps}")
    whole = month_arrays(series, month, value, by, first, last).where(F.size("values") > MIN_MONTHS)
    known = whole.withColumn("known", F.explode(F.sequence(F.lit(MIN_MONTHS), F.size("values") - 1)))
    left = F.least(F.lit(steps), F.size("values") - F.col("known"))
    known = known.withColumn("ahead", months_ahead(F.slice("values", 1, F.col("known")), left))
    rows = known.select(*by, "first", "values", "known", F.posexplode("ahead").alias("step", "to_come"))
    at = F.col("known") + F.col("step")
    return rows.select(
        *by, F.add_months("first", F.col("known") - 1).alias("origin"), F.add_months("first", at).alias("month"),
        F.get("values", at).alias("actual"), F.get("values", at - YEAR).alias("last_year"), "to_come.*")
