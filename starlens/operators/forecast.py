"""Forecasting regular monthly series.

Each series is fitted by least squares on its calendar month index, so a
missing month does not distort the slope. The fit is one grouped aggregation
(sums of squares and cross products), so many series are fitted in a single
distributed pass and a long series never has to fit in one task's memory.
Future months are generated per series with ``sequence`` and ``explode``.

Band: with ``s^2 = max(0, Syy - Sxy^2 / Sxx) / (n - 2)`` the bounds are
``forecast +/- z * s * sqrt(1 + 1/n + (t - mean_t)^2 / Sxx)``. With fewer than
three points the last value is repeated with a zero-width band. Values are
floored at 0 because they are counts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def month_index(c) -> F.Column:
    """Months since January 1970 of a date."""
    c = F.col(c) if isinstance(c, str) else c
    return (F.year(c) - 1970) * 12 + F.month(c) - 1


def index_to_month(i) -> F.Column:
    return F.add_months(F.lit(dt.date(1970, 1, 1)), i.cast("int"))


def forecast(series: DataFrame, time_col: str, value_col: str, horizon: dt.date | str,
             by: Sequence[str] = (), level: float = 0.95, floor_at_zero: bool = True,
             names: tuple[str, str, str] = ("forecast", "lower", "upper")) -> DataFrame:
    """Actual rows of each series followed by forecast rows for every month
    after its last month through ``horizon``'s month.

    ``series`` has one row per (``by``, month) with the month's first day in
    ``time_col`` and a numeric ``value_col``. Output columns: ``by``,
    ``time_col``, ``value_col`` (double; null on forecast rows) and the three
    ``names`` (null on actual rows). No forecast rows when the horizon is not
    after a series' last month.
    """
    if isinstance(horizon, str):
        horizon = dt.date.fromisoformat(horizon)
    z = NormalDist().inv_cdf(0.5 + level / 2)
    h_idx = (horizon.year - 1970) * 12 + horizon.month - 1
    fc, lo, hi = names
    t = month_index(time_col).cast("double")
    y = F.col(value_col).cast("double")
    pts = series.select(*by, t.alias("__t"), y.alias("__y"))
    fit = pts.groupBy(*by).agg(
        F.count("__y").alias("__n"),
        F.regr_slope("__y", "__t").alias("__slope"),
        F.regr_intercept("__y", "__t").alias("__icpt"),
        F.regr_sxx("__y", "__t").alias("__sxx"),
        F.regr_syy("__y", "__t").alias("__syy"),
        F.regr_sxy("__y", "__t").alias("__sxy"),
        F.avg("__t").alias("__tbar"),
        F.max("__t").alias("__tmax"),
        F.max_by("__y", "__t").alias("__ylast"),
    )
    future = fit.where(F.col("__tmax") < F.lit(float(h_idx))).select(
        *by, "__n", "__slope", "__icpt", "__sxx", "__syy", "__sxy", "__tbar", "__ylast",
        F.explode(F.sequence((F.col("__tmax") + 1).cast("int"), F.lit(h_idx))).alias("__t"),
    )
    n = F.col("__n")
    point = F.when(n >= 3, F.col("__icpt") + F.col("__slope") * F.col("__t")).otherwise(F.col("__ylast"))
    s2 = F.greatest(F.lit(0.0), F.col("__syy") - F.col("__sxy") ** 2 / F.col("__sxx")) / (n - 2)
    spread = F.when(
        (n >= 3) & (F.col("__sxx") > 0),
        F.lit(z) * F.sqrt(s2) * F.sqrt(1 + 1 / n + (F.col("__t") - F.col("__tbar")) ** 2 / F.col("__sxx")),
    ).otherwise(F.lit(0.0))
    floor = (lambda c: F.greatest(F.lit(0.0), c)) if floor_at_zero else (lambda c: c)
    fcst = future.select(
        *by,
        index_to_month(F.col("__t")).alias(time_col),
        F.lit(None).cast("double").alias(value_col),
        floor(point).alias(fc),
        floor(point - spread).alias(lo),
        floor(point + spread).alias(hi),
    )
    actual = series.select(
        *by, F.col(time_col), y.alias(value_col),
        *[F.lit(None).cast("double").alias(c) for c in (fc, lo, hi)],
    )
    return actual.unionByName(fcst)
