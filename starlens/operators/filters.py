"""Row filters: multi-select selections, date ranges, relative periods,
volume floors and cross-filtering."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.functions.columns import col


def selection_predicate(selection: Mapping[str, Sequence]) -> Column:
    """OR within a field, AND across fields. An empty list filters nothing;
    a null value never matches."""
    pred = F.lit(True)
    for name, values in selection.items():
        values = [v for v in (values or []) if v is not None]
        if values:
            pred = pred & F.coalesce(col(name).isin(values), F.lit(False))
    return pred


def apply_filters(df: DataFrame, selection: Mapping[str, Sequence]) -> DataFrame:
    """Keep rows that pass every non-empty selection."""
    active = {k: v for k, v in selection.items() if v}
    return df.where(selection_predicate(active)) if active else df


def filter_all(datasets: Mapping[str, DataFrame], selection: Mapping[str, Sequence]) -> dict[str, DataFrame]:
    """Apply one selection to every dataset, each field only where the
    dataset has that column."""
    out = {}
    for name, df in datasets.items():
        out[name] = apply_filters(df, {k: v for k, v in selection.items() if k in df.columns})
    return out


def in_range(df: DataFrame, column: str, start, end) -> DataFrame:
    """Rows with ``start <= column <= end`` (both ends included); filters on
    the raw column so Parquet scans can skip row groups."""
    return df.where(F.col(column).between(F.lit(start), F.lit(end)))


def year_bounds(year: int) -> tuple[dt.date, dt.date]:
    return dt.date(year, 1, 1), dt.date(year, 12, 31)


def _add_months(d: dt.date, months: int) -> dt.date:
    m = d.year * 12 + d.month - 1 + months
    return dt.date(m // 12, m % 12 + 1, 1)


def last_months_bounds(as_of: dt.date, months: int) -> tuple[dt.date, dt.date]:
    """The ``months`` calendar months ending with ``as_of``'s month: from the
    first day of the earliest through ``as_of``."""
    return _add_months(as_of.replace(day=1), -(months - 1)), as_of


def quarter_bounds(as_of: dt.date) -> tuple[dt.date, dt.date]:
    """First and last day of the calendar quarter containing ``as_of``."""
    first_month = 3 * ((as_of.month - 1) // 3) + 1
    start = dt.date(as_of.year, first_month, 1)
    return start, _add_months(start, 3) - dt.timedelta(days=1)


def min_volume(df: DataFrame, count_col: str, n: int = 200, strict: bool = False) -> DataFrame:
    """Drop groups whose row count is below ``n`` (or not above it when
    ``strict``). Apply before any ranking: it changes the ranked set."""
    c = F.col(count_col)
    return df.where(c > n if strict else c >= n)


def cross_filter(df: DataFrame, picked: DataFrame | Sequence, on: str | Sequence[str]) -> DataFrame:
    """Keep rows whose ``on`` values appear in rows picked from another
    result. A list of values becomes an IN filter; a DataFrame a semi join.
    Null never matches."""
    if not isinstance(picked, DataFrame):
        values = [v for v in picked if v is not None]
        return df.where(F.col(on).isin(values)) if values else df.limit(0)
    keys = [on] if isinstance(on, str) else list(on)
    return df.join(picked.select(*keys).distinct(), keys, "left_semi")
