"""Named measures: aggregate expressions defined once and evaluated at any
grain. Rates and ratios are recomputed from sums and counts at every grain and
are never averaged upward."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from starlens.functions.columns import col, round_ratio


def rows() -> Column:
    """COUNT(*): every row, nulls included."""
    return F.count(F.lit(1))


def rate(flag: str | Column) -> Column:
    """Percentage of rows with a 0/1 flag set: 100 x sum / count of non-null
    flags, as a double; null when no flag is non-null."""
    f = col(flag)
    return F.try_divide(F.sum(f).cast("double") * F.lit(100.0), F.count(f))


def rate_rounded(flag: str | Column, digits: int = 1) -> Column:
    """``rate`` rounded half up on the exact fraction."""
    f = col(flag)
    return round_ratio(F.sum(f) * 100, F.count(f), digits)


def mean(c: str | Column) -> Column:
    """Mean of non-null values; integral values are summed exactly."""
    return F.avg(col(c))


def mean_rounded(c: str | Column, digits: int = 1) -> Column:
    """Mean of a non-null integral column rounded half up on the exact value."""
    v = col(c)
    return round_ratio(F.sum(v), F.count(v), digits)


def money(c: str | Column) -> Column:
    """An amount with cents as an exact decimal."""
    return col(c).cast("decimal(18,2)")


def money_mean(c: str | Column) -> Column:
    """Mean of non-null amounts, summed exactly in decimal so partition order
    cannot change it; returned as a double."""
    v = col(c)
    return F.try_divide(F.sum(money(v)).cast("double"), F.count(v))


def money_mean_rounded(c: str | Column, digits: int = 0) -> Column:
    """Mean of non-null amounts rounded half up on the exact value."""
    v = col(c)
    cents = F.sum(F.round(money(v) * 100).cast("decimal(38,0)"))
    return round_ratio(cents, F.count(v) * 100, digits)


def ratio_of_sums(num: str | Column, den: str | Column) -> Column:
    """sum(num) / sum(den) over rows where both are present, exact decimal
    sums; null when the denominator sums to 0. Not a mean of ratios."""
    n, d = col(num), col(den)
    both = n.isNotNull() & d.isNotNull()
    top = F.sum(F.when(both, money(n)))
    bottom = F.sum(F.when(both, money(d)))
    return F.when(bottom != 0, top.cast("double") / bottom.cast("double"))


@dataclass(frozen=True)
class Measure:
    """A named aggregate. ``build`` returns a fresh aggregate Column."""

    name: str
    build: Callable[[], Column]
    description: str = ""

    def column(self, alias: str | None = None) -> Column:
        return self.build().alias(alias or self.name)


class MeasureSet:
    """A registry of measures, looked up by name (the 'metric selector')."""

    def __init__(self, *measures: Measure):
        self._by_name = {m.name: m for m in measures}

    def __getitem__(self, name: str) -> Measure:
        try:
            return self._by_name[name]
        except KeyError:
            raise KeyError(f"unknown measure {name!r}; known: {sorted(self._by_name)}") from None

    def __contains__(self, name: str) -> bool:
        return name in self._by_name

    def names(self) -> list[str]:
        return list(self._by_name)

    def columns(self, names) -> list[Column]:
        return [self[n].column() for n in names]
