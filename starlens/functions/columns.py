"""Scalar column helpers built from Spark's own functions, so they stay inside
whole-stage code generation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canonical(c: str | Column, spellings: Sequence[str], variants: Mapping[str, str] | None = None) -> Column:
    """Map a value to its canonical spelling when it matches one, or one of
    the ``variants`` (variant: spelling), ignoring case and surrounding spaces;
    otherwise keep the trimmed text."""
    trimmed = F.trim(col(c))
    known = {s: s for s in spellings} | dict(variants or {})
    lookup = F.create_map(*[F.lit(x) for found, s in known.items() for x in (found.lower(), s)])
    return F.coalesce(F.element_at(lookup, F.lower(trimmed)), trimmed)


def band(c: str | Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Bin a value: below ``edges[i]`` gives ``labels[i]``; anything else,
    null included, gives the last label."""
    if len(labels) != len(edges) + 1:
        raise ValueError("need one more label than edges")
    value = col(c)
    expr = None
    for edge, label in zip(edges, labels):
        expr = F.when(value < edge, label) if expr is None else expr.when(value < edge, label)
    return expr.otherwise(labels[-1]) if expr is not None else F.lit(labels[-1])


def period_start(c: str | Column, grain: str = "month") -> Column:
    """First day of the calendar period containing a date, as a date."""
    grain = grain.lower()
    if grain == "day":
        return col(c).cast("date")
    if grain in ("year", "quarter", "month", "week"):
        return F.trunc(col(c).cast("date"), grain)
    raise ValueError(f"unknown grain {grain!r}")


def make_id(prefix: str, n: str | Column, width: int) -> Column:
    """``prefix`` plus ``n`` zero-padded to ``width`` digits (never cut)."""
    return F.format_string(f"{prefix}%0{width}d", col(n).cast("long"))


def clamp(c: str | Column, lo, hi) -> Column:
    return F.least(F.greatest(col(c), F.lit(lo)), F.lit(hi))


def round_ratio(num: str | Column, den: str | Column, digits: int = 0) -> Column:
    """``num / den`` rounded half away from zero to ``digits`` decimals, exactly.

    ``num`` and ``den`` must be integral. The rounding is done in integer
    arithmetic, so a value that is exactly halfway always rounds away from
    zero, which rounding the floating-point quotient cannot promise. Null when
    ``den`` is 0 or either side is null.
    """
    # 38-digit integers: sums of cents over very large tables overflow 64 bits
    n = col(num).cast("decimal(38,0)")
    d = col(den).cast("decimal(38,0)")
    scale = 10 ** digits
    a = F.abs(n) * F.lit(2 * scale).cast("decimal(38,0)") + F.abs(d)
    m = F.abs(d) * F.lit(2).cast("decimal(38,0)")
    q = ((a - F.pmod(a, m)) / m).cast("double")
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    r = sign * q / F.lit(float(scale))
    # normalize negative zero
    return F.when(d != 0, F.when(r == 0, F.lit(0.0)).otherwise(r))


def ordering_micros(c: str | Column) -> Column:
    """A timestamp as microseconds since the epoch, for ordering."""
    return F.unix_micros(col(c).cast("timestamp"))
