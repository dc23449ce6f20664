"""Window operators over aggregated rows: changes between periods, rolling
means, peer deltas, filters on window results and top-k selections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.functions.columns import col


def _window(order: Sequence[str | Column], by: Sequence[str] = ()):
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    return w.orderBy(*order)


def with_lagged(df: DataFrame, value: str, order: Sequence[str], alias: str,
                lag: int = 1, by: Sequence[str] = ()) -> DataFrame:
    """The value ``lag`` rows earlier."""
    return df.withColumn(alias, F.lag(value, lag).over(_window(order, by)))


def qualify(df: DataFrame, window_col: Column, predicate, alias: str = "__w", keep: bool = False) -> DataFrame:
    """Keep rows by a window result, as SQL QUALIFY would."""
    out = df.withColumn(alias, window_col).where(predicate(F.col(alias)))
    return out if keep else out.drop(alias)


def top_n_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int,
                    position: str = "position", salt: Column | None = None, salt_buckets: int = 16) -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered from 1.

    With ``salt`` (a column that spreads a group's rows, such as a hash of
    their key), the first ``n`` are picked inside each of ``salt_buckets``
    sub-groups first, so a very large group is ranked by many tasks and only
    ``n x salt_buckets`` candidates per group meet in the final window.
    ``order`` must be a total order for the result to be deterministic.
    """
    if salt is not None:
        sub = Window.partitionBy(*by, F.pmod(salt, F.lit(salt_buckets))).orderBy(*order)
        df = df.withColumn("__pre", F.row_number().over(sub)).where(F.col("__pre") <= n).drop("__pre")
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= n)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``. Spark plans this as a per-partition
    top-k followed by a merge of at most k rows per partition."""
    return df.orderBy(*order).limit(k)
