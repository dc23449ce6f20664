"""Global ranks over many rows without a single-partition window.

An unpartitioned window moves every row into one task. Here rows are split
into buckets by value ranges taken from approximate quantiles; equal values
always share a bucket, so ties never straddle two. Ranks are computed inside
each bucket with an ordinary partitioned window and shifted by the row count
of all lower buckets. The table of offsets has one row per bucket, a bound
fixed by the caller, so broadcasting it is safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_global_rank(df: DataFrame, value: str, tiebreak: Sequence[str] = (), buckets: int = 64,
                     rank_col: str = "__rank", row_col: str = "__row", count_col: str = "__n") -> DataFrame:
    """Add, over all rows ordered by ``value`` ascending with nulls first:

    - ``rank_col``: 1 + the number of rows with a smaller value (ties share
      the lowest rank, as SQL RANK);
    - ``row_col``: position when ties are broken by ``tiebreak`` (as
      ROW_NUMBER over ``value, *tiebreak``);
    - ``count_col``: the number of rows.
    """
    v = F.col(value)
    fractions = [i / buckets for i in range(1, buckets)]
    # Bucket bounds come from a scalar subquery in the same plan, so the input
    # is not computed by a separate job first.
    bounds = df.where(v.isNotNull()).select(F.percentile_approx(v.cast("double"), fractions, 10000)).scalar()
    with_bounds = df.withColumn("__bounds", F.coalesce(bounds, F.array().cast("array<double>")))
    bucket = F.when(v.isNull(), F.lit(0)).otherwise(
        F.size(F.filter(F.col("__bounds"), lambda b: b <= v)) + 1)
    df = with_bounds.withColumn("__bucket", bucket.cast("int")).drop("__bounds")
    tagged = df
    counts = tagged.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__c"))
    everything = Window.partitionBy().orderBy("__bucket")
    offsets = counts.select(
        "__bucket",
        (F.sum("__c").over(everything.rowsBetween(Window.unboundedPreceding, -1))).alias("__offset"),
        F.sum("__c").over(Window.partitionBy()).alias(count_col),
    ).fillna(0, subset=["__offset"])
    in_bucket = Window.partitionBy("__bucket")
    order_rank = in_bucket.orderBy(v.asc_nulls_first())
    order_row = in_bucket.orderBy(v.asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in tiebreak])
    local = (tagged.withColumn("__lrank", F.rank().over(order_rank))
             .withColumn("__lrow", F.row_number().over(order_row)))
    # one row per bucket: at most `buckets + 1` rows
    out = local.join(F.broadcast(offsets), "__bucket")
    return (out.withColumn(rank_col, (F.col("__offset") + F.col("__lrank")).cast("long"))
            .withColumn(row_col, (F.col("__offset") + F.col("__lrow")).cast("long"))
            .drop("__bucket", "__offset", "__lrank", "__lrow"))


def percent_rank_of(rank: str | Column, n: str | Column) -> Column:
    """(rank - 1) / (n - 1), and 0 when there is one row (SQL PERCENT_RANK)."""
    r = F.col(rank) if isinstance(rank, str) else rank
    c = F.col(n) if isinstance(n, str) else n
    return F.when(c <= 1, F.lit(0.0)).otherwise((r - 1).cast("double") / (c - 1))


def ntile_of(row: str | Column, n: str | Column, tiles: int) -> Column:
    """Bucket 1..tiles of a 1-based row position among ``n`` rows, earlier
    buckets one larger when uneven (SQL NTILE)."""
    r = (F.col(row) if isinstance(row, str) else row).cast("long")
    c = (F.col(n) if isinstance(n, str) else n).cast("long")
    base = F.floor(c / tiles).cast("long")
    rem = (c - base * tiles).cast("long")
    big = rem * (base + 1)
    small_bucket = rem + F.floor((r - big - 1) / F.greatest(base, F.lit(1))) + 1
    big_bucket = F.floor((r - 1) / (base + 1)) + 1
    return F.when(r <= big, big_bucket).otherwise(small_bucket).cast("int")
