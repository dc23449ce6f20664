"""Grouped summaries: plain group-bys, calendar buckets, pivots, drill-down
levels, filter value lists and several grouping sets in one pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def summarize(df: DataFrame, by: Sequence[str | Column], measures: Sequence[Column]) -> DataFrame:
    """``measures`` per group of ``by`` (the whole table when empty). Spark
    aggregates partially before the shuffle, so a hot group is combined on
    each map task first."""
    return df.groupBy(*by).agg(*measures) if by else df.agg(*measures)


def pivot(df: DataFrame, rows: Sequence[str], column: str, values: Sequence, measure: Column) -> DataFrame:
    """Rows by column values with an aggregate in each cell; absent cells are
    null. Passing ``values`` avoids a job to discover them."""
    return df.groupBy(*rows).pivot(column, list(values)).agg(measure)


def distinct_values(df: DataFrame, columns: Sequence[str], name_col: str = "filter",
                    value_col: str = "value") -> DataFrame:
    """Distinct non-null values of several columns in one scan, as
    (column name, value) rows."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name_col), F.col(c).cast("string").alias(value_col))
                      for c in columns])
    return (df.select(F.explode(pairs).alias("__p")).select("__p.*")
            .where(F.col(value_col).isNotNull()).distinct())


def grouping_sets(df: DataFrame, sets: Mapping[str, Sequence[str]], keys: Sequence[tuple[str, Column]],
                  measures: Sequence[Column], name_col: str = "grouping") -> DataFrame:
    """Aggregate several grouping sets in one pass over ``df``, and a second for
    the total if a set has no keys.

    ``keys`` lists every key as ``(name, expression)``; each set names the
    keys it groups by and the others are null in its rows. Each input row is
    expanded once per set before a single partially aggregated shuffle. The
    set name column keeps a null key value distinct from an unused key. A set
    without keys has its one row even where ``df`` has none.
    """
    key_names = [k for k, _ in keys]
    projected = df.select(*[e.alias(k) for k, e in keys], *[c for c in df.columns if c not in key_names])
    types = {f.name: f.dataType for f in projected.schema.fields}
    variants = []
    for name, members in sets.items():
        if not members:
            continue
        fields = [F.lit(name).alias(name_col)]
        for k in key_names:
            fields.append((F.col(k) if k in members else F.lit(None).cast(types[k])).alias(k))
        variants.append(F.struct(*fields))
    other = [c for c in projected.columns if c not in key_names]
    expanded = projected.select(F.explode(F.array(*variants)).alias("__g"), *other).select("__g.*", *other)
    result = expanded.groupBy(name_col, *key_names).agg(*measures)
    for name in [n for n, members in sets.items() if not members]:
        total = projected.agg(*measures).withColumn(name_col, F.lit(name))  # one row, whatever the input
        result = result.unionByName(total, allowMissingColumns=True)
    return result


def drill_levels(df: DataFrame, levels: Sequence[str], measures: Sequence[Column],
                 level_col: str = "level") -> DataFrame:
    """Measures at every level of a hierarchy in one result: level 0 is the
    grand total, level i groups by the first i columns, deeper columns null.
    Measures are recomputed from rows at each level (a rollup)."""
    grouped = df.rollup(*levels).agg(*measures, *[F.grouping(c).alias(f"__g_{c}") for c in levels])
    level = sum((1 - F.col(f"__g_{c}")) for c in levels) if levels else F.lit(0)
    return grouped.select(level.cast("int").alias(level_col), *levels,
                          *[c for c in grouped.columns if c not in levels and not c.startswith("__g_")])


def drill(df: DataFrame, levels: Sequence[str], path: Sequence, measures: Sequence[Column]) -> DataFrame:
    """One drill step: fix the first ``len(path)`` levels and group by the
    next one."""
    if len(path) >= len(levels):
        raise ValueError("path already reaches the last level; use detail()")
    pred = F.lit(True)
    for c, v in zip(levels, path):
        pred = pred & (F.col(c).isNull() if v is None else (F.col(c) == F.lit(v)))
    return df.where(pred).groupBy(*levels[: len(path) + 1]).agg(*measures)


def detail(df: DataFrame, levels: Sequence[str], path: Sequence, columns: Sequence[str]) -> DataFrame:
    """The rows under a full drill path."""
    pred = F.lit(True)
    for c, v in zip(levels, path):
        pred = pred & (F.col(c).isNull() if v is None else (F.col(c) == F.lit(v)))
    return df.where(pred).select(*columns)


def share_within(df: DataFrame, value: str, within: Sequence[str], alias: str) -> DataFrame:
    """``100 x value / total of value within the group``, unrounded."""
    from pyspark.sql import Window

    total = F.sum(F.col(value)).over(Window.partitionBy(*within)) if within else F.sum(F.col(value)).over(Window.partitionBy())
    return df.withColumn(alias, F.try_divide(F.col(value).cast("double") * F.lit(100.0), total))


def project(df: DataFrame, columns: Sequence[str] | Mapping[str, str | Column]) -> DataFrame:
    """Select, order and rename columns: a list keeps names, a mapping gives
    ``{output name: input column or expression}``."""
    if isinstance(columns, Mapping):
        return df.select(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in columns.items()])
    return df.select(*columns)


def with_percent(df: DataFrame, flags: Mapping[str, str]) -> DataFrame:
    """A 0-or-100 double column per 0/1 flag, ``{output: flag}``; null stays
    null, so averaging it gives a rate that skips missing flags."""
    return df.withColumns({out: F.col(flag) * F.lit(100.0) for out, flag in flags.items()})


def stack(*frames: DataFrame) -> DataFrame:
    """Rows of several results one after another, matched by column name,
    duplicates kept, missing columns padded with null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def coarser_summaries(states: DataFrame, dimensions: Sequence[str], merge: Sequence[Column],
                      name_col: str = "grouping") -> DataFrame:
    """``states`` merged for every subset of ``dimensions``, whose names joined
    by commas are in ``name_col``; dimensions outside it are null.

    ``merge`` merges mergeable states (sums, counts, sketches) under their own
    names. One dimension is given up at a time, so each coarser summary comes
    from finer ones that are already small and not from copies of all rows. The
    summary without dimensions has its row even where ``states`` has none.
    """
    names = [f"__{d}" for d in dimensions]  # the dimension's name while it is kept
    values = [c for c in states.columns if c not in dimensions]
    rows = states.groupBy(*dimensions).agg(*merge).withColumns({n: F.lit(d) for n, d in zip(names, dimensions)})
    types = {f.name: f.dataType for f in rows.schema.fields}
    for position, (dimension, name) in enumerate(zip(dimensions, names)):
        kept = F.struct(F.col(dimension).alias(dimension), F.col(name).alias(name))
        freed = F.struct(F.lit(None).cast(types[dimension]).alias(dimension), F.lit(None).cast("string").alias(name))
        others = [c for c in [*dimensions, *names] if c not in (dimension, name)]
        rows = rows.select(*others, *values, F.explode(F.array(kept, freed)).alias("__both")).select(
            *others, *values, "__both.*")
        if position == len(dimensions) - 1:
            nothing = states.sparkSession.range(1).select(
                *[F.lit(None).cast(types[c]).alias(c) for c in [*dimensions, *names, *values]])
            rows = rows.unionByName(nothing)
        rows = rows.groupBy(*dimensions, *names).agg(*merge)
    return rows.select(F.concat_ws(",", *names).alias(name_col), *dimensions, *values)
