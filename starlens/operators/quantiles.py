"""Percentiles per group: exact with linear interpolation, and approximate
with a bounded rank error."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens.session import ensure_checkpoint_dir


def exact_percentiles(df: DataFrame, by: Sequence[str], value: str, ps: dict[str, float],
                      buckets: int = 32) -> DataFrame:
    """Exact percentiles of ``value`` per group: the value at 0-based position
    ``(n - 1) x p`` in ascending order, interpolated linearly between the two
    closest ranks; null when a group has no value.

    Rows are first reduced to (group, value, copies). Positions are found
    without sorting a whole group in one task: values fall into ``buckets``
    ranges cut at approximate quantiles of all values (a list of
    ``buckets - 1`` numbers fetched first), running counts are taken within
    (group, range), and each range is shifted by the count of the group's
    lower ranges from a table of at most ``buckets`` rows per group.
    """
    v = F.col(value)
    counted = df.where(v.isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("__c"))
    bounds = sorted(set(counted.select(v.cast("double").alias("__v"))
                        .approxQuantile("__v", [i / buckets for i in range(1, buckets)], 0.001)))
    bucket = F.lit(0)
    for b in bounds:
        bucket = bucket + F.when(v >= F.lit(b), 1).otherwise(0)
    counted = counted.withColumn("__b", bucket.cast("int"))
    per_bucket = counted.groupBy(*by, "__b").agg(F.sum("__c").alias("__bc"))
    in_group = Window.partitionBy(*by).orderBy("__b")
    per_bucket = (per_bucket
                  .withColumn("__off", F.coalesce(F.sum("__bc").over(in_group.rowsBetween(Window.unboundedPreceding, -1)),
                                                  F.lit(0)))
                  .withColumn("__n", F.sum("__bc").over(Window.partitionBy(*by)))
                  .drop("__bc"))
    in_bucket = Window.partitionBy(*by, "__b").orderBy(value)
    keys = [F.col(k) for k in by]
    placed = counted.withColumn("__run", F.sum("__c").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
    placed = placed.join(per_bucket.select(*[F.col(k).alias(f"__pb_{k}") for k in by], F.col("__b").alias("__pb_b"),
                                           "__off", "__n"),
                         [placed[k].eqNullSafe(F.col(f"__pb_{k}")) for k in by] + [placed["__b"] == F.col("__pb_b")])
    placed = (placed.withColumn("__end", F.col("__off") + F.col("__run"))
              .withColumn("__start", F.col("__end") - F.col("__c")))
    aggs = []
    for name, p in ps.items():
        pos = (F.col("__n") - 1).cast("double") * F.lit(p)
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs += [
            F.max(F.when((F.col("__start") <= lo) & (lo < F.col("__end")), v)).alias(f"__lo_{name}"),
            F.max(F.when((F.col("__start") <= hi) & (hi < F.col("__end")), v)).alias(f"__hi_{name}"),
            F.max(pos - lo).alias(f"__f_{name}"),
        ]
    out = placed.groupBy(*keys).agg(*aggs)
    return out.select(*by, *[
        (F.col(f"__lo_{n}") + (F.col(f"__hi_{n}") - F.col(f"__lo_{n}")) * F.col(f"__f_{n}")).alias(n)
        for n in ps
    ])


def approx_percentiles(df: DataFrame, by: Sequence[str], value: str, ps: dict[str, float],
                       accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles per group; each result is an actual value whose
    rank is within about ``n / accuracy`` of the exact rank. Uses a mergeable
    sketch, so a hot group is summarized on every map task."""
    names = list(ps)
    arr = F.percentile_approx(F.col(value), [ps[n] for n in names], accuracy)
    out = df.groupBy(*by).agg(arr.alias("__q"), F.count(F.col(value)).alias("n"))
    return out.select(*by, "n", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def narrowed_percentiles(df: DataFrame, by: Sequence[str], value: str, ps: dict[str, float],
                         bins: int = 256) -> DataFrame:
    """Exact percentiles of a numeric column for many groups at once, defined
    as in :func:`exact_percentiles`, with the number of values in ``peers``.

    Each wanted position starts with the range of its group's values. A round
    counts the values of every open range in ``bins`` equal parts and narrows it
    to the part that holds the position, until only one value is left. Counts
    are added up within tasks first and no group is ever sorted, so neither many
    groups nor one that holds most rows is a problem. Money needs three or four
    rounds, each a pass over the group columns and the value.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # Structs are equal where their fields are, nulls included.
    rows = df.where(F.col(value).isNotNull()).select(F.struct(*by).alias("group"), F.col(value).cast("double").alias("v"))
    groups = rows.groupBy("group").agg(F.count("*").alias("n"), F.min("v").alias("low"), F.max("v").alias("high"))
    groups = groups.checkpoint()
    place = {name: (F.col("n") - 1).cast("double") * F.lit(p) for name, p in ps.items()}
    wanted = F.array_distinct(F.flatten(F.array(*[F.array(F.floor(x), F.ceil(x)) for x in place.values()])))
    open_ = groups.select("group", F.explode(wanted).alias("at"), "low", "high", F.lit(0).cast("long").alias("before"))
    found = None
    part = F.floor((F.col("v") - F.col("low")) / (F.col("high") - F.col("low")) * (bins - 1))
    while True:
        done = open_.where("low = high").select("group", "at", F.col("low").alias("v"))
        found = done if found is None else found.unionAll(done)
        open_ = open_.where("low < high")
        if open_.isEmpty():
            break
        ranges = open_.select("group", "low", "high", "before").distinct()
        counted = rows.join(ranges, "group").where("v BETWEEN low AND high").groupBy(
            "group", "low", "before", part.alias("part")).agg(
            F.count("*").alias("c"), F.min("v").alias("least"), F.max("v").alias("most"))
        running = Window.partitionBy("group", "low").orderBy("part")  # at most ``bins`` rows
        counted = counted.withColumn("end", F.col("before") + F.sum("c").over(running)).select(
            "group", "low", "least", "most", "end", (F.col("end") - F.col("c")).alias("start"))
        open_ = open_.join(counted, ["group", "low"]).where("at >= start AND at < end").select(
            "group", "at", F.col("least").alias("low"), F.col("most").alias("high"), F.col("start").alias("before"))
        open_ = open_.checkpoint()
    values = found.groupBy("group").agg(F.map_from_entries(F.collect_list(F.struct("at", "v"))).alias("values"))
    at = lambda position: F.element_at("values", position)
    return groups.join(values, "group").select("group.*", F.col("n").alias("peers"), *[
        (at(F.floor(x)) + (at(F.ceil(x)) - at(F.floor(x))) * (x - F.floor(x))).alias(name) for name, x in place.items()])
