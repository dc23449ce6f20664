"""Versioned rows: pick the current version of each key, flag conflicts and
describe what changed between versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens.functions.columns import col, ordering_micros


REPEAT_WORDS = 1 << 20  # 64-bit words of the bit map that tells keys of several rows


def by_repetition(df: DataFrame, key: str | Column) -> tuple[DataFrame, DataFrame]:
    """Rows whose key no other row has, and all others, both with ``__key``.

    Most keys of a feed come once, and their rows need no comparison. Counting
    hashed keys moves a few bytes a row; keys of several rows are then marked in
    a bit map of fixed size, so wide rows stay where they are. Keys that share a
    bit are all taken as repeated, which costs time only.
    """
    word, bit = F.expr(f"pmod(shiftright(__place, 6), {REPEAT_WORDS})"), F.expr("int(__place & 63)")
    keyed = df.withColumn("__key", col(key))
    placed = keyed.withColumn("__place", F.xxhash64("__key"))
    several = placed.groupBy("__place").agg(F.count(F.lit(1)).alias("__rows")).where("__rows > 1")
    marks = several.groupBy(word.alias("__marked")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("__marks"))
    found = placed.withColumns({"__word": word, "__bit": bit}).join(
        F.broadcast(marks), F.col("__word") == F.col("__marked"), "left")
    repeated = F.expr("coalesce(shiftright(__marks, __bit) & 1, 0) = 1")
    return found.where(~repeated).select(keyed.columns), found.where(repeated).select(keyed.columns)


def latest_versions(df: DataFrame, key: str | Column, order: str,
                    columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key holding the version with the greatest ``order``.

    Exact repeats count once. ``is_single`` is false when distinct rows share
    the greatest ``order`` (a conflict). Only rows that share their key are
    compared, in one aggregation with map-side partial aggregation, so repeated
    copies collapse before the shuffle and a key with many copies does not
    overload one task.
    """
    cols = list(columns or df.columns)
    return current_from_summary(version_summary(df, key, order, cols), cols)


def version_status(df: DataFrame, key: str | Column, order: str) -> DataFrame:
    """Every distinct row with ``is_superseded`` (its key has a later
    ``order``) and ``is_conflict`` (distinct rows share the key's latest
    ``order``, this one among them).

    The per-key facts come from narrow aggregates joined back on the key, not
    from a window, so a key with very many rows is split across tasks by
    adaptive skew handling instead of being sorted in one. Rows that are alone
    with their key take no part in this.
    """
    alone, others = by_repetition(df, key)
    d = others.distinct()
    # distinct rows per (key, time), then per key the latest time and how
    # many distinct rows share it: narrow, hash-aggregated, one join back
    per_time = d.groupBy("__key", F.col(order).alias("__t")).agg(F.count(F.lit(1)).alias("__rows"))
    per_key = per_time.groupBy("__key").agg(
        F.max("__t").alias("__latest"), F.max_by("__rows", "__t").alias("__at_latest"))
    compared = (
        d.join(per_key, "__key", "left")
        .withColumn("is_superseded", F.col(order) < F.col("__latest"))
        .withColumn("is_conflict", (F.col(order) == F.col("__latest")) & (F.col("__at_latest") > 1))
        .drop("__latest", "__at_latest")
    )
    return compared.unionByName(alone.withColumns({"is_superseded": F.lit(False), "is_conflict": F.lit(False)}))


def revision_history(df: DataFrame, key: str, order: str,
                     ignore: Sequence[str] = ()) -> DataFrame:
    """Keys stored in more than one distinct row: how many versions, first and
    last ``order`` value, and the sorted names of columns whose values differ
    between versions (null equal to null).

    Each column is compared through the min and max of a one-field struct,
    which orders null first, so a mix of null and a value counts as a change.
    This keeps it a single partial aggregation per key.
    """
    compared = sorted(c for c in df.columns if c not in set(ignore) | {order, key})
    # only keys stored in more than one row can have several versions
    repeated = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
                .where(F.col("__n") > 1).select(key))
    d = df.join(repeated, key, "left_semi").distinct()
    aggs = [F.count(F.lit(1)).alias("versions"), F.min(order).alias("first"), F.max(order).alias("last")]
    for c in compared:
        aggs.append(F.min(F.struct(c)).eqNullSafe(F.max(F.struct(c))).alias(f"__same_{c}"))
    g = d.groupBy(key).agg(*aggs).where(F.col("versions") >= 2)
    changed = F.array_compact(F.array(*[F.when(~F.col(f"__same_{c}"), F.lit(c)) for c in compared]))
    return g.select(key, "versions", "first", "last", changed.alias("changed_columns"))


def row_print(columns: Sequence[str]) -> Column:
    """A 64-bit hash of a row that also tells which of its columns are null."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def version_summary(df: DataFrame, key: str | Column, order: str,
                    columns: Sequence[str] | None = None) -> DataFrame:
    """Per key, the mergeable summary of its versions: ``__hi`` is the version
    with the greatest order and, among those, the greatest hash; ``__lo`` has
    the smallest hash at that order. They are the same unless distinct rows
    share the order, so a row is carried only once. Two summaries merge by
    taking max of ``__hi`` and min of ``__lo``; merging is associative,
    commutative and idempotent, so versions can arrive in any split and any
    order, and a batch applied twice changes nothing. A row that is alone with
    its key is its own summary and isn't moved."""
    cols = list(columns or df.columns)
    t, h = ordering_micros(order), row_print(cols)
    high = F.struct(t.alias("t"), h.alias("h"), F.struct(*cols).alias("r"))
    low = F.struct((-t).alias("t"), h.alias("h"))
    alone, others = by_repetition(df, key)
    return others.groupBy("__key").agg(F.max(high).alias("__hi"), F.min(low).alias("__lo")).unionByName(
        alone.select("__key", high.alias("__hi"), low.alias("__lo")))


def packed_schema(rows: T.StructType) -> T.StructType:
    """The schema of packed summaries of ``rows``."""
    place = T.StructType([T.StructField("t", T.LongType()), T.StructField("h", T.LongType())])
    return T.StructType([*rows.fields, T.StructField("__lo", place)])


def pack_summary(summary: DataFrame, columns: Sequence[str], *further: str) -> DataFrame:
    """A version summary as it is stored and moved: the current rows, and
    ``__lo`` only where it doesn't follow from them, which is in a conflict."""
    follows = F.col("__lo").eqNullSafe(F.struct((-F.col("__hi.t")).alias("t"), F.col("__hi.h").alias("h")))
    return summary.select(*further, *[F.col("__hi.r")[c].alias(c) for c in columns], F.when(~follows, F.col("__lo")).alias("__lo"))


def unpack_summary(packed: DataFrame, key: str | Column, order: str, columns: Sequence[str], *further: str) -> DataFrame:
    """The version summary that was packed, for the same key and order."""
    t, h = ordering_micros(order), row_print(columns)
    return packed.select(
        *further, col(key).alias("__key"), F.struct(t.alias("t"), h.alias("h"), F.struct(*columns).alias("r")).alias("__hi"),
        F.coalesce("__lo", F.struct((-t).alias("t"), h.alias("h"))).alias("__lo"))


def merge_summaries(*summaries: DataFrame, by: Sequence[str] = ("__key",)) -> DataFrame:
    """One version summary for each key, from several of the same key space.
    Rows that already lie together by the first of ``by`` aren't moved again."""
    union = summaries[0]
    for s in summaries[1:]:
        union = union.unionByName(s)
    return union.groupBy(*by).agg(F.max("__hi").alias("__hi"), F.min("__lo").alias("__lo"))


def current_from_summary(summary: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The current row of each key with ``is_single`` (no conflict)."""
    return summary.select(
        "__key", *[F.col("__hi.r")[c].alias(c) for c in columns],
        (F.col("__hi.h") == F.col("__lo.h")).alias("is_single"))
