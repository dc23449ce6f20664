"""Key checks that test the data rather than trusting declarations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, columns: Sequence[str], table_name: str) -> DataFrame:
    """Null count and total rows per column, in one scan:
    (table_name, column_name, null_rows, total_rows)."""
    counts = df.agg(F.count(F.lit(1)).alias("__total"),
                    *[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(columns)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("null_rows"))
                      for i, c in enumerate(columns)])
    return counts.select(F.lit(table_name).alias("table_name"), F.explode(pairs).alias("__p"),
                         F.col("__total").alias("total_rows")) \
        .select("table_name", "__p.column_name", "__p.null_rows", "total_rows")


def check_primary_key(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values held by more than one row:
    (table_name, key_value, occurrences, distinct_rows).

    Rows are first collapsed to distinct rows with their multiplicity, so
    copies of one row combine on each map task before any shuffle by key.
    """
    # a narrow count per key first; only keys held by several rows go on to
    # the wide per-row grouping
    repeated = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
                .where(F.col("__n") > 1).select(key))
    candidates = df.join(repeated, key, "left_semi")
    per_row = candidates.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    return (per_row.groupBy(F.col(key).cast("string").alias("key_value"))
            .agg(F.sum("__copies").alias("occurrences"), F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(table_name).alias("table_name"), "key_value", "occurrences", "distinct_rows"))


def check_foreign_key(child: DataFrame, column: str, parent: DataFrame, key: str,
                      label: str) -> DataFrame:
    """Distinct non-null child values with no parent row:
    (child_column, value, child_rows). Values are compared exactly.

    The child is aggregated to (value, rows) before the anti join, so a hot
    value is combined map-side and the join sees one row per value.
    """
    values = (child.where(F.col(column).isNotNull())
              .groupBy(F.col(column).alias("__v")).agg(F.count(F.lit(1)).alias("child_rows")))
    parents = parent.select(F.col(key).alias("__v")).where(F.col("__v").isNotNull())
    return (values.join(parents, "__v", "left_anti")
            .select(F.lit(label).alias("child_column"), F.col("__v").cast("string").alias("value"),
                    "child_rows"))


class KeyViolation(ValueError):
    """A table's primary key is null or repeated."""


def require_primary_key(df: DataFrame, key: str, table_name: str) -> None:
    """Raise ``KeyViolation`` when ``key`` is null in any row or repeated."""
    nulls = df.where(F.col(key).isNull()).limit(1).count()
    if nulls:
        raise KeyViolation(f"{table_name}.{key} has null values")
    dupes = df.groupBy(key).count().where(F.col("count") > 1).limit(5).collect()
    if dupes:
        raise KeyViolation(f"{table_name}.{key} repeats values such as {[r[0] for r in dupes]}")
