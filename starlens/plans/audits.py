"""Checks of the raw star and load checks of the curated one: declared keys,
row counts, late arrivals and revision history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions import measures as M
from starlens.operators import checks
from starlens.operators.versions import revision_history
from starlens.plans import schema as S
from starlens.plans.publishing import write_quarantine
from starlens.plans.curation import (
    CURATED_ENCOUNTERS_SQL, CURATED_STAR_SQL, QUARANTINED_ENCOUNTERS_SQL, RawStar, curated_star,
)
from starlens.plans.metrics import sql_rate_rounded

NOT_NULL_COLUMNS = [(t, key) for t, (_, key) in S.RAW_TABLES.items()] + [
    ("encounters", "provider_id"), ("encounters", "facility_id"), ("encounters", "primary_icd10_code")]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_counts(raw: RawStar) -> DataFrame:
    """Null and total rows for every declared key column, one scan per table."""
    per_table: dict[str, list[str]] = {}
    for t, c in NOT_NULL_COLUMNS:
        per_table.setdefault(t, []).append(c)
    return _union([checks.check_not_null(raw.table(t), cols, t) for t, cols in per_table.items()])


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return null_counts(RawStar.read(spark, folder))


CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
    f"count(*) AS total_rows FROM {t}" for t, c in NOT_NULL_COLUMNS)


def repeated_keys(raw: RawStar) -> DataFrame:
    return _union([checks.check_primary_key(raw.table(t), key, t) for t, (_, key) in S.RAW_TABLES.items()])


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    return repeated_keys(RawStar.read(spark, folder))


CHECK_PRIMARY_KEY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {key} AS key_value, count(*) AS occurrences, count(DISTINCT r) AS distinct_rows "
    f"FROM (SELECT {key}, {t} AS r FROM {t} WHERE {key} IS NOT NULL) GROUP BY 1, 2 HAVING count(*) > 1"
    for t, (_, key) in S.RAW_TABLES.items())


def orphan_keys(raw: RawStar) -> DataFrame:
    return _union([
        checks.check_foreign_key(raw.table(ct), cc, raw.table(pt), pc, f"{ct}.{cc}")
        for ct, cc, pt, pc in S.FOREIGN_KEYS])


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    return orphan_keys(RawStar.read(spark, folder))


CHECK_FOREIGN_KEY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{ct}.{cc}' AS child_column, {cc} AS value, count(*) AS child_rows FROM {ct} "
    f"WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {pt} WHERE {pc} IS NOT NULL) GROUP BY 2"
    for ct, cc, pt, pc in S.FOREIGN_KEYS)


def key_audit(raw: RawStar) -> DataFrame:
    """Every declared key of the raw star checked in one job, one row per
    finding: (check, table_name, column_name, value, rows)."""
    pk_cols = {t: key for t, (_, key) in S.RAW_TABLES.items()}
    nn = _union([checks.check_not_null(raw.table(t), [k], t) for t, k in pk_cols.items()]).where("null_rows > 0")
    nn = nn.select(F.lit("not_null").alias("check"), "table_name", "column_name",
                   F.lit(None).cast("string").alias("value"), F.col("null_rows").alias("rows"))
    pk = repeated_keys(raw).select(
        F.lit("primary_key").alias("check"), "table_name",
        F.element_at(F.create_map(*[x for t, k in pk_cols.items() for x in (F.lit(t), F.lit(k))]),
                     F.col("table_name")).alias("column_name"),
        F.col("key_value").alias("value"), F.col("occurrences").alias("rows"))
    fk = orphan_keys(raw).select(
        F.lit("foreign_key").alias("check"), F.split("child_column", r"\.")[0].alias("table_name"),
        F.split("child_column", r"\.")[1].alias("column_name"), "value", F.col("child_rows").alias("rows"))
    return nn.unionByName(pk).unionByName(fk)


def star_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    return key_audit(RawStar.read(spark, folder))


STAR_KEY_AUDIT_SQL = (
    "\nUNION ALL\n".join(
        f"SELECT 'not_null' AS check, '{t}' AS table_name, '{k}' AS column_name, NULL::VARCHAR AS value, "
        f"count(*) AS rows FROM {t} WHERE {k} IS NULL HAVING count(*) > 0"
        for t, (_, k) in S.RAW_TABLES.items())
    + "\nUNION ALL\n"
    + "\nUNION ALL\n".join(
        f"SELECT 'primary_key', '{t}', '{k}', {k}, count(*) FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1"
        for t, (_, k) in S.RAW_TABLES.items())
    + "\nUNION ALL\n"
    + "\nUNION ALL\n".join(
        f"SELECT 'foreign_key', '{ct}', '{cc}', {cc}, count(*) FROM {ct} WHERE {cc} IS NOT NULL "
        f"AND {cc} NOT IN (SELECT {pc} FROM {pt} WHERE {pc} IS NOT NULL) GROUP BY {cc}"
        for ct, cc, pt, pc in S.FOREIGN_KEYS)
)


def row_counts(raw: RawStar, curated: DataFrame | None = None) -> DataFrame:
    """Raw, distinct, distinct-id and curated row counts as one row; each
    count is a scalar subquery of the same plan."""
    e = raw.encounters
    return e.sparkSession.range(1).select(
        e.select(F.count(F.lit(1))).scalar().alias("raw_rows"),
        e.distinct().select(F.count(F.lit(1))).scalar().alias("distinct_rows"),
        e.select(F.count_distinct("encounter_id")).scalar().alias("encounter_ids"),
        (curated if curated is not None else raw.curated()).select(F.count(F.lit(1))).scalar().alias("curated_rows"),
    )


def fact_row_count(spark: SparkSession, folder: str) -> DataFrame:
    return row_counts(RawStar.read(spark, folder), curated_star(spark, folder).fact)


FACT_ROW_COUNT_SQL = "WITH curated AS (" + CURATED_ENCOUNTERS_SQL + """)
SELECT (SELECT count(*) FROM encounters) AS raw_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM encounters)) AS distinct_rows,
  (SELECT count(DISTINCT encounter_id) FROM encounters) AS encounter_ids,
  (SELECT count(*) FROM curated) AS curated_rows
"""


def region_outcome_check(spark: SparkSession, folder: str) -> DataFrame:
    df = curated_star(spark, folder).wide("region")
    return df.groupBy(F.col("region").alias("region_check")).agg(
        M.rows().alias("cnt"), M.rate_rounded("readmitted_30d", 1).alias("readmit_pct"),
        M.rate_rounded("mortality_flag", 2).alias("mortality_pct"),
        M.rate_rounded("complication_flag", 1).alias("complication_pct"),
    ).orderBy(F.desc("cnt"), "region_check")


REGION_OUTCOME_CHECK_SQL = CURATED_STAR_SQL + f"""
SELECT region AS region_check, count(*) AS cnt, {sql_rate_rounded("readmitted_30d", 1)} AS readmit_pct,
  {sql_rate_rounded("mortality_flag", 2)} AS mortality_pct, {sql_rate_rounded("complication_flag", 1)} AS complication_pct
FROM wide GROUP BY 1 ORDER BY cnt DESC
"""


def revisions(raw: RawStar) -> DataFrame:
    h = revision_history(raw.encounters, "encounter_id", "ingested_at", ignore=["batch_id"])
    return h.select("encounter_id", "versions", F.col("first").alias("first_ingested_at"),
                    F.col("last").alias("last_ingested_at"), "changed_columns")


def encounter_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    return revisions(RawStar.read(spark, folder))


_COMPARED = sorted(c for c, _, _ in S.ENCOUNTER_COLUMNS if c not in ("encounter_id", "ingested_at", "batch_id"))
ENCOUNTER_REVISION_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT * FROM encounters WHERE encounter_id IS NOT NULL),
g AS (SELECT encounter_id, count(*) AS versions, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
  """ + ",\n  ".join(f"count(DISTINCT coalesce({c}::VARCHAR, '<null>')) > 1 AS ch_{c}" for c in _COMPARED) + """
  FROM d GROUP BY 1 HAVING count(*) >= 2)
SELECT encounter_id, versions, first_ingested_at, last_ingested_at,
  list_filter([""" + ", ".join(f"CASE WHEN ch_{c} THEN '{c}' END" for c in _COMPARED) + """], lambda x: x IS NOT NULL)
    AS changed_columns
FROM g
"""

LATE_AFTER_DAYS = 30


def arrival_delays(raw: RawStar, late_after: int = LATE_AFTER_DAYS) -> DataFrame:
    """How late rows arrive: per admission month, rows, rows more than
    ``late_after`` days after the event day (discharge, else admission), their
    share and the longest delay."""
    d = raw.encounters.where(F.col("admit_date").isNotNull()).distinct()
    event = F.coalesce(F.col("discharge_date"), F.col("admit_date"))
    # the day as recorded, whatever the session's time zone
    arrived = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("ingested_at") / 86_400_000_000).cast("int"))
    delay = F.datediff(arrived, event)
    d = d.select(F.trunc("admit_date", "month").alias("month"), delay.alias("__d"))
    return d.groupBy("month").agg(
        M.rows().alias("rows"), F.count_if(F.col("__d") > late_after).alias("late_rows"),
        F.max("__d").cast("int").alias("max_delay_days"),
    ).select("month", "rows", "late_rows",
             (F.col("late_rows").cast("double") * F.lit(100.0) / F.col("rows")).alias("late_pct"), "max_delay_days")


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    return arrival_delays(RawStar.read(spark, folder))


LATE_ARRIVAL_REPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM encounters WHERE admit_date IS NOT NULL),
x AS (SELECT date_trunc('month', admit_date)::DATE AS month,
        datediff('day', coalesce(discharge_date, admit_date), ingested_at::DATE) AS dl FROM d)
SELECT month, count(*) AS rows, count(*) FILTER (WHERE dl > 30) AS late_rows,
  (count(*) FILTER (WHERE dl > 30))::DOUBLE * 100.0 / count(*) AS late_pct, max(dl)::INTEGER AS max_delay_days
FROM x GROUP BY 1
"""


def quarantine_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """The table of raw rows that curation does not keep, with the first rule
    each fails; every run replaces it."""
    return spark.table(write_quarantine(spark, folder)[0])


QUARANTINE_ENCOUNTERS_SQL = QUARANTINED_ENCOUNTERS_SQL
