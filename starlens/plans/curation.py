"""Curation of the raw encounter feed.

The feed repeats rows, corrects encounters by sending later versions, arrives
late and out of order, and carries case and spacing variants and bad values.
Curation keeps, per encounter, the version with the latest ``ingested_at``
(exact repeats count once; differing versions at that same time reject the
encounter), normalizes text, and keeps it only when it passes every rule.
Everything else is listed in the quarantine with the first rule it fails.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens.functions.columns import canonical
from starlens.operators.joins import Link, Star
from starlens.operators.versions import latest_versions, version_status
from starlens.plans import schema as S
from starlens.session import fresh_path, stable_path
from starlens.sources.tables import exists, list_files, move, read_parquet, table_path

COLUMNS = [c for c, _, _ in S.ENCOUNTER_COLUMNS]

# Quarantine reasons, in the order they are tested.
REASONS = [
    "null_key", "superseded", "conflict", "orphan_provider", "orphan_facility",
    "orphan_diagnosis", "orphan_procedure", "bad_dates", "bad_stay", "bad_age", "bad_flag",
]


def trim_strings(df: DataFrame, schema: T.StructType | None = None) -> DataFrame:
    """Every string column trimmed, names and order kept."""
    return df.select(*[
        F.trim(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in (schema or df.schema).fields
    ])


def normalized_columns(prefix: str = "") -> list[Column]:
    """The 21 encounter columns normalized: text trimmed, diagnosis codes
    upper-cased, a missing procedure as 'NONE', types, payers and sex in their
    canonical spelling when they match one ignoring case."""
    def c(name: str) -> Column:
        return F.col(prefix + name)

    def t(name: str) -> Column:
        return F.trim(c(name))

    out = {
        "encounter_id": t("encounter_id"),
        "patient_id": t("patient_id"),
        "provider_id": t("provider_id"),
        "facility_id": t("facility_id"),
        "primary_icd10_code": F.upper(t("primary_icd10_code")),
        "primary_procedure_code": F.coalesce(t("primary_procedure_code"), F.lit("NONE")),
        "encounter_type": canonical(c("encounter_type"), S.ENCOUNTER_TYPES),
        "payer_type": canonical(c("payer_type"), S.PAYER_TYPES, S.PAYER_VARIANTS),
        "patient_sex": canonical(c("patient_sex"), S.SEXES),
        "complication_type": t("complication_type"),
    }
    return [out.get(n, c(n)).alias(n) for n in COLUMNS]


def rule_columns() -> dict[str, Column]:
    """Row rules on normalized columns; each is true when the row fails it."""
    admit, discharge = F.col("admit_date"), F.col("discharge_date")
    stay, age = F.col("length_of_stay_days"), F.col("patient_age")
    null_key = F.lit(False)
    for name in S.REQUIRED:
        null_key = null_key | F.col(name).isNull()
    bad_flag = F.lit(False)
    for flag in S.FLAGS:
        bad_flag = bad_flag | (F.col(flag).isNotNull() & ~F.col(flag).isin(0, 1))
    return {
        "null_key": null_key,
        "bad_dates": F.coalesce(discharge < admit, F.lit(False)),
        "bad_stay": stay.isNotNull() & ~F.coalesce(stay == F.datediff(discharge, admit), F.lit(False)),
        "bad_age": age.isNotNull() & ((age < 0) | (age > 99)),
        "bad_flag": bad_flag,
    }


# (rule name, fact column, dimension, dimension key)
ORPHAN_RULES = [
    ("orphan_provider", "provider_id", "providers", "provider_id"),
    ("orphan_facility", "facility_id", "facilities", "facility_id"),
    ("orphan_diagnosis", "primary_icd10_code", "diagnoses", "icd10_code"),
    ("orphan_procedure", "primary_procedure_code", "procedures", "procedure_code"),
]


@dataclass
class RawStar:
    """The five tables as delivered."""

    encounters: DataFrame
    providers: DataFrame
    facilities: DataFrame
    diagnoses: DataFrame
    procedures: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "RawStar":
        """Read ``<folder>/<table>.parquet`` for the five tables, each with its
        declared schema."""
        return cls(**{name: read_parquet(spark, table_path(folder, name), sch)
                      for name, (sch, _) in S.RAW_TABLES.items()})

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def key_set(self, dim: str, key: str, distinct: bool = True) -> DataFrame:
        """Trimmed key values of a dimension; distinct unless the caller only
        semi-joins against them."""
        keys = self.table(dim).select(F.trim(F.col(key)).alias("__k")).where(F.col("__k").isNotNull())
        return keys.distinct() if distinct else keys

    def curated(self) -> DataFrame:
        """One validated, normalized, current row per encounter."""
        current = latest_versions(self.encounters, F.trim("encounter_id"), "ingested_at", COLUMNS)
        return self.keep_valid(current.where("is_single"))

    def keep_valid(self, current: DataFrame, *further: str) -> DataFrame:
        """Normalize current versions and keep those passing every rule, with
        the ``further`` columns of theirs."""
        fact = current.select(*normalized_columns(), *further)
        failed = F.lit(False)
        for r in rule_columns().values():
            failed = failed | r
        fact = fact.where(~failed)
        for _, column, dim, key in ORPHAN_RULES:
            keys = self.key_set(dim, key, distinct=False)
            fact = fact.join(keys, fact[column] == keys["__k"], "left_semi")
        return fact

    def with_orphan_flags(self, df: DataFrame) -> DataFrame:
        """A ``__in_<rule>`` flag per code column: whether its value exists in
        the dimension. Left joins against the distinct trimmed keys, so a row
        is never duplicated and the join stays an equi-join (hash or
        sort-merge) however large the dimension grows."""
        for rule, column, dim, key in ORPHAN_RULES:
            keys = self.key_set(dim, key).withColumn(f"__in_{rule}", F.lit(True))
            df = df.join(keys, df[column] == keys["__k"], "left").drop("__k")
        return df.fillna(False, subset=[f"__in_{rule}" for rule, _, _, _ in ORPHAN_RULES])

    def row_rule_failures(self, rows: DataFrame) -> DataFrame:
        """Distinct rows failing a rule that depends on the row alone (not on
        other versions), with the first such rule: (encounter_id,
        ingested_at, batch_id, reason, row_hash). The hash covers the whole
        row and tells rows apart that share the other columns. Only failing
        rows are compared with each other."""
        norm = self.with_orphan_flags(rows.select(
            F.col("encounter_id").alias("__raw_id"), F.xxhash64(*COLUMNS).alias("row_hash"), *normalized_columns()))
        rules = rule_columns()
        checks = [("null_key", rules["null_key"]),
                  *[(rule, ~F.col(f"__in_{rule}")) for rule, _, _, _ in ORPHAN_RULES],
                  *[(r, rules[r]) for r in ("bad_dates", "bad_stay", "bad_age", "bad_flag")]]
        reason = None
        for name, cond in checks:
            reason = F.when(cond, F.lit(name)) if reason is None else reason.when(cond, F.lit(name))
        return (norm.select(F.col("__raw_id").alias("encounter_id"), "ingested_at", "batch_id", reason.alias("reason"),
                            "row_hash")
                .where(F.col("reason").isNotNull()).distinct())

    def quarantine(self) -> DataFrame:
        """Every distinct raw row that curation does not keep, with the first
        rule it fails."""
        status = version_status(self.encounters, F.trim("encounter_id"), "ingested_at")
        norm = status.select(
            F.col("encounter_id").alias("__raw_id"), "is_superseded", "is_conflict",
            *normalized_columns(),
        )
        norm = self.with_orphan_flags(norm)
        rules = rule_columns()
        checks = [
            ("null_key", rules["null_key"]),
            ("superseded", F.col("is_superseded")),
            ("conflict", F.col("is_conflict")),
            *[(rule, ~F.col(f"__in_{rule}")) for rule, _, _, _ in ORPHAN_RULES],
            ("bad_dates", rules["bad_dates"]),
            ("bad_stay", rules["bad_stay"]),
            ("bad_age", rules["bad_age"]),
            ("bad_flag", rules["bad_flag"]),
        ]
        reason = None
        for name, cond in checks:
            reason = F.when(cond, F.lit(name)) if reason is None else reason.when(cond, F.lit(name))
        return (
            norm.select(F.col("__raw_id").alias("encounter_id"), "ingested_at", "batch_id",
                        reason.alias("reason"))
            .where(F.col("reason").isNotNull())
        )

    def curated_star(self) -> "EncounterStar":
        return EncounterStar.of(self.curated(), self)


@dataclass
class EncounterStar(Star):
    """Curated encounters with trimmed dimensions and declared links."""

    @classmethod
    def of(cls, fact: DataFrame, dims_from: RawStar) -> "EncounterStar":
        dims = {n: trim_strings(dims_from.table(n), S.RAW_TABLES[n][0])
                for n in ("providers", "facilities", "diagnoses", "procedures")}
        star = cls(fact=fact, dims=dims, links=dict(LINKS), prefer={})
        star.known_columns = {n: S.RAW_TABLES[n][0].fieldNames() for n in dims}
        star.known_columns["fact"] = list(COLUMNS)
        return star

    @classmethod
    def published(cls, spark: SparkSession, namespace: str) -> "EncounterStar":
        """The star as published (curated fact and trimmed dimensions), so
        queries read it instead of curating the raw feed again."""
        names = {"providers": "dim_provider", "facilities": "dim_facility",
                 "diagnoses": "dim_diagnosis", "procedures": "dim_procedure"}
        dims = {n: spark.table(f"{namespace}.{t}") for n, t in names.items()}
        star = cls(fact=spark.table(f"{namespace}.fact_encounters"), dims=dims, links=dict(LINKS), prefer={})
        star.known_columns = {n: S.RAW_TABLES[n][0].fieldNames() for n in dims}
        star.known_columns["fact"] = list(COLUMNS)
        return star

    def wide(self, *attributes, keep=None) -> DataFrame:
        """Curated encounters plus the named dimension attributes."""
        return self.columns(attributes, keep=keep)


LINKS = {
    "provider": Link("providers", "provider_id", "provider_id"),
    "facility": Link("facilities", "facility_id", "facility_id"),
    "diagnosis": Link("diagnoses", "primary_icd10_code", "icd10_code"),
    "procedure": Link("procedures", "primary_procedure_code", "procedure_code"),
    "provider_facility": Link("facilities", "primary_facility_id", "facility_id", via="provider"),
}


REUSE_SETTING = "starlens.curated.reuse"
RULES_VERSION = "rules-4"  # raise it with every change to the curation rules or to what is stored between runs


def curated_star(spark: SparkSession, folder: str) -> EncounterStar:
    """The curated star of the raw tables in ``folder``.

    Curation shuffles the whole feed, so by default it runs once for each
    version of the input: the curated fact is written as a Parquet table under
    the shared folder (lineage cut, safe against lost executors), with rows
    ordered by admission date inside each file so date filters skip row
    groups. Later queries and sessions read it with column pruning and filter
    pushdown. The folder's name holds a fingerprint of the input files' paths,
    sizes and times, so replaced inputs are curated again. Set ``starlens.curated.reuse`` to ``false`` to recompute every time.
    """
    raw = RawStar.read(spark, folder)
    if spark.conf.get(REUSE_SETTING, "true").lower() == "false":
        return raw.curated_star()
    path = stable_path(spark, "curated", RULES_VERSION, input_version(spark, folder))
    if not exists(spark, f"{path}/_SUCCESS"):
        written = fresh_path(spark, "curating")
        raw.curated().sortWithinPartitions("admit_date").write.parquet(written)
        if not move(spark, written, path):  # another session was faster
            path = written
    return EncounterStar.of(spark.read.parquet(path), raw)


def input_version(spark: SparkSession, folder: str) -> str:
    """A fingerprint of the raw tables' files, listed and hashed on the
    cluster: it changes when a file is added, removed or replaced."""
    files = list_files(spark, *[table_path(folder, name) for name in S.RAW_TABLES])
    file = F.xxhash64("path", "modified", "length").cast("decimal(38,0)")
    total, count = files.agg(F.sum(file), F.count("*")).first()
    return f"{count}-{total}"


# Reference SQL (DuckDB dialect) for the curated encounters, over views named
# like the raw tables. Other reference queries start from it as a CTE.
CURATED_ENCOUNTERS_SQL = """
WITH distinct_rows AS (SELECT DISTINCT * FROM encounters),
latest AS (
  SELECT trim(encounter_id) AS k, max(ingested_at) AS t FROM distinct_rows GROUP BY 1
),
current_rows AS (
  SELECT r.* FROM distinct_rows r JOIN latest l ON trim(r.encounter_id) = l.k AND r.ingested_at = l.t
),
single AS (SELECT trim(encounter_id) AS k FROM current_rows GROUP BY 1 HAVING count(*) = 1),
norm AS (
  SELECT
    trim(encounter_id) AS encounter_id,
    trim(patient_id) AS patient_id,
    trim(provider_id) AS provider_id,
    trim(facility_id) AS facility_id,
    upper(trim(primary_icd10_code)) AS primary_icd10_code,
    coalesce(trim(primary_procedure_code), 'NONE') AS primary_procedure_code,
    CASE lower(trim(encounter_type)) WHEN 'inpatient' THEN 'Inpatient' WHEN 'outpatient' THEN 'Outpatient'
      WHEN 'emergency' THEN 'Emergency' ELSE trim(encounter_type) END AS encounter_type,
    CASE lower(trim(payer_type)) WHEN 'commercial' THEN 'Commercial' WHEN 'medicare' THEN 'Medicare'
      WHEN 'medicaid' THEN 'Medicaid' WHEN 'self-pay' THEN 'Self-Pay'
      WHEN 'self pay' THEN 'Self-Pay' ELSE trim(payer_type) END AS payer_type,
    admit_date, discharge_date, length_of_stay_days, patient_age,
    CASE lower(trim(patient_sex)) WHEN 'f' THEN 'F' WHEN 'm' THEN 'M' ELSE trim(patient_sex) END AS patient_sex,
    total_charges, total_paid, readmitted_30d, mortality_flag, complication_flag,
    trim(complication_type) AS complication_type, ingested_at, batch_id
  FROM current_rows WHERE trim(encounter_id) IN (SELECT k FROM single)
)
SELECT * FROM norm
WHERE encounter_id IS NOT NULL AND patient_id IS NOT NULL AND provider_id IS NOT NULL
  AND facility_id IS NOT NULL AND primary_icd10_code IS NOT NULL AND admit_date IS NOT NULL
  AND provider_id IN (SELECT trim(provider_id) FROM providers WHERE provider_id IS NOT NULL)
  AND facility_id IN (SELECT trim(facility_id) FROM facilities WHERE facility_id IS NOT NULL)
  AND primary_icd10_code IN (SELECT trim(icd10_code) FROM diagnoses WHERE icd10_code IS NOT NULL)
  AND primary_procedure_code IN (SELECT trim(procedure_code) FROM procedures WHERE procedure_code IS NOT NULL)
  AND NOT coalesce(discharge_date < admit_date, false)
  AND (length_of_stay_days IS NULL OR coalesce(length_of_stay_days = datediff('day', admit_date, discharge_date), false))
  AND (patient_age IS NULL OR patient_age BETWEEN 0 AND 99)
  AND (readmitted_30d IS NULL OR readmitted_30d IN (0, 1))
  AND (mortality_flag IS NULL OR mortality_flag IN (0, 1))
  AND (complication_flag IS NULL OR complication_flag IN (0, 1))
"""

# Reference SQL for the quarantine: the first failing rule per distinct raw row.
QUARANTINED_ENCOUNTERS_SQL = """
WITH d AS (SELECT DISTINCT * FROM encounters),
s AS (
  SELECT d.*,
    max(ingested_at) OVER (PARTITION BY trim(encounter_id)) AS latest,
    count(*) FILTER (WHERE ingested_at = max_t) OVER (PARTITION BY trim(encounter_id)) AS n_latest
  FROM (SELECT *, max(ingested_at) OVER (PARTITION BY trim(encounter_id)) AS max_t FROM d) d
),
n AS (
  SELECT encounter_id AS raw_id, ingested_at AS raw_ts, batch_id AS raw_batch, latest, n_latest,
    trim(provider_id) AS p, trim(facility_id) AS f, upper(trim(primary_icd10_code)) AS dx,
    coalesce(trim(primary_procedure_code), 'NONE') AS px,
    encounter_id, patient_id, provider_id, facility_id, primary_icd10_code, admit_date,
    discharge_date, length_of_stay_days, patient_age, readmitted_30d, mortality_flag, complication_flag
  FROM s
)
SELECT raw_id AS encounter_id, raw_ts AS ingested_at, raw_batch AS batch_id, reason FROM (
  SELECT *, CASE
    WHEN encounter_id IS NULL OR patient_id IS NULL OR provider_id IS NULL OR facility_id IS NULL
      OR primary_icd10_code IS NULL OR admit_date IS NULL THEN 'null_key'
    WHEN raw_ts < latest THEN 'superseded'
    WHEN n_latest > 1 THEN 'conflict'
    WHEN p NOT IN (SELECT trim(provider_id) FROM providers WHERE provider_id IS NOT NULL) THEN 'orphan_provider'
    WHEN f NOT IN (SELECT trim(facility_id) FROM facilities WHERE facility_id IS NOT NULL) THEN 'orphan_facility'
    WHEN dx NOT IN (SELECT trim(icd10_code) FROM diagnoses WHERE icd10_code IS NOT NULL) THEN 'orphan_diagnosis'
    WHEN px NOT IN (SELECT trim(procedure_code) FROM procedures WHERE procedure_code IS NOT NULL) THEN 'orphan_procedure'
    WHEN coalesce(discharge_date < admit_date, false) THEN 'bad_dates'
    WHEN length_of_stay_days IS NOT NULL
      AND NOT coalesce(length_of_stay_days = datediff('day', admit_date, discharge_date), false) THEN 'bad_stay'
    WHEN patient_age IS NOT NULL AND (patient_age < 0 OR patient_age > 99) THEN 'bad_age'
    WHEN (readmitted_30d IS NOT NULL AND readmitted_30d NOT IN (0, 1))
      OR (mortality_flag IS NOT NULL AND mortality_flag NOT IN (0, 1))
      OR (complication_flag IS NOT NULL AND complication_flag NOT IN (0, 1)) THEN 'bad_flag'
  END AS reason FROM n
) WHERE reason IS NOT NULL
"""


# The curated star as SQL CTEs: curated encounters and trimmed dimensions.
CURATED_STAR_SQL = (
    "WITH curated AS (" + CURATED_ENCOUNTERS_SQL + "),\n"
    "prov AS (SELECT trim(provider_id) AS provider_id, trim(npi) AS npi, trim(provider_name) AS provider_name,"
    " trim(specialty) AS specialty, trim(primary_facility_id) AS primary_facility_id FROM providers),\n"
    "fac AS (SELECT trim(facility_id) AS facility_id, trim(facility_name) AS facility_name,"
    " trim(facility_type) AS facility_type, trim(city) AS city, trim(state) AS state, trim(region) AS region"
    " FROM facilities),\n"
    "diag AS (SELECT trim(icd10_code) AS icd10_code, trim(icd10_description) AS icd10_description,"
    " trim(clinical_category) AS clinical_category FROM diagnoses),\n"
    "proc AS (SELECT trim(procedure_code) AS procedure_code, trim(procedure_description) AS procedure_description,"
    " trim(procedure_category) AS procedure_category FROM procedures),\n"
    "wide AS (SELECT c.*, p.provider_name, p.specialty, p.primary_facility_id, f.facility_name, f.region, f.state,"
    " d.clinical_category, x.procedure_category FROM curated c"
    " JOIN prov p ON c.provider_id = p.provider_id JOIN fac f ON c.facility_id = f.facility_id"
    " JOIN diag d ON c.primary_icd10_code = d.icd10_code JOIN proc x ON c.primary_procedure_code = x.procedure_code)\n"
)
