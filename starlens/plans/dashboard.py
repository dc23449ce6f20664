"""The outcomes dashboard: its base dataset, nine widgets, four global
filters, cross-filtering, and a one-pass refresh of every widget."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions.columns import period_start
from starlens.operators.filters import apply_filters, cross_filter
from starlens.operators.summaries import distinct_values, grouping_sets, summarize, with_percent
from starlens.plans.curation import CURATED_STAR_SQL, EncounterStar, curated_star
from starlens.plans.metrics import measures, sql_rate

R, C, M = sql_rate("readmitted_30d"), sql_rate("complication_flag"), sql_rate("mortality_flag")

WIDE_COLUMNS = [
    "encounter_id", "admit_date", "encounter_type", "payer_type", "length_of_stay_days", "total_charges",
    "total_paid", "readmitted_30d", "mortality_flag", "complication_flag",
]
WIDE_ATTRIBUTES = ["provider_name", "specialty", "facility_name", "region", "state", "clinical_category"]
FILTER_FIELDS = ["region", "clinical_category", "encounter_type", "payer_type"]
DEFAULT_SELECTION = {"region": ["North Basin", "Front Range"], "clinical_category": [],
                     "encounter_type": [], "payer_type": ["Medicare", "Medicaid"]}


def wide_dataset(star: EncounterStar) -> DataFrame:
    """Encounters with provider, facility and diagnosis attributes and a
    0-or-100 column per outcome flag."""
    df = star.wide(*WIDE_ATTRIBUTES, keep=WIDE_COLUMNS)
    return with_percent(df, {"readmit_pct": "readmitted_30d", "mortality_pct": "mortality_flag",
                             "complication_pct": "complication_flag"})


def encounters_wide(spark: SparkSession, folder: str) -> DataFrame:
    return wide_dataset(curated_star(spark, folder))


ENCOUNTERS_WIDE_SQL = CURATED_STAR_SQL + """
SELECT encounter_id, admit_date, encounter_type, payer_type, length_of_stay_days, total_charges, total_paid,
  readmitted_30d, mortality_flag, complication_flag, provider_name, specialty, facility_name, region, state,
  clinical_category, readmitted_30d * 100.0::DOUBLE AS readmit_pct, mortality_flag * 100.0::DOUBLE AS mortality_pct,
  complication_flag * 100.0::DOUBLE AS complication_pct
FROM wide
"""


# ---- counters ---------------------------------------------------------------

def kpi_encounters(spark: SparkSession, folder: str) -> DataFrame:
    return summarize(curated_star(spark, folder).fact, [], measures("encounters"))


def kpi_readmission_rate(spark: SparkSession, folder: str) -> DataFrame:
    return summarize(curated_star(spark, folder).fact, [], measures("readmission_rate"))


def kpi_complication_rate(spark: SparkSession, folder: str) -> DataFrame:
    return summarize(curated_star(spark, folder).fact, [], measures("complication_rate"))


KPI_ENCOUNTERS_SQL = CURATED_STAR_SQL + "SELECT count(*) AS encounters FROM curated"
KPI_READMISSION_RATE_SQL = CURATED_STAR_SQL + f"SELECT {R} AS readmission_rate FROM curated"
KPI_COMPLICATION_RATE_SQL = CURATED_STAR_SQL + f"SELECT {C} AS complication_rate FROM curated"


# ---- widgets ----------------------------------------------------------------

def widget(star: EncounterStar, by: Sequence[str], names: Sequence[str]) -> DataFrame:
    """One dashboard widget: named measures per group of dimension columns."""
    attrs = [c for c in by if c not in star.fact_columns]
    return summarize(star.wide(*attrs), by, measures(*names))


def readmission_by_facility(spark: SparkSession, folder: str) -> DataFrame:
    return widget(curated_star(spark, folder), ["facility_name"], ["readmission_rate"])


def encounters_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return widget(curated_star(spark, folder), ["clinical_category"], ["encounters"])


def complication_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return widget(curated_star(spark, folder), ["clinical_category"], ["complication_rate"])


def stay_by_specialty(spark: SparkSession, folder: str) -> DataFrame:
    return widget(curated_star(spark, folder), ["specialty"], ["avg_length_of_stay"])


def monthly_volume(star: EncounterStar, by: Sequence[str] = ("region",)) -> DataFrame:
    """Encounters per admission month (first day) and series."""
    df = star.wide(*[c for c in by if c not in star.fact_columns])
    return summarize(df, [period_start("admit_date", "month").alias("month"), *by], measures("encounters"))


def monthly_volume_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_volume(curated_star(spark, folder))


def provider_summary(spark: SparkSession, folder: str) -> DataFrame:
    return widget(curated_star(spark, folder), ["provider_name", "specialty", "facility_name"],
                  ["encounters", "readmission_rate", "complication_rate", "avg_length_of_stay"])


READMISSION_BY_FACILITY_SQL = CURATED_STAR_SQL + f"SELECT facility_name, {R} AS readmission_rate FROM wide GROUP BY 1"
ENCOUNTERS_BY_CATEGORY_SQL = CURATED_STAR_SQL + "SELECT clinical_category, count(*) AS encounters FROM wide GROUP BY 1"
COMPLICATION_BY_CATEGORY_SQL = CURATED_STAR_SQL + f"SELECT clinical_category, {C} AS complication_rate FROM wide GROUP BY 1"
STAY_BY_SPECIALTY_SQL = CURATED_STAR_SQL + "SELECT specialty, avg(length_of_stay_days) AS avg_length_of_stay FROM wide GROUP BY 1"
MONTHLY_VOLUME_BY_REGION_SQL = CURATED_STAR_SQL + (
    "SELECT date_trunc('month', admit_date)::DATE AS month, region, count(*) AS encounters FROM wide GROUP BY 1, 2")
PROVIDER_SUMMARY_SQL = CURATED_STAR_SQL + f"""
SELECT provider_name, specialty, facility_name, count(*) AS encounters, {R} AS readmission_rate,
  {C} AS complication_rate, avg(length_of_stay_days) AS avg_length_of_stay
FROM wide GROUP BY 1, 2, 3
"""


# ---- global filters -----------------------------------------------------------

def filter_lists(star: EncounterStar) -> DataFrame:
    """Distinct values of the four global filter fields, in one scan."""
    return distinct_values(star.wide("region", "clinical_category"), FILTER_FIELDS)


def filter_value_lists(spark: SparkSession, folder: str) -> DataFrame:
    return filter_lists(curated_star(spark, folder))


FILTER_VALUE_LISTS_SQL = CURATED_STAR_SQL + """
SELECT DISTINCT * FROM (
  SELECT 'region' AS filter, region AS value FROM wide
  UNION ALL SELECT 'clinical_category', clinical_category FROM wide
  UNION ALL SELECT 'encounter_type', encounter_type FROM wide
  UNION ALL SELECT 'payer_type', payer_type FROM wide
) WHERE value IS NOT NULL
"""


def kpis_under(star: EncounterStar, selection: Mapping[str, Sequence]) -> DataFrame:
    """The three counters under a filter selection."""
    df = apply_filters(star.wide("region", "clinical_category"), selection)
    return summarize(df, [], measures("encounters", "readmission_rate", "complication_rate"))


def filtered_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return kpis_under(curated_star(spark, folder), DEFAULT_SELECTION)


FILTERED_KPIS_SQL = CURATED_STAR_SQL + f"""
SELECT count(*) AS encounters, {R} AS readmission_rate, {C} AS complication_rate FROM wide
WHERE region IN ('North Basin', 'Front Range') AND payer_type IN ('Medicare', 'Medicaid')
"""


def top_readmission_facilities(star: EncounterStar, n: int = 3) -> DataFrame:
    """The ``n`` facilities with the highest readmission rate (ties by name),
    as picked from the readmission-by-facility widget."""
    by_facility = widget(star, ["facility_name"], ["readmission_rate"])
    return by_facility.orderBy(F.desc_nulls_last("readmission_rate"), F.asc("facility_name")).limit(n)


def category_counts_for(star: EncounterStar, picked: DataFrame | Sequence[str]) -> DataFrame:
    """Counts and complication rate per clinical category, restricted to the
    picked facilities (cross-filter)."""
    df = cross_filter(star.wide("facility_name", "clinical_category"), picked, "facility_name")
    return summarize(df, ["clinical_category"], measures("encounters", "complication_rate"))


def cross_filtered_counts(spark: SparkSession, folder: str) -> DataFrame:
    star = curated_star(spark, folder)
    return category_counts_for(star, top_readmission_facilities(star))


CROSS_FILTERED_COUNTS_SQL = CURATED_STAR_SQL + f""",
picked AS (
  SELECT facility_name FROM (SELECT facility_name, {R} AS r FROM wide GROUP BY 1)
  ORDER BY r DESC NULLS LAST, facility_name ASC LIMIT 3
)
SELECT clinical_category, count(*) AS encounters, {C} AS complication_rate
FROM wide WHERE facility_name IN (SELECT facility_name FROM picked WHERE facility_name IS NOT NULL)
GROUP BY 1
"""


# ---- every widget in one pass ---------------------------------------------------

WIDGET_SETS = {
    "total": [],
    "facility": ["facility_name"],
    "category": ["clinical_category"],
    "specialty": ["specialty"],
    "month_region": ["month", "region"],
    "provider": ["provider_name", "specialty", "facility_name"],
}
SET_KEYS = ["facility_name", "clinical_category", "specialty", "month", "region", "provider_name"]


def widget_grouping_sets(star: EncounterStar, selection: Mapping[str, Sequence] | None = None) -> DataFrame:
    """Counts and rates behind all dashboard widgets from one scan of the
    joined star: one row per group of each grouping set."""
    df = star.wide("facility_name", "clinical_category", "specialty", "region", "provider_name")
    if selection:
        df = apply_filters(df, selection)
    keys = [(k, period_start("admit_date", "month") if k == "month" else F.col(k)) for k in SET_KEYS]
    df = df.select(*[e.alias(k) for k, e in keys], "readmitted_30d", "complication_flag", "length_of_stay_days")
    return grouping_sets(df, WIDGET_SETS, [(k, F.col(k)) for k in SET_KEYS],
                         measures("encounters", "readmission_rate", "complication_rate", "avg_length_of_stay"))


def dashboard_grouping_sets(spark: SparkSession, folder: str) -> DataFrame:
    return widget_grouping_sets(curated_star(spark, folder))


def _set_sql(name: str, keys: Sequence[str]) -> str:
    cols = ", ".join(k if k in keys else f"NULL AS {k}" for k in SET_KEYS)
    group = f" GROUP BY {', '.join(keys)}" if keys else ""
    return (f"SELECT '{name}' AS grouping, {cols}, count(*) AS encounters, {R} AS readmission_rate, "
            f"{C} AS complication_rate, avg(length_of_stay_days) AS avg_length_of_stay FROM w{group}")


DASHBOARD_GROUPING_SETS_SQL = CURATED_STAR_SQL + (
    ", w AS (SELECT *, date_trunc('month', admit_date)::DATE AS month FROM wide)\n"
    + "\nUNION ALL\n".join(_set_sql(n, k) for n, k in WIDGET_SETS.items())
)


def refresh(star: EncounterStar, selection: Mapping[str, Sequence]) -> DataFrame:
    """All nine widget results under one filter selection (one grouping-sets
    pass) followed by the four filter value lists (over the whole star, so a
    user can widen the selection again). Filter rows carry ``filter`` and
    ``value``; widget rows carry the set name in ``grouping``."""
    widgets = widget_grouping_sets(star, selection).withColumns(
        {"filter": F.lit(None).cast("string"), "value": F.lit(None).cast("string")})
    lists = filter_lists(star).select(
        F.lit("filter").alias("grouping"), *[F.lit(None).cast(widgets.schema[k].dataType).alias(k) for k in SET_KEYS],
        F.lit(None).cast("long").alias("encounters"),
        *[F.lit(None).cast("double").alias(c) for c in ("readmission_rate", "complication_rate", "avg_length_of_stay")],
        "filter", "value")
    return widgets.unionByName(lists)


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return refresh(curated_star(spark, folder), DEFAULT_SELECTION)
