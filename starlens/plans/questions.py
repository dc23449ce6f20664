"""Analyst questions, each a metric query: measures defined once, evaluated
at a requested grain under filters and a volume floor."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions import measures as M
from starlens.functions.columns import period_start
from starlens.operators.filters import apply_filters, in_range, year_bounds
from starlens.functions.measures import rate_rounded
from starlens.plans.curation import CURATED_STAR_SQL, EncounterStar, curated_star
from starlens.plans.metrics import ENCOUNTER_MEASURES, sql_rate, sql_rate_rounded
from starlens.plans.workbook import KNEE_REPLACEMENT

R, C, MR = sql_rate("readmitted_30d"), sql_rate("complication_flag"), sql_rate("mortality_flag")

# Business terms that stand for a predicate.
NAMED_FILTERS = {
    "knee replacement": ("primary_procedure_code", KNEE_REPLACEMENT),
    "inpatient": ("encounter_type", "Inpatient"),
}


def named_filter(term: str) -> Column:
    """The condition of a business term; an unknown term is an error."""
    known = NAMED_FILTERS.get(term.strip().lower())
    if known is None:
        raise ValueError(f"unknown term {term!r}; known are {', '.join(sorted(NAMED_FILTERS))}")
    return F.col(known[0]) == F.lit(known[1])


def outcomes_by_region(star: EncounterStar, term: str) -> DataFrame:
    """Volume, outcome rates and mean stay per region of what ``term`` names."""
    rates = {"readmission_rate": "readmitted_30d", "mortality_rate": "mortality_flag",
             "complication_rate": "complication_flag"}
    return star.wide("region").where(named_filter(term)).groupBy("region").agg(
        F.count("*").alias("encounters"), *(rate_rounded(flag, 1).alias(name) for name, flag in rates.items()),
        F.avg("length_of_stay_days").alias("avg_length_of_stay"))


def filter_named(spark: SparkSession, folder: str) -> DataFrame:
    """Outcomes of knee replacements by region."""
    return outcomes_by_region(curated_star(spark, folder), "knee replacement")


def metric(star: EncounterStar, names: Sequence[str], by: Sequence[str] = (),
           where: Column | Mapping[str, Sequence] | None = None, min_count: int | None = None) -> DataFrame:
    """Evaluate named measures at grain ``by`` over curated encounters.

    Dimension columns are joined by declared keys, only those the grain and
    filter need. ``where`` is a Column or a multi-select mapping; groups with
    fewer than ``min_count`` rows are dropped. Rates are recomputed from sums
    and counts at this grain. Always returns the row count as ``encounters``.
    """
    needed = [c for c in by if c not in star.fact_columns]
    if isinstance(where, Mapping):
        needed += [c for c in where if c not in star.fact_columns and c not in needed]
    df = star.wide(*needed) if needed else star.fact
    if isinstance(where, Mapping):
        df = apply_filters(df, where)
    elif where is not None:
        df = df.where(where)
    names = ["encounters", *[n for n in names if n != "encounters"]]
    out = df.groupBy(*by).agg(*ENCOUNTER_MEASURES.columns(names)) if by else df.agg(*ENCOUNTER_MEASURES.columns(names))
    if min_count is not None:
        out = out.where(F.col("encounters") >= min_count)
    return out


def metric_query(spark: SparkSession, folder: str) -> DataFrame:
    return metric(curated_star(spark, folder),
                  ["readmission_rate", "mortality_rate", "complication_rate", "avg_length_of_stay"],
                  by=["specialty", "region"], where=F.col("encounter_type") == "Inpatient", min_count=100)


METRIC_QUERY_SQL = CURATED_STAR_SQL + f"""
SELECT specialty, region, count(*) AS encounters, {R} AS readmission_rate, {MR} AS mortality_rate,
  {C} AS complication_rate, avg(length_of_stay_days) AS avg_length_of_stay
FROM wide WHERE encounter_type = 'Inpatient' GROUP BY 1, 2 HAVING count(*) >= 100
"""


def latest_admit(star: EncounterStar) -> Column:
    """The latest admission date among curated rows, as a scalar subquery in
    the same plan (no separate job)."""
    return star.fact.select(F.max("admit_date")).scalar()


def encounters_in_year(star: EncounterStar, year: int = 2024) -> DataFrame:
    start, end = year_bounds(year)
    return in_range(star.wide("region"), "admit_date", start, end).groupBy("region").agg(M.rows().alias("encounters"))


def encounters_in_year_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return encounters_in_year(curated_star(spark, folder), 2024)


ENCOUNTERS_IN_YEAR_BY_REGION_SQL = CURATED_STAR_SQL + """
SELECT region, count(*) AS encounters FROM wide
WHERE admit_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY 1
"""


def top_providers(star: EncounterStar, k: int = 10, min_encounters: int = 200) -> DataFrame:
    df = star.wide("provider_name", "specialty")
    g = df.groupBy("provider_name", "specialty").agg(
        M.rows().alias("encounters"), M.rate("readmitted_30d").alias("__r"),
        M.rate_rounded("readmitted_30d", 1).alias("readmit_rate_pct"))
    g = g.where(F.col("encounters") >= min_encounters)
    return (g.orderBy(F.desc_nulls_last("__r"), F.asc_nulls_first("provider_name"), F.asc_nulls_first("specialty"))
            .limit(k).select("provider_name", "specialty", "encounters", "readmit_rate_pct"))


def top_providers_by_readmission(spark: SparkSession, folder: str) -> DataFrame:
    return top_providers(curated_star(spark, folder), 10, 200)


TOP_PROVIDERS_BY_READMISSION_SQL = CURATED_STAR_SQL + f"""
SELECT provider_name, specialty, encounters, readmit_rate_pct FROM (
  SELECT provider_name, specialty, count(*) AS encounters, {R} AS r,
    {sql_rate_rounded("readmitted_30d", 1)} AS readmit_rate_pct
  FROM wide GROUP BY 1, 2 HAVING count(*) >= 200
) ORDER BY r DESC NULLS LAST, provider_name ASC NULLS FIRST, specialty ASC NULLS FIRST LIMIT 10
"""


def procedure_stay(star: EncounterStar, code: str = KNEE_REPLACEMENT) -> DataFrame:
    rows = star.fact.where(F.col("primary_procedure_code") == F.lit(code))
    return rows.agg(M.rows().alias("encounters"), M.mean("length_of_stay_days").alias("avg_length_of_stay")) \
        .select(F.lit(code).alias("procedure_code"), "encounters", "avg_length_of_stay")


def procedure_avg_stay(spark: SparkSession, folder: str) -> DataFrame:
    return procedure_stay(curated_star(spark, folder))


PROCEDURE_AVG_STAY_SQL = CURATED_STAR_SQL + """
SELECT '27447' AS procedure_code, count(*) AS encounters, avg(length_of_stay_days) AS avg_length_of_stay
FROM curated WHERE primary_procedure_code = '27447'
"""


def recent_volume(star: EncounterStar, months: int = 24, as_of: dt.date | None = None) -> DataFrame:
    """Monthly volume over the ``months`` calendar months ending with
    ``as_of``'s month (default: the latest admission)."""
    anchor = F.lit(as_of) if as_of is not None else latest_admit(star)
    start = F.add_months(F.trunc(anchor, "month"), -(months - 1))
    rows = star.fact.where((F.col("admit_date") >= start) & (F.col("admit_date") <= anchor))
    return rows.groupBy(period_start("admit_date", "month").alias("month")).agg(M.rows().alias("encounters"))


def recent_monthly_volume(spark: SparkSession, folder: str) -> DataFrame:
    return recent_volume(curated_star(spark, folder))


RECENT_MONTHLY_VOLUME_SQL = CURATED_STAR_SQL + """,
a AS (SELECT max(admit_date) AS as_of FROM curated)
SELECT date_trunc('month', admit_date)::DATE AS month, count(*) AS encounters FROM curated, a
WHERE admit_date >= date_trunc('month', as_of) - INTERVAL 23 MONTH AND admit_date <= as_of GROUP BY 1
"""


def facilities_ranked_by_complication(star: EncounterStar, min_encounters: int = 200) -> DataFrame:
    g = star.wide("facility_name").groupBy("facility_name").agg(
        M.rows().alias("encounters"), M.rate("complication_flag").alias("__r"),
        M.rate_rounded("complication_flag", 1).alias("comp_rate_pct"))
    return (g.where(F.col("encounters") >= min_encounters)
            .orderBy(F.desc_nulls_last("__r"), "facility_name").select("facility_name", "encounters", "comp_rate_pct"))


def facilities_by_complication(spark: SparkSession, folder: str) -> DataFrame:
    return facilities_ranked_by_complication(curated_star(spark, folder))


FACILITIES_BY_COMPLICATION_SQL = CURATED_STAR_SQL + f"""
SELECT facility_name, encounters, comp_rate_pct FROM (
  SELECT facility_name, count(*) AS encounters, {C} AS r, {sql_rate_rounded("complication_flag", 1)} AS comp_rate_pct
  FROM wide GROUP BY 1 HAVING count(*) >= 200) ORDER BY r DESC NULLS LAST
"""


def mortality_by_category(spark: SparkSession, folder: str) -> DataFrame:
    df = curated_star(spark, folder).wide("clinical_category")
    return df.groupBy("clinical_category").agg(
        M.rows().alias("encounters"), M.rate_rounded("mortality_flag", 1).alias("mortality_rate_pct"))


MORTALITY_BY_CATEGORY_SQL = CURATED_STAR_SQL + f"""
SELECT clinical_category, count(*) AS encounters, {sql_rate_rounded("mortality_flag", 1)} AS mortality_rate_pct
FROM wide GROUP BY 1
"""


def avg_paid_by_payer(spark: SparkSession, folder: str) -> DataFrame:
    df = curated_star(spark, folder).fact
    return df.groupBy("payer_type").agg(M.rows().alias("encounters"),
                                        M.money_mean_rounded("total_paid", 0).alias("avg_paid"))


AVG_PAID_BY_PAYER_SQL = CURATED_STAR_SQL + """
SELECT payer_type, count(*) AS encounters,
  CASE WHEN count(total_paid) > 0 THEN ((sum(round(total_paid * 100)::BIGINT) * 2 + count(total_paid) * 100)
    // (count(total_paid) * 200))::DOUBLE END AS avg_paid
FROM curated GROUP BY 1
"""


def top_facility(star: EncounterStar, min_encounters: int = 500) -> DataFrame:
    g = star.wide("facility_name").groupBy("facility_name").agg(
        M.rows().alias("encounters"), M.rate("readmitted_30d").alias("__r"),
        M.rate_rounded("readmitted_30d", 1).alias("readmit_rate_pct"))
    g = g.where((F.col("encounters") >= min_encounters) & F.col("__r").isNotNull())
    return g.orderBy(F.desc("__r"), F.asc_nulls_first("facility_name")).limit(1) \
        .select("facility_name", "encounters", "readmit_rate_pct")


def top_facility_by_readmission(spark: SparkSession, folder: str) -> DataFrame:
    return top_facility(curated_star(spark, folder), 500)


TOP_FACILITY_BY_READMISSION_SQL = CURATED_STAR_SQL + f"""
SELECT facility_name, encounters, readmit_rate_pct FROM (
  SELECT facility_name, count(*) AS encounters, {R} AS r, {sql_rate_rounded("readmitted_30d", 1)} AS readmit_rate_pct
  FROM wide GROUP BY 1 HAVING count(*) >= 500 AND {R} IS NOT NULL
) ORDER BY r DESC, facility_name ASC NULLS FIRST LIMIT 1
"""


def quarter_readmissions(star: EncounterStar, as_of: dt.date | None = None) -> DataFrame:
    """Encounters and readmissions per facility in the calendar quarter that
    contains ``as_of`` (default: the latest admission)."""
    anchor = F.lit(as_of) if as_of is not None else latest_admit(star)
    start = F.trunc(anchor, "quarter")
    end = F.date_sub(F.add_months(start, 3), 1)
    rows = star.wide("facility_name").where(F.col("admit_date").between(start, end))
    return rows.groupBy("facility_name").agg(M.rows().alias("encounters"),
                                             F.sum("readmitted_30d").cast("long").alias("readmissions"))


def quarter_readmissions_by_facility(spark: SparkSession, folder: str) -> DataFrame:
    return quarter_readmissions(curated_star(spark, folder))


QUARTER_READMISSIONS_BY_FACILITY_SQL = CURATED_STAR_SQL + """,
a AS (SELECT date_trunc('quarter', max(admit_date))::DATE AS q0 FROM curated)
SELECT facility_name, count(*) AS encounters, sum(readmitted_30d)::BIGINT AS readmissions
FROM wide, a WHERE admit_date >= q0 AND admit_date < q0 + INTERVAL 3 MONTH GROUP BY 1
"""
