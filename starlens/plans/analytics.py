"""Further analyses over the curated star: facility scorecards, peer
benchmarks, distributions, drill-downs, percentiles, patient revisits and
distinct counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.functions import measures as M
from starlens.functions.columns import band, period_start, round_ratio
from starlens.operators.quantiles import approx_percentiles, exact_percentiles
from starlens.operators.summaries import detail, drill, drill_levels, share_within
from starlens.operators.windows import top_n_per_group
from starlens.plans.curation import CURATED_STAR_SQL, EncounterStar, curated_star
from starlens.plans.metrics import measures, sql_money_mean, sql_rate, sql_round_ratio

R, C, MR = sql_rate("readmitted_30d"), sql_rate("complication_flag"), sql_rate("mortality_flag")


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` treating null as a value, keys kept once."""
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])


# ---- facility scorecard ------------------------------------------------------------

def facility_scores(star: EncounterStar) -> DataFrame:
    """Volume, all outcome rates, mean stay, money and the percentile rank of
    readmission within the region, per facility."""
    g = star.wide("region", "facility_name").groupBy("region", "facility_name").agg(
        *measures("encounters", "readmission_rate", "mortality_rate", "complication_rate",
                  "avg_length_of_stay", "avg_paid", "paid_to_charge"))
    w = Window.partitionBy("region").orderBy(F.asc_nulls_first("readmission_rate"))
    return g.withColumn("readmission_pctile", F.percent_rank().over(w))


def facility_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return facility_scores(curated_star(spark, folder))


FACILITY_SCORECARD_SQL = CURATED_STAR_SQL + f""",
g AS (
  SELECT region, facility_name, count(*) AS encounters, {R} AS readmission_rate, {MR} AS mortality_rate,
    {C} AS complication_rate, avg(length_of_stay_days) AS avg_length_of_stay, {sql_money_mean("total_paid")} AS avg_paid,
    CASE WHEN sum(CASE WHEN total_paid IS NOT NULL AND total_charges IS NOT NULL THEN total_charges::DECIMAL(18,2) END) <> 0
      THEN sum(CASE WHEN total_paid IS NOT NULL AND total_charges IS NOT NULL THEN total_paid::DECIMAL(18,2) END)::DOUBLE
         / sum(CASE WHEN total_paid IS NOT NULL AND total_charges IS NOT NULL THEN total_charges::DECIMAL(18,2) END)::DOUBLE
    END AS paid_to_charge
  FROM wide GROUP BY 1, 2
)
SELECT *, percent_rank() OVER (PARTITION BY region ORDER BY readmission_rate ASC NULLS FIRST) AS readmission_pctile FROM g
"""


# ---- specialty peer benchmark ---------------------------------------------------------

def specialty_benchmark(star: EncounterStar, min_encounters: int = 200) -> DataFrame:
    """Each provider's complication rate against the pooled rate of its
    specialty (all its rows, before the volume floor)."""
    g = star.wide("specialty", "provider_name").groupBy("specialty", "provider_id", "provider_name").agg(
        M.rows().alias("encounters"), F.sum("complication_flag").alias("__s"),
        F.count("complication_flag").alias("__c"), M.rate("complication_flag").alias("complication_rate"))
    # pooled rate per specialty from an aggregate joined back (null-safe on a
    # missing specialty), not a window over all of a specialty's providers
    pooled = g.groupBy("specialty").agg(
        F.try_divide(F.sum("__s").cast("double") * F.lit(100.0), F.sum("__c")).alias("pooled_rate"))
    kept = g.where(F.col("encounters") >= min_encounters)
    return (_null_safe_join(kept, pooled, ["specialty"], "left")
            .withColumn("delta_pts", F.col("complication_rate") - F.col("pooled_rate"))
            .select("specialty", "provider_id", "provider_name", "encounters", "complication_rate",
                    "pooled_rate", "delta_pts"))


def specialty_peer_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    return specialty_benchmark(curated_star(spark, folder))


SPECIALTY_PEER_BENCHMARK_SQL = CURATED_STAR_SQL + f""",
g AS (SELECT specialty, provider_id, provider_name, count(*) AS encounters, sum(complication_flag) AS s,
        count(complication_flag) AS c, {C} AS complication_rate FROM wide GROUP BY 1, 2, 3),
p AS (SELECT *, sum(s) OVER (PARTITION BY specialty)::DOUBLE * 100.0
        / NULLIF(sum(c) OVER (PARTITION BY specialty), 0) AS pooled_rate FROM g)
SELECT specialty, provider_id, provider_name, encounters, complication_rate, pooled_rate,
  complication_rate - pooled_rate AS delta_pts
FROM p WHERE encounters >= 200
"""


# ---- facility monthly trend --------------------------------------------------------------

def facility_monthly_trend(star: EncounterStar) -> DataFrame:
    """Per facility and month present: readmission rate, change from the
    facility's previous present month, and the pooled rate over this and up to
    two earlier present months."""
    g = star.wide("facility_name").groupBy("facility_name", period_start("admit_date", "month").alias("month")).agg(
        M.rows().alias("encounters"), F.sum("readmitted_30d").alias("readmissions"),
        F.count("readmitted_30d").alias("__flagged"), M.rate("readmitted_30d").alias("readmission_rate"))
    w = Window.partitionBy("facility_name").orderBy("month")
    roll = w.rowsBetween(-2, 0)
    return (g.withColumn("rate_change", F.col("readmission_rate") - F.lag("readmission_rate").over(w))
            .withColumn("rolling_3mo_rate", F.try_divide(
                F.sum("readmissions").over(roll).cast("double") * F.lit(100.0), F.sum("__flagged").over(roll)))
            .select("facility_name", "month", "encounters", "readmissions", "readmission_rate", "rate_change",
                    "rolling_3mo_rate"))


def facility_monthly_readmission_trend(spark: SparkSession, folder: str) -> DataFrame:
    return facility_monthly_trend(curated_star(spark, folder))


FACILITY_MONTHLY_READMISSION_TREND_SQL = CURATED_STAR_SQL + f""",
g AS (SELECT facility_name, date_trunc('month', admit_date)::DATE AS month, count(*) AS encounters,
        sum(readmitted_30d) AS readmissions, count(readmitted_30d) AS flagged, {R} AS readmission_rate
      FROM wide GROUP BY 1, 2)
SELECT facility_name, month, encounters, readmissions, readmission_rate,
  readmission_rate - lag(readmission_rate) OVER (PARTITION BY facility_name ORDER BY month) AS rate_change,
  sum(readmissions) OVER w::DOUBLE * 100.0 / NULLIF(sum(flagged) OVER w, 0) AS rolling_3mo_rate
FROM g WINDOW w AS (PARTITION BY facility_name ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""


# ---- shares and distributions --------------------------------------------------------------

def payer_share_by_region(spark: SparkSession, folder: str) -> DataFrame:
    g = curated_star(spark, folder).wide("region").groupBy("region", "payer_type").agg(M.rows().alias("enc"))
    return share_within(g, "enc", ["region"], "share_pct")


PAYER_SHARE_BY_REGION_SQL = CURATED_STAR_SQL + """
SELECT region, payer_type, count(*) AS enc, count(*)::DOUBLE * 100.0 / sum(count(*)) OVER (PARTITION BY region) AS share_pct
FROM wide GROUP BY 1, 2
"""


def complication_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    df = curated_star(spark, folder).wide("clinical_category").where(F.col("complication_flag") == 1)
    g = df.groupBy("clinical_category", "complication_type").agg(M.rows().alias("complications"))
    return share_within(g, "complications", ["clinical_category"], "share_pct")


COMPLICATION_TYPE_MIX_SQL = CURATED_STAR_SQL + """
SELECT clinical_category, complication_type, count(*) AS complications,
  count(*)::DOUBLE * 100.0 / sum(count(*)) OVER (PARTITION BY clinical_category) AS share_pct
FROM wide WHERE complication_flag = 1 GROUP BY 1, 2
"""

STAY_CAP = 14


def stay_histogram(star: EncounterStar, cap: int = STAY_CAP) -> DataFrame:
    """Stay lengths per encounter type, ``cap`` meaning that many days or
    more, with the cumulative percentage within the type."""
    df = star.fact.where(F.col("length_of_stay_days").isNotNull())
    g = df.groupBy("encounter_type", F.least(F.col("length_of_stay_days"), F.lit(cap)).alias("stay_days")).agg(
        M.rows().alias("encounters"))
    w = Window.partitionBy("encounter_type").orderBy("stay_days")
    upto = F.sum("encounters").over(w.rangeBetween(Window.unboundedPreceding, 0))
    total = F.sum("encounters").over(Window.partitionBy("encounter_type"))
    return g.withColumn("cumulative_pct", upto.cast("double") * F.lit(100.0) / total)


def stay_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return stay_histogram(curated_star(spark, folder))


STAY_DISTRIBUTION_SQL = CURATED_STAR_SQL + """,
g AS (SELECT encounter_type, least(length_of_stay_days, 14) AS stay_days, count(*) AS encounters
      FROM curated WHERE length_of_stay_days IS NOT NULL GROUP BY 1, 2)
SELECT encounter_type, stay_days, encounters,
  sum(encounters) OVER (PARTITION BY encounter_type ORDER BY stay_days RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DOUBLE
    * 100.0 / sum(encounters) OVER (PARTITION BY encounter_type) AS cumulative_pct
FROM g
"""


# ---- risk adjustment ----------------------------------------------------------------------------

def observed_expected(star: EncounterStar) -> DataFrame:
    """Observed against expected readmissions per provider, the expectation
    being each row's diagnosis-level readmission rate.

    Rows are first reduced to (provider, diagnosis) counts, so the join with
    the per-diagnosis rates and the final sum run over small inputs, and a
    busy provider is combined on each map task first.
    """
    rows = star.fact.where(F.col("readmitted_30d").isNotNull())
    code_rates = rows.groupBy("primary_icd10_code").agg(
        (F.sum("readmitted_30d").cast("double") / F.count(F.lit(1))).alias("__rate"))
    pairs = rows.groupBy("provider_id", "primary_icd10_code").agg(
        F.count(F.lit(1)).alias("__n"), F.sum("readmitted_30d").alias("__obs"))
    g = pairs.join(code_rates, "primary_icd10_code").groupBy("provider_id").agg(
        F.sum("__n").alias("encounters"), F.sum("__obs").cast("long").alias("observed"),
        F.sum(F.col("__n") * F.col("__rate")).alias("expected"))
    names = star.dims["providers"].select("provider_id", "provider_name")
    return (g.join(names, "provider_id", "left")
            .withColumn("oe_ratio", F.when(F.col("expected") != 0, F.col("observed") / F.col("expected")))
            .select("provider_id", "provider_name", "encounters", "observed", "expected", "oe_ratio"))


def risk_adjusted_readmission(spark: SparkSession, folder: str) -> DataFrame:
    return observed_expected(curated_star(spark, folder))


RISK_ADJUSTED_READMISSION_SQL = CURATED_STAR_SQL + """,
r AS (SELECT * FROM wide WHERE readmitted_30d IS NOT NULL),
cr AS (SELECT primary_icd10_code, sum(readmitted_30d)::DOUBLE / count(*) AS rate FROM r GROUP BY 1),
g AS (SELECT provider_id, any_value(provider_name) AS provider_name, count(*) AS encounters,
        sum(readmitted_30d)::BIGINT AS observed, sum(cr.rate) AS expected
      FROM r JOIN cr USING (primary_icd10_code) GROUP BY 1)
SELECT provider_id, provider_name, encounters, observed, expected,
  CASE WHEN expected <> 0 THEN observed / expected END AS oe_ratio FROM g
"""


# ---- patient revisits -----------------------------------------------------------------------------

RETURN_WINDOW_DAYS = 30


def revisit_gaps(star: EncounterStar, days: int = RETURN_WINDOW_DAYS) -> DataFrame:
    """Each encounter's next encounter of the same patient (by admission
    date, then encounter id), the gap from discharge to that admission, and
    whether it is a return within ``days``.

    The next encounter is found within each patient-day first, and across
    days from a table of one row per patient-day. No window ever holds all of
    one patient's encounters, so a patient with a huge history is split over
    many tasks.
    """
    base = star.fact.select("encounter_id", "patient_id", "admit_date", "discharge_date", "readmitted_30d")
    same_day = Window.partitionBy("patient_id", "admit_date").orderBy("encounter_id")
    base = base.withColumn("__next_same_day", F.lead("encounter_id").over(same_day))
    day_rows = base.groupBy("patient_id", "admit_date").agg(F.min("encounter_id").alias("__first"))
    by_day = Window.partitionBy("patient_id").orderBy("admit_date")
    day_rows = (day_rows.withColumn("__next_day_first", F.lead("__first").over(by_day))
                .withColumn("__next_day", F.lead("admit_date").over(by_day)).drop("__first"))
    j = base.join(day_rows, ["patient_id", "admit_date"], "left")
    next_id = F.coalesce(F.col("__next_same_day"), F.col("__next_day_first"))
    next_admit = F.when(F.col("__next_same_day").isNotNull(), F.col("admit_date")).otherwise(F.col("__next_day"))
    gap = F.datediff(next_admit, F.col("discharge_date"))
    return j.select(
        "encounter_id", "patient_id", next_id.alias("next_encounter_id"), gap.alias("gap_days"),
        F.coalesce(gap.between(0, days), F.lit(False)).cast("int").alias("returned"), "readmitted_30d")


def patient_revisit_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return revisit_gaps(curated_star(spark, folder))


PATIENT_REVISIT_GAPS_SQL = CURATED_STAR_SQL + """,
o AS (SELECT encounter_id, patient_id, discharge_date, readmitted_30d,
        lead(encounter_id) OVER w AS next_encounter_id, lead(admit_date) OVER w AS next_admit
      FROM curated WINDOW w AS (PARTITION BY patient_id ORDER BY admit_date, encounter_id))
SELECT encounter_id, patient_id, next_encounter_id, datediff('day', discharge_date, next_admit)::INTEGER AS gap_days,
  coalesce(datediff('day', discharge_date, next_admit) BETWEEN 0 AND 30, false)::INTEGER AS returned, readmitted_30d
FROM o
"""


# ---- providers away from their home facility -----------------------------------------------------------

def cross_facility_mix(star: EncounterStar) -> DataFrame:
    df = star.wide("primary_facility_id")
    away = F.col("primary_facility_id").isNull() | (F.col("facility_id") != F.col("primary_facility_id"))
    g = df.groupBy("provider_id").agg(
        F.first("primary_facility_id", ignorenulls=True).alias("primary_facility_id"),
        M.rows().alias("encounters"), F.count_if(away).alias("away_encounters"),
        F.count_distinct("facility_id").alias("facilities"))
    return g.select("provider_id", "primary_facility_id", "encounters", "away_encounters",
                    (F.col("away_encounters").cast("double") * F.lit(100.0) / F.col("encounters")).alias("away_pct"),
                    "facilities")


def provider_cross_facility_mix(spark: SparkSession, folder: str) -> DataFrame:
    return cross_facility_mix(curated_star(spark, folder))


PROVIDER_CROSS_FACILITY_MIX_SQL = CURATED_STAR_SQL + """
SELECT provider_id, any_value(primary_facility_id) AS primary_facility_id, count(*) AS encounters,
  count(*) FILTER (WHERE primary_facility_id IS NULL OR facility_id <> primary_facility_id) AS away_encounters,
  (count(*) FILTER (WHERE primary_facility_id IS NULL OR facility_id <> primary_facility_id))::DOUBLE * 100.0
    / count(*) AS away_pct,
  count(DISTINCT facility_id) AS facilities
FROM wide GROUP BY 1
"""


# ---- age bands -----------------------------------------------------------------------------------------

AGE_EDGES, AGE_LABELS = [40, 65], ["<40", "40-64", "65+"]


def age_band_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Volume and outcome rates per age band; a missing age falls in the
    last band, as the band rule is written."""
    df = curated_star(spark, folder).fact
    return df.groupBy(band("patient_age", AGE_EDGES, AGE_LABELS).alias("age_band")).agg(
        *measures("encounters", "readmission_rate", "mortality_rate", "complication_rate"))


AGE_BAND_OUTCOMES_SQL = CURATED_STAR_SQL + f"""
SELECT CASE WHEN patient_age < 40 THEN '<40' WHEN patient_age < 65 THEN '40-64' ELSE '65+' END AS age_band,
  count(*) AS encounters, {R} AS readmission_rate, {MR} AS mortality_rate, {C} AS complication_rate
FROM curated GROUP BY 1
"""


# ---- drill-downs --------------------------------------------------------------------------------------------

GEOGRAPHY = ["region", "facility_name", "provider_name"]


def geography_levels(star: EncounterStar) -> DataFrame:
    df = star.wide(*GEOGRAPHY)
    return drill_levels(df, GEOGRAPHY, measures("encounters", "readmission_rate", "complication_rate",
                                                 "avg_length_of_stay"))


def drill_down_geography(spark: SparkSession, folder: str) -> DataFrame:
    return geography_levels(curated_star(spark, folder))


DRILL_DOWN_GEOGRAPHY_SQL = CURATED_STAR_SQL + f"""
SELECT (3 - grouping(region) - grouping(facility_name) - grouping(provider_name))::INTEGER AS level,
  region, facility_name, provider_name, count(*) AS encounters, {R} AS readmission_rate, {C} AS complication_rate,
  avg(length_of_stay_days) AS avg_length_of_stay
FROM wide GROUP BY ROLLUP (region, facility_name, provider_name)
"""


def calendar_levels(star: EncounterStar) -> DataFrame:
    """Encounters and readmission rate per admission year, month and day, in
    one pass: each row contributes once per level."""
    levels = F.array(*[F.struct(F.lit(i).alias("level"), e.alias("period")) for i, e in (
        (1, F.trunc("admit_date", "year")), (2, F.trunc("admit_date", "month")), (3, F.col("admit_date")))])
    df = star.fact.select(F.explode(levels).alias("__l"), "readmitted_30d").select("__l.*", "readmitted_30d")
    return df.groupBy("level", "period").agg(*measures("encounters", "readmission_rate"))


def drill_down_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return calendar_levels(curated_star(spark, folder))


DRILL_DOWN_CALENDAR_SQL = CURATED_STAR_SQL + f"""
SELECT 1 AS level, date_trunc('year', admit_date)::DATE AS period, count(*) AS encounters, {R} AS readmission_rate FROM curated GROUP BY 2
UNION ALL SELECT 2, date_trunc('month', admit_date)::DATE, count(*), {R} FROM curated GROUP BY 2
UNION ALL SELECT 3, admit_date, count(*), {R} FROM curated GROUP BY 2
"""

DETAIL_COLUMNS = ["encounter_id", "patient_id", "admit_date", "discharge_date", "encounter_type",
                  "length_of_stay_days", "readmitted_30d", "complication_flag"]


def busiest_path(star: EncounterStar) -> DataFrame:
    """The (region, facility, provider) path with the most encounters, ties
    to the smaller names, as a one-row DataFrame."""
    g = star.wide(*GEOGRAPHY).groupBy(*GEOGRAPHY).agg(M.rows().alias("__n"))
    return g.orderBy(F.desc("__n"), *[F.asc_nulls_first(c) for c in GEOGRAPHY]).limit(1).select(*GEOGRAPHY)


def provider_step(star: EncounterStar, path: tuple | None = None) -> DataFrame:
    """One drill step: fix region and facility (default: the pair with the
    most encounters, ties to smaller names) and list measures per provider
    beneath it, recomputed from that provider's rows."""
    df = star.wide(*GEOGRAPHY)
    ms = measures("encounters", "readmission_rate", "complication_rate", "avg_length_of_stay")
    if path is not None:
        return drill(df, GEOGRAPHY, path, ms)
    top = (df.groupBy("region", "facility_name").agg(M.rows().alias("__n"))
           .orderBy(F.desc("__n"), F.asc_nulls_first("region"), F.asc_nulls_first("facility_name")).limit(1)
           .select("region", "facility_name"))
    return df.join(top, ["region", "facility_name"], "left_semi").groupBy(*GEOGRAPHY).agg(*ms)


def facility_provider_drill(spark: SparkSession, folder: str) -> DataFrame:
    return provider_step(curated_star(spark, folder))


FACILITY_PROVIDER_DRILL_SQL = CURATED_STAR_SQL + f""",
p AS (SELECT region, facility_name FROM wide GROUP BY 1, 2
      ORDER BY count(*) DESC, region ASC NULLS FIRST, facility_name ASC NULLS FIRST LIMIT 1)
SELECT region, facility_name, provider_name, count(*) AS encounters, {R} AS readmission_rate,
  {C} AS complication_rate, avg(length_of_stay_days) AS avg_length_of_stay
FROM wide JOIN p USING (region, facility_name) GROUP BY 1, 2, 3
"""


def detail_rows(star: EncounterStar, path: tuple | None = None) -> DataFrame:
    df = star.wide(*GEOGRAPHY)
    if path is not None:
        return detail(df, GEOGRAPHY, path, DETAIL_COLUMNS)
    return df.join(busiest_path(star), GEOGRAPHY, "left_semi").select(*DETAIL_COLUMNS)


def drill_to_detail(spark: SparkSession, folder: str) -> DataFrame:
    return detail_rows(curated_star(spark, folder))


DRILL_TO_DETAIL_SQL = CURATED_STAR_SQL + """,
p AS (SELECT region, facility_name, provider_name FROM wide GROUP BY 1, 2, 3
      ORDER BY count(*) DESC, region ASC NULLS FIRST, facility_name ASC NULLS FIRST, provider_name ASC NULLS FIRST LIMIT 1)
SELECT encounter_id, patient_id, admit_date, discharge_date, encounter_type, length_of_stay_days, readmitted_30d,
  complication_flag
FROM wide JOIN p USING (region, facility_name, provider_name)
"""


# ---- percentiles ----------------------------------------------------------------------------------------------

def charge_percentile_table(star: EncounterStar) -> DataFrame:
    df = star.wide("facility_name").select("facility_name", "total_charges", "total_paid")
    stacked = df.select("facility_name", F.explode(F.array(
        F.struct(F.lit("charges").alias("__m"), F.col("total_charges").alias("__v")),
        F.struct(F.lit("paid").alias("__m"), F.col("total_paid").alias("__v")))).alias("__s")) \
        .select("facility_name", "__s.*")
    q = exact_percentiles(stacked, ["facility_name", "__m"], "__v", {"p50": 0.5, "p90": 0.9})
    wide = q.groupBy("facility_name").agg(
        *[F.max(F.when(F.col("__m") == m, F.col(p))).alias(f"{m}_{p}") for m in ("charges", "paid") for p in ("p50", "p90")])
    present = df.select("facility_name").distinct()
    return _null_safe_join(present, wide, ["facility_name"]).select(
        "facility_name", "charges_p50", "charges_p90", "paid_p50", "paid_p90")


def charge_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return charge_percentile_table(curated_star(spark, folder))


CHARGE_PERCENTILES_SQL = CURATED_STAR_SQL + """
SELECT facility_name, quantile_cont(total_charges, 0.5) AS charges_p50, quantile_cont(total_charges, 0.9) AS charges_p90,
  quantile_cont(total_paid, 0.5) AS paid_p50, quantile_cont(total_paid, 0.9) AS paid_p90
FROM wide GROUP BY 1
"""


def approx_charge_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    df = curated_star(spark, folder).wide("facility_name")
    return approx_percentiles(df, ["facility_name"], "total_charges",
                              {"charges_p50_approx": 0.5, "charges_p90_approx": 0.9})


# ---- ranked lists --------------------------------------------------------------------------------------------

def best_providers_per_specialty(star: EncounterStar, n: int = 3, min_encounters: int = 200) -> DataFrame:
    g = star.wide("specialty", "provider_name").groupBy("specialty", "provider_id", "provider_name").agg(
        M.rows().alias("encounters"), M.rate("readmitted_30d").alias("readmission_rate"))
    g = g.where((F.col("encounters") >= min_encounters) & F.col("readmission_rate").isNotNull())
    return top_n_per_group(g, ["specialty"], [F.asc("readmission_rate"), F.asc("provider_id")], n,
                           salt=F.xxhash64("provider_id"))


def top3_providers_per_specialty(spark: SparkSession, folder: str) -> DataFrame:
    return best_providers_per_specialty(curated_star(spark, folder))


TOP3_PROVIDERS_PER_SPECIALTY_SQL = CURATED_STAR_SQL + f"""
SELECT * FROM (
  SELECT specialty, provider_id, provider_name, count(*) AS encounters, {R} AS readmission_rate,
    row_number() OVER (PARTITION BY specialty ORDER BY {R} ASC, provider_id ASC)::INTEGER AS position
  FROM wide GROUP BY 1, 2, 3 HAVING count(*) >= 200 AND {R} IS NOT NULL
) WHERE position <= 3
"""


def paid_to_charge_by_facility(spark: SparkSession, folder: str) -> DataFrame:
    df = curated_star(spark, folder).wide("facility_name").where(
        F.col("total_paid").isNotNull() & F.col("total_charges").isNotNull())
    def cents(c):
        return F.round(M.money(c) * 100).cast("decimal(38,0)")

    g = df.groupBy("facility_name", "payer_type").agg(
        F.sum(M.money("total_paid")).alias("__paid"), F.sum(M.money("total_charges")).alias("__charged"),
        F.sum(cents("total_paid")).alias("__pc"), F.sum(cents("total_charges")).alias("__cc"))
    return g.select("facility_name", "payer_type", F.col("__paid").cast("double").alias("paid"),
                    F.col("__charged").cast("double").alias("charged"),
                    round_ratio("__pc", "__cc", 2).alias("paid_to_charge"))


PAID_TO_CHARGE_BY_FACILITY_SQL = CURATED_STAR_SQL + f""",
g AS (SELECT facility_name, payer_type, sum(total_paid::DECIMAL(18,2)) AS paid, sum(total_charges::DECIMAL(18,2)) AS charged,
        sum(round(total_paid * 100)::BIGINT) AS pc, sum(round(total_charges * 100)::BIGINT) AS cc
      FROM wide WHERE total_paid IS NOT NULL AND total_charges IS NOT NULL GROUP BY 1, 2)
SELECT facility_name, payer_type, paid::DOUBLE AS paid, charged::DOUBLE AS charged,
  {sql_round_ratio("pc", "cc", 2)} AS paid_to_charge FROM g
"""


# ---- distinct patients ------------------------------------------------------------------------------------------

def distinct_patients(star: EncounterStar) -> DataFrame:
    g = star.wide("facility_name").groupBy("facility_name").agg(
        M.rows().alias("encounters"), F.count_distinct("patient_id").alias("patients"))
    return g.withColumn("encounters_per_patient", F.try_divide(F.col("encounters").cast("double"), F.col("patients")))


def distinct_patients_by_facility(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_patients(curated_star(spark, folder))


DISTINCT_PATIENTS_BY_FACILITY_SQL = CURATED_STAR_SQL + """
SELECT facility_name, count(*) AS encounters, count(DISTINCT patient_id) AS patients,
  count(*)::DOUBLE / count(DISTINCT patient_id) AS encounters_per_patient
FROM wide GROUP BY 1
"""


def approx_distinct_patients_by_facility(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Distinct patients per facility from a HyperLogLog++ sketch (typical
    error ``rsd``); sketches merge across tasks, and the result is capped at
    the exact encounter count it can never exceed."""
    g = curated_star(spark, folder).wide("facility_name").groupBy("facility_name").agg(
        M.rows().alias("encounters"), F.approx_count_distinct("patient_id", rsd).alias("__p"))
    return g.select("facility_name", "encounters", F.least("__p", "encounters").alias("patients_approx"))


# ---- attributes through declared keys ------------------------------------------------------------------------

def star_columns(spark: SparkSession, folder: str) -> DataFrame:
    star = curated_star(spark, folder)
    return star.columns(["region", "specialty", "clinical_category", "procedure_category",
                         ("provider_region", "provider_facility", "region")], keep=["encounter_id"])


STAR_COLUMNS_SQL = CURATED_STAR_SQL + """
SELECT c.encounter_id, f.region, p.specialty, d.clinical_category, x.procedure_category, pf.region AS provider_region
FROM curated c LEFT JOIN fac f ON c.facility_id = f.facility_id LEFT JOIN prov p ON c.provider_id = p.provider_id
LEFT JOIN diag d ON c.primary_icd10_code = d.icd10_code LEFT JOIN proc x ON c.primary_procedure_code = x.procedure_code
LEFT JOIN fac pf ON p.primary_facility_id = pf.facility_id
"""
