"""Workbook analyses: provider scorecard, monthly trend, regional benchmark,
heatmap, state map, pivots, forecast and the scenario queries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.functions import measures as M
from starlens.functions.columns import period_start, round_ratio
from starlens.operators.filters import min_volume
from starlens.operators.forecast import forecast
from starlens.operators.ranking import ntile_of, with_global_rank
from starlens.operators.seasonal import backtest, season_forecast_rows
from starlens.operators.summaries import pivot
from starlens.operators.windows import with_lagged
from starlens.plans.curation import CURATED_STAR_SQL, EncounterStar, curated_star
from starlens.plans.metrics import (
    sql_mean_rounded, sql_money_mean, sql_rate, sql_rate_rounded, sql_round_ratio,
)
from starlens.plans.schema import ENCOUNTER_TYPES
from starlens.session import ensure_checkpoint_dir

R, C = sql_rate("readmitted_30d"), sql_rate("complication_flag")
RR1, CR1 = sql_rate_rounded("readmitted_30d", 1), sql_rate_rounded("complication_flag", 1)
LOS1 = sql_mean_rounded("length_of_stay_days", 1)
KNEE_REPLACEMENT = "27447"


# ---- provider scorecard ----------------------------------------------------------

def provider_scorecard(star: EncounterStar, min_encounters: int = 200, buckets: int = 64) -> DataFrame:
    """Providers (by name and specialty) with at least ``min_encounters``:
    rates, mean stay, percentile rank and quartile of the readmission rate.

    Ranks are taken over unrounded rates after the volume floor, within
    ranges of the rate, so they scale with the number of providers.
    """
    df = star.wide("provider_name", "specialty")
    groups = df.groupBy("provider_name", "specialty").agg(
        M.rows().alias("enc"),
        M.rate("readmitted_30d").alias("__rate"),
        M.rate_rounded("readmitted_30d", 1).alias("readmit_rate_pct"),
        M.rate_rounded("complication_flag", 1).alias("comp_rate_pct"),
        M.mean_rounded("length_of_stay_days", 1).alias("avg_los_days"),
    )
    # the kept groups are small and read several times below: materialize
    # them once in the shared checkpoint folder instead of recomputing
    ensure_checkpoint_dir(star.fact.sparkSession)
    kept = min_volume(groups, "enc", min_encounters).checkpoint()
    ranked = with_global_rank(kept, "__rate", ["provider_name", "specialty"], buckets=buckets)
    return (ranked
            .withColumn("readmit_pctile", F.when(F.col("__n") <= 1, F.lit(0.0))
                        .otherwise(round_ratio(F.col("__rank") - 1, F.col("__n") - 1, 2)))
            .withColumn("readmit_quartile", ntile_of("__row", "__n", 4))
            .orderBy(F.desc_nulls_last("__rate"), "provider_name", "specialty")
            .select("provider_name", "specialty", "enc", "readmit_rate_pct", "comp_rate_pct", "avg_los_days",
                    "readmit_pctile", "readmit_quartile"))


def provider_performance(spark: SparkSession, folder: str) -> DataFrame:
    return provider_scorecard(curated_star(spark, folder), 200)


PROVIDER_PERFORMANCE_SQL = CURATED_STAR_SQL + f""",
g AS (
  SELECT provider_name, specialty, count(*) AS enc, {R} AS r, {RR1} AS readmit_rate_pct, {CR1} AS comp_rate_pct,
    {LOS1} AS avg_los_days
  FROM wide GROUP BY 1, 2 HAVING count(*) >= 200
),
k AS (
  SELECT *, rank() OVER (ORDER BY r ASC NULLS FIRST) AS rk, count(*) OVER () AS n,
    ntile(4) OVER (ORDER BY r ASC NULLS FIRST, provider_name ASC NULLS FIRST, specialty ASC NULLS FIRST) AS q
  FROM g
)
SELECT provider_name, specialty, enc, readmit_rate_pct, comp_rate_pct, avg_los_days,
  CASE WHEN n <= 1 THEN 0.0 ELSE {sql_round_ratio("rk - 1", "n - 1", 2)} END AS readmit_pctile,
  q::INTEGER AS readmit_quartile
FROM k ORDER BY r DESC NULLS LAST
"""


# ---- monthly trend ---------------------------------------------------------------

def monthly_trend(star: EncounterStar) -> DataFrame:
    """Monthly volume with change from the previous month, percent change
    from 12 rows earlier, 3-month rolling mean and readmission rate.

    The window runs over one row per month present, a series bounded by the
    calendar span rather than by data volume. Offsets count rows; gaps are
    not filled.
    """
    monthly = star.fact.groupBy(period_start("admit_date", "month").alias("month")).agg(
        M.rows().alias("encounters"),
        M.rate_rounded("readmitted_30d", 1).alias("readmit_rate_pct"),
    )
    w = Window.partitionBy().orderBy("month")
    roll = w.rowsBetween(-2, 0)
    out = with_lagged(monthly, "encounters", ["month"], "__prev12", lag=12)
    return (out
            .withColumn("mom_change", F.col("encounters") - F.lag("encounters", 1).over(w))
            .withColumn("yoy_pct", round_ratio((F.col("encounters") - F.col("__prev12")) * 100, F.col("__prev12"), 1))
            .withColumn("rolling_3mo", round_ratio(F.sum("encounters").over(roll), F.count("encounters").over(roll), 0))
            .select("month", "encounters", "mom_change", "yoy_pct", "rolling_3mo", "readmit_rate_pct")
            .orderBy("month"))


def outcome_trend(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_trend(curated_star(spark, folder))


OUTCOME_TREND_SQL = CURATED_STAR_SQL + f""",
m AS (SELECT date_trunc('month', admit_date)::DATE AS month, count(*) AS encounters, {RR1} AS readmit_rate_pct
      FROM curated GROUP BY 1),
l AS (SELECT *, lag(encounters, 1) OVER (ORDER BY month) AS p1, lag(encounters, 12) OVER (ORDER BY month) AS p12,
        sum(encounters) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s3,
        count(encounters) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS c3 FROM m)
SELECT month, encounters, encounters - p1 AS mom_change,
  {sql_round_ratio("(encounters - p12) * 100", "p12", 1)} AS yoy_pct,
  {sql_round_ratio("s3", "c3", 0)} AS rolling_3mo, readmit_rate_pct
FROM l ORDER BY month
"""


# ---- facility against its region ------------------------------------------------

FIXED_SCALE = 10 ** 16
# Cutting digits off both terms makes an exact half look smaller by up to this.
CUT_OFF = 2


def facility_region_benchmark(star: EncounterStar) -> DataFrame:
    """Each facility's readmission rate against the unweighted mean rate of
    the facilities in its region (itself included).

    The difference is formed in fixed-point decimal with 16 fractional digits
    before rounding half away from zero, so rounding follows the exact value
    rather than floating-point noise.
    """
    df = star.wide("region", "facility_name")
    g = df.groupBy("region", "facility_name").agg(
        F.sum("readmitted_30d").alias("__s"), F.count("readmitted_30d").alias("__c"),
        M.rate_rounded("readmitted_30d", 1).alias("rate_pct"))
    scaled = (F.col("__s").cast("decimal(38,0)") * F.lit(100 * FIXED_SCALE).cast("decimal(38,0)"))
    g = g.withColumn("__fx", F.when(F.col("__c") > 0, F.floor(scaled / F.col("__c").cast("decimal(38,0)"))))
    peers = Window.partitionBy("region")
    g = g.withColumn("__mean", F.floor(F.sum("__fx").over(peers) / F.count("__fx").over(peers)))
    diff = F.col("__fx") - F.col("__mean")
    step = F.lit(FIXED_SCALE // 10).cast("decimal(38,0)")
    half = F.lit(FIXED_SCALE // 20 + CUT_OFF).cast("decimal(38,0)")
    rounded = F.floor((F.abs(diff) + half) / step).cast("double") / 10.0
    signed = F.when(diff < 0, -rounded).otherwise(rounded)
    return g.select("region", "facility_name", "rate_pct",
                    F.when(signed == 0, F.lit(0.0)).otherwise(signed).alias("vs_region_avg_pts"))


def facility_vs_region(spark: SparkSession, folder: str) -> DataFrame:
    return facility_region_benchmark(curated_star(spark, folder))


FACILITY_VS_REGION_SQL = CURATED_STAR_SQL + f""",
g AS (SELECT region, facility_name, {RR1} AS rate_pct,
        CASE WHEN count(readmitted_30d) > 0 THEN (sum(readmitted_30d)::HUGEINT * {100 * FIXED_SCALE})
          // count(readmitted_30d) END AS fx
      FROM wide GROUP BY 1, 2),
m AS (SELECT *, sum(fx) OVER (PARTITION BY region) // count(fx) OVER (PARTITION BY region) AS mean_fx FROM g)
SELECT region, facility_name, rate_pct,
  (sign(fx - mean_fx) * ((abs(fx - mean_fx) + {FIXED_SCALE // 20 + CUT_OFF}) // {FIXED_SCALE // 10}))::DOUBLE / 10 + 0.0
    AS vs_region_avg_pts
FROM m
"""


# ---- heatmap, map, pivots ----------------------------------------------------------

def category_region_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    df = curated_star(spark, folder).wide("clinical_category", "region")
    return df.groupBy("clinical_category", "region").agg(
        M.rate_rounded("complication_flag", 1).alias("comp_rate_pct"), M.rows().alias("enc"))


CATEGORY_REGION_HEATMAP_SQL = CURATED_STAR_SQL + f"""
SELECT clinical_category, region, {CR1} AS comp_rate_pct, count(*) AS enc FROM wide GROUP BY 1, 2
"""


def readmission_by_state(spark: SparkSession, folder: str) -> DataFrame:
    df = curated_star(spark, folder).wide("state")
    return df.groupBy("state").agg(M.rows().alias("enc"), M.rate_rounded("readmitted_30d", 1).alias("readmit_rate_pct"))


READMISSION_BY_STATE_SQL = CURATED_STAR_SQL + f"SELECT state, count(*) AS enc, {RR1} AS readmit_rate_pct FROM wide GROUP BY 1"


def category_by_encounter_type(spark: SparkSession, folder: str) -> DataFrame:
    df = curated_star(spark, folder).wide("clinical_category")
    return df.groupBy("clinical_category", "encounter_type").agg(M.rows().alias("enc"))


CATEGORY_BY_ENCOUNTER_TYPE_SQL = CURATED_STAR_SQL + (
    "SELECT clinical_category, encounter_type, count(*) AS enc FROM wide GROUP BY 1, 2")


def category_encounter_type_pivot(spark: SparkSession, folder: str) -> DataFrame:
    df = curated_star(spark, folder).wide("clinical_category")
    wide = pivot(df, ["clinical_category"], "encounter_type", ENCOUNTER_TYPES, M.rows())
    # categories whose rows all have other or null types still get a row
    present = df.select("clinical_category").distinct()
    return present.join(wide, ["clinical_category"], "left").select("clinical_category", *ENCOUNTER_TYPES)


CATEGORY_ENCOUNTER_TYPE_PIVOT_SQL = CURATED_STAR_SQL + """
SELECT clinical_category,
  nullif(count(*) FILTER (WHERE encounter_type = 'Inpatient'), 0) AS Inpatient,
  nullif(count(*) FILTER (WHERE encounter_type = 'Outpatient'), 0) AS Outpatient,
  nullif(count(*) FILTER (WHERE encounter_type = 'Emergency'), 0) AS Emergency
FROM wide GROUP BY 1
"""


# ---- forecasts ----------------------------------------------------------------

DEFAULT_HORIZON = dt.date(2026, 6, 1)


def volume_forecast_of(star: EncounterStar, horizon=DEFAULT_HORIZON, by=(), flag: str | None = None) -> DataFrame:
    """Monthly counts (or sums of ``flag``, such as readmissions) followed by
    forecast months through ``horizon`` with a 95% band. Series of two years or
    more follow their season, shorter ones a straight line."""
    df = star.wide(*[c for c in by if c not in star.fact_columns])
    value = M.rows() if flag is None else F.sum(flag)
    series = df.groupBy(*by, period_start("admit_date", "month").alias("ds")).agg(value.cast("double").alias("encounters"))
    series_key = F.struct(*by, "ds")
    line = forecast(series, "ds", "encounters", horizon, by=by).withColumn("key", series_key)
    season = season_forecast_rows(series, "ds", "encounters", horizon, by).select(
        series_key.alias("key"), F.struct("forecast", "lower", "upper").alias("season"))
    better = [F.coalesce(f"season.{c}", c).alias(c) for c in ("forecast", "lower", "upper")]
    return line.join(season, "key", "left").select(*by, "ds", "encounters", *better)


def forecast_backtest_of(star: EncounterStar, steps: int = 6) -> DataFrame:
    """How forecasts of each facility's monthly encounters would have held, with
    the count of a year earlier as the plain alternative. All series span the
    months of the whole table."""
    volumes = star.wide("facility_name").groupBy("facility_name", period_start("admit_date", "month").alias("month")).agg(
        F.count("*").alias("encounters"))
    first, last = (star.fact.agg(F.trunc(end("admit_date"), "month")).scalar() for end in (F.min, F.max))
    spanned = volumes.withColumns({"first": first, "last": last})
    tested = backtest(spanned, "month", "encounters", ["facility_name"], steps, "first", "last")
    return tested.withColumns({c: F.col(c).cast("long") for c in ("actual", "last_year")})


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """How far to trust the facilities' volume forecasts."""
    return forecast_backtest_of(curated_star(spark, folder))


def volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return volume_forecast_of(curated_star(spark, folder))


def facility_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return volume_forecast_of(curated_star(spark, folder), by=("facility_name",))


def readmission_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly readmissions (sum of the 30-day flag) followed by forecast
    months through the default horizon."""
    out = volume_forecast_of(curated_star(spark, folder), flag="readmitted_30d")
    return out.withColumnRenamed("encounters", "readmissions")


# ---- scenario queries ----------------------------------------------------------

def provider_complication_ranking(spark: SparkSession, folder: str) -> DataFrame:
    df = curated_star(spark, folder).wide("provider_name")
    g = df.groupBy("provider_name").agg(
        M.rows().alias("enc"), M.rate_rounded("complication_flag", 1).alias("comp_rate"))
    return min_volume(g, "enc", 200, strict=True).orderBy(F.desc_nulls_last("comp_rate"), "provider_name")


PROVIDER_COMPLICATION_RANKING_SQL = CURATED_STAR_SQL + f"""
SELECT provider_name, count(*) AS enc, {CR1} AS comp_rate FROM wide GROUP BY 1 HAVING count(*) > 200
ORDER BY comp_rate DESC NULLS LAST
"""


def procedure_trend(star: EncounterStar, code: str = KNEE_REPLACEMENT) -> DataFrame:
    """For one procedure: monthly mean stay and readmission rate per facility."""
    df = star.wide("facility_name").where(F.col("primary_procedure_code") == F.lit(code))
    return df.groupBy(period_start("admit_date", "month").alias("month"), "facility_name").agg(
        M.rows().alias("encounters"),
        M.mean_rounded("length_of_stay_days", 1).alias("avg_los_days"),
        M.rate_rounded("readmitted_30d", 1).alias("readmit_rate_pct"))


def procedure_deep_dive(spark: SparkSession, folder: str) -> DataFrame:
    return procedure_trend(curated_star(spark, folder))


PROCEDURE_DEEP_DIVE_SQL = CURATED_STAR_SQL + f"""
SELECT date_trunc('month', admit_date)::DATE AS month, facility_name, count(*) AS encounters,
  {LOS1} AS avg_los_days, {RR1} AS readmit_rate_pct
FROM wide WHERE primary_procedure_code = '27447' GROUP BY 1, 2
"""


def cost_vs_outcome(spark: SparkSession, folder: str) -> DataFrame:
    df = curated_star(spark, folder).wide("facility_name")
    return df.groupBy("facility_name").agg(M.money_mean("total_paid").alias("avg_paid"),
                                           M.rate("readmitted_30d").alias("readmit_rate"))


COST_VS_OUTCOME_SQL = CURATED_STAR_SQL + f"""
SELECT facility_name, {sql_money_mean("total_paid")} AS avg_paid, {R} AS readmit_rate FROM wide GROUP BY 1
"""


def payer_mix_by_region(spark: SparkSession, folder: str) -> DataFrame:
    df = curated_star(spark, folder).wide("region")
    return df.groupBy("region", "payer_type").agg(M.rows().alias("enc"))


PAYER_MIX_BY_REGION_SQL = CURATED_STAR_SQL + "SELECT region, payer_type, count(*) AS enc FROM wide GROUP BY 1, 2"
