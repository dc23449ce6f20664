"""Reviews for those who run the hospitals: why the readmission rate changed,
how full each facility was, and the whole dashboard from the published star."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.functions.columns import band
from starlens.plans.analytics import AGE_EDGES, AGE_LABELS
from starlens.plans.curation import CURATED_STAR_SQL, EncounterStar, curated_star
from starlens.plans.dashboard import FILTER_FIELDS, filter_lists, widget_grouping_sets
from starlens.plans.publishing import PUBLISHED_NAMESPACE, publish

DRIVERS = ["region", "facility_name", "specialty", "clinical_category", "encounter_type", "payer_type", "age_band"]


def change_drivers(star: EncounterStar, before: int = 2024, after: int = 2025) -> DataFrame:
    """What each value of each driver added to the change of the readmission
    rate between two admission years, in points: by its own rate (rate effect)
    and by its share of the encounters (mix effect). The effects of a dimension
    add up to the whole change. No rows if either year has no encounters."""
    df = star.wide("region", "facility_name", "specialty", "clinical_category").where(
        F.col("readmitted_30d").isNotNull() & F.year("admit_date").isin(before, after))
    df = df.withColumn("age_band", band("patient_age", AGE_EDGES, AGE_LABELS))
    sums = {}
    for when, year in (("before", before), ("after", after)):
        chosen = F.year("admit_date") == year
        sums[f"n_{when}"] = F.count_if(chosen)
        sums[f"r_{when}"] = F.sum(F.when(chosen, F.col("readmitted_30d")).otherwise(0))
    # count at the finest grain first, so that rows are not copied per dimension
    fine = df.groupBy(*DRIVERS).agg(*[e.alias(n) for n, e in sums.items()])
    value = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in DRIVERS]))
    groups = fine.select(value.alias("v"), *sums).groupBy("v.dimension", "v.value").agg(
        *[F.sum(n).alias(n) for n in sums])
    everyone = Window.partitionBy("dimension")
    groups = groups.withColumns({f"all_{n}": F.sum(n).over(everyone) for n in sums}).where(
        "all_n_before > 0 AND all_n_after > 0")

    def percent(part: str, whole: str):
        return F.try_divide(F.col(part) * F.lit(100.0), F.col(whole))

    rates = groups.withColumns({
        "rate_before": percent("r_before", "n_before"), "rate_after": percent("r_after", "n_after"),
        "share_before": F.col("n_before") / F.col("all_n_before"), "share_after": F.col("n_after") / F.col("all_n_after"),
        "overall": (percent("all_r_before", "all_n_before") + percent("all_r_after", "all_n_after")) / 2})
    was, now = F.coalesce("rate_before", "rate_after"), F.coalesce("rate_after", "rate_before")
    return rates.select(
        "dimension", "value", F.col("n_before").alias("encounters_before"), F.col("n_after").alias("encounters_after"),
        "rate_before", "rate_after",
        ((F.col("share_after") - F.col("share_before")) * ((was + now) / 2 - F.col("overall"))).alias("mix_effect_pts"),
        ((now - was) * (F.col("share_before") + F.col("share_after")) / 2).alias("rate_effect_pts"))


def readmission_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return change_drivers(curated_star(spark, folder))


READMISSION_CHANGE_DRIVERS_SQL = CURATED_STAR_SQL + """,
w AS (
  SELECT *, year(admit_date) = 2025 AS late,
    CASE WHEN patient_age < 40 THEN '<40' WHEN patient_age < 65 THEN '40-64' ELSE '65+' END AS age_band
  FROM wide WHERE readmitted_30d IS NOT NULL AND year(admit_date) IN (2024, 2025)
),
t AS (
  SELECT count(*) FILTER (NOT late) AS nb, count(*) FILTER (late) AS na,
    100.0::DOUBLE * avg(readmitted_30d) FILTER (NOT late) AS rb, 100.0::DOUBLE * avg(readmitted_30d) FILTER (late) AS ra
  FROM w
),
g AS (
""" + "  UNION ALL\n".join(f"""
  SELECT '{d}' AS dimension, {d} AS value, count(*) FILTER (NOT late) AS b, count(*) FILTER (late) AS a,
    100.0::DOUBLE * avg(readmitted_30d) FILTER (NOT late) AS x, 100.0::DOUBLE * avg(readmitted_30d) FILTER (late) AS y
  FROM w GROUP BY 2
""" for d in DRIVERS) + """)
SELECT dimension, value, b AS encounters_before, a AS encounters_after, x AS rate_before, y AS rate_after,
  (a / na - b / nb) * ((coalesce(x, y) + coalesce(y, x)) / 2 - (ra + rb) / 2) AS mix_effect_pts,
  (coalesce(y, x) - coalesce(x, y)) * (a / na + b / nb) / 2 AS rate_effect_pts
FROM g, t WHERE na > 0 AND nb > 0
"""


def census(star: EncounterStar) -> DataFrame:
    """Admissions, discharges and patients staying overnight per facility and
    calendar day, days without patients included. Stays without a discharge
    date are counted apart."""
    stays = star.wide("facility_name").select("facility_name", "admit_date", "discharge_date")
    first, last = stays.agg(F.min("admit_date"), F.greatest(F.max("admit_date"), F.max("discharge_date"))).first()
    is_open = F.col("discharge_date").isNull().cast("long")
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    days = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date")))

    def events(df: DataFrame, day, admissions, discharges, opened) -> DataFrame:
        return df.select("facility_name", day.alias("day"), admissions.alias("admissions"),
                         discharges.alias("discharges"), opened.alias("opened"))

    moves = (events(stays, F.col("admit_date"), one, none, is_open)
             .unionAll(events(stays.where("discharge_date IS NOT NULL"), F.col("discharge_date"), none, one, none))
             .unionAll(events(stays.select("facility_name").distinct(), days, none, none, none)))
    daily = moves.groupBy("facility_name", "day").agg(*[F.sum(c).alias(c) for c in ("admissions", "discharges", "opened")])
    so_far = Window.partitionBy("facility_name").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("facility_name", "day", "admissions", "discharges",
                        F.sum(F.col("admissions") - F.col("opened") - F.col("discharges")).over(so_far).alias("census"),
                        F.sum("opened").over(so_far).alias("open_stays"))


def daily_facility_census(spark: SparkSession, folder: str) -> DataFrame:
    return census(curated_star(spark, folder))


DAILY_FACILITY_CENSUS_SQL = CURATED_STAR_SQL + """,
days AS (
  SELECT unnest(generate_series(min(admit_date), greatest(max(admit_date), max(discharge_date)), INTERVAL 1 DAY))::DATE AS day
  FROM wide
),
f AS (SELECT DISTINCT facility_name FROM wide)
SELECT f.facility_name, day, count(*) FILTER (admit_date = day) AS admissions,
  count(*) FILTER (discharge_date = day) AS discharges,
  count(*) FILTER (admit_date <= day AND discharge_date > day) AS census,
  count(*) FILTER (admit_date <= day AND discharge_date IS NULL) AS open_stays
FROM f CROSS JOIN days JOIN wide w ON w.facility_name IS NOT DISTINCT FROM f.facility_name GROUP BY 1, 2
"""

# Dashboard results: the grouping each is read from, and its measures.
RESULTS = {
    "kpi_encounters": ("total", ["encounters"]),
    "kpi_readmission_rate": ("total", ["readmission_rate"]),
    "kpi_complication_rate": ("total", ["complication_rate"]),
    "readmission_by_facility": ("facility", ["readmission_rate"]),
    "encounters_by_category": ("category", ["encounters"]),
    "complication_by_category": ("category", ["complication_rate"]),
    "stay_by_specialty": ("specialty", ["avg_length_of_stay"]),
    "monthly_volume_by_region": ("month_region", ["encounters"]),
    "provider_summary": ("provider", ["encounters", "readmission_rate", "complication_rate", "avg_length_of_stay"]),
}
MEASURES = RESULTS["provider_summary"][1]
RESULT_KEYS = ["month", "region", "facility_name", "clinical_category", "specialty", "provider_name",
               "encounter_type", "payer_type"]


def dashboard_results(star: EncounterStar, selection: Mapping[str, Sequence] | None = None) -> DataFrame:
    """All widgets under a selection, from one pass, and the values that each
    filter offers. ``result`` names them; columns a result lacks are null."""
    names = F.create_map(*[F.lit(x) for name, (grouping, _) in RESULTS.items() for x in (name, grouping)])
    widgets = (widget_grouping_sets(star, selection)
               .select("*", F.explode(names).alias("result", "source")).where("source = grouping"))
    shown = {m: F.when(F.col("result").isin([n for n, (_, ms) in RESULTS.items() if m in ms]), F.col(m)) for m in MEASURES}
    widgets = widgets.withColumns(shown).drop("grouping", "source")
    lists = filter_lists(star).select(
        F.concat(F.lit("filter_"), "filter").alias("result"),
        *[F.when(F.col("filter") == f, F.col("value")).alias(f) for f in FILTER_FIELDS])
    return widgets.unionByName(lists, allowMissingColumns=True).select("result", *RESULT_KEYS, *MEASURES)


def dashboard_refresh_published(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the star, then refresh the dashboard from its tables alone.
    ``dashboard_results(EncounterStar.published(spark, namespace))`` refreshes
    it again without publishing."""
    publish(spark, folder)
    return dashboard_results(EncounterStar.published(spark, PUBLISHED_NAMESPACE))
