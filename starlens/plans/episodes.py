"""Episodes of care: a patient's encounters that follow closely on each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.functions.measures import money
from starlens.plans.curation import CURATED_STAR_SQL, EncounterStar, curated_star


def episodes(star: EncounterStar, gap_days: int = 30) -> DataFrame:
    """One row for each series of a patient's encounters in which none is
    admitted more than ``gap_days`` after the latest discharge before it.

    A patient's encounters of one day always belong together, so they are added
    up first, within tasks. The running latest discharge then has to look at no
    more rows of a patient than there are days, whatever the number of
    encounters.
    """
    stays = star.wide("clinical_category")
    days = stays.groupBy("patient_id", "admit_date").agg(
        F.max(F.coalesce("discharge_date", "admit_date")).alias("last_day"),
        F.min(F.struct("encounter_id", "clinical_category")).alias("first"),
        F.count("*").alias("encounters"), F.collect_set("facility_id").alias("places"),
        F.sum("length_of_stay_days").alias("stay_days"), F.sum(money("total_paid")).alias("paid"),
        F.max("mortality_flag").alias("died"))
    in_order = Window.partitionBy("patient_id").orderBy("admit_date")
    latest = F.max("last_day").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    days = days.withColumn("opens", F.coalesce(F.datediff("admit_date", latest) > gap_days, F.lit(True)).cast("int"))
    days = days.withColumn("episode", F.sum("opens").over(in_order))
    return days.groupBy("patient_id", "episode").agg(
        F.min_by("first", "admit_date").alias("first"), F.min("admit_date").alias("start_date"),
        F.max("last_day").alias("end_date"), F.sum("encounters").alias("encounters"),
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).cast("long").alias("facilities"),
        F.sum("stay_days").alias("stay_days"), F.sum("paid").cast("double").alias("total_paid"),
        F.coalesce(F.max("died"), F.lit(0)).alias("died"),
    ).select(F.col("first.encounter_id").alias("index_encounter_id"), "patient_id", "first.clinical_category",
             "start_date", "end_date", "encounters", "facilities", "stay_days", "total_paid", "died")


def care_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """What whole episodes of care took in days and money."""
    return episodes(curated_star(spark, folder))


CARE_EPISODES_SQL = CURATED_STAR_SQL + """,
s AS (SELECT *, coalesce(discharge_date, admit_date) AS left_on FROM wide),
o AS (
  SELECT *, coalesce(admit_date - max(left_on) OVER (PARTITION BY patient_id ORDER BY admit_date, encounter_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 30, true) AS opens FROM s
),
e AS (SELECT *, sum(opens::INT) OVER (PARTITION BY patient_id ORDER BY admit_date, encounter_id) AS episode FROM o)
SELECT arg_min(encounter_id, (admit_date, encounter_id)) AS index_encounter_id, patient_id,
  arg_min(clinical_category, (admit_date, encounter_id)) AS clinical_category, min(admit_date) AS start_date,
  max(left_on) AS end_date, count(*) AS encounters, count(DISTINCT facility_id) AS facilities,
  sum(length_of_stay_days)::BIGINT AS stay_days, sum(total_paid::DECIMAL(18, 2))::DOUBLE AS total_paid,
  coalesce(max(mortality_flag), 0) AS died
FROM e GROUP BY patient_id, episode
"""
