"""Payment review: encounters billed far above comparable ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.operators.quantiles import narrowed_percentiles
from starlens.plans.curation import CURATED_STAR_SQL, EncounterStar, curated_star

PEERS = ["primary_procedure_code", "encounter_type", "length_of_stay_days"]


def outliers(star: EncounterStar, spread: float = 3.0) -> DataFrame:
    """Encounters that were billed more than ``spread`` quartile ranges above
    the third quartile of their peers: those with the same procedure, encounter
    type and length of stay."""
    fences = (narrowed_percentiles(star.fact, PEERS, "total_charges", {"q1": 0.25, "peer_median": 0.5, "q3": 0.75})
              .withColumn("fence", F.col("q3") + spread * (F.col("q3") - F.col("q1")))
              .select(F.struct(*PEERS).alias("__peers"), "peers", "peer_median", "fence"))
    billed = star.wide("provider_name", "facility_name", "procedure_description").where("total_charges IS NOT NULL")
    return billed.withColumn("__peers", F.struct(*PEERS)).join(fences, "__peers").where("total_charges > fence").select(
        "encounter_id", "provider_name", "facility_name", "procedure_description", "total_charges", "peers",
        "peer_median", "fence")


def charge_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Encounters to look at before payment."""
    return outliers(curated_star(spark, folder))


CHARGE_OUTLIERS_SQL = CURATED_STAR_SQL + """,
fences AS (
  SELECT primary_procedure_code AS p, encounter_type AS t, length_of_stay_days AS d, count(*) AS peers,
    quantile_cont(total_charges, 0.25) AS q1, quantile_cont(total_charges, 0.5) AS peer_median,
    quantile_cont(total_charges, 0.75) AS q3
  FROM curated WHERE total_charges IS NOT NULL GROUP BY ALL
)
SELECT encounter_id, provider_name, facility_name, procedure_description, total_charges, peers, peer_median,
  q3 + 3 * (q3 - q1) AS fence
FROM wide JOIN proc ON procedure_code = primary_procedure_code JOIN fences ON p = primary_procedure_code
  AND t IS NOT DISTINCT FROM encounter_type AND d IS NOT DISTINCT FROM length_of_stay_days
WHERE total_charges > q3 + 3 * (q3 - q1)
"""
