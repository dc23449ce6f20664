"""Outcomes that stand out beyond chance: a fair ranking of providers, groups of
encounters with many complications, and warnings when a provider's complications
begin to rise."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.functions.columns import band
from starlens.operators.ranking import with_global_rank
from starlens.plans.analytics import AGE_EDGES, AGE_LABELS
from starlens.plans.curation import CURATED_STAR_SQL, EncounterStar, curated_star


# ---- fair ranking ---------------------------------------------------------------

def fair_ranking(star: EncounterStar) -> DataFrame:
    """Every provider ranked by a readmission rate drawn towards that of its
    specialty: the fewer encounters it has and the less its peers differ beyond
    chance, the further.

    The variance between the peers is estimated by the method of moments. The
    limits are those of a control chart: a rate outside them is unlikely to be
    chance. Encounters are added up by provider first, so everything after that
    handles one row a provider.
    """
    seen = star.fact.where("readmitted_30d IS NOT NULL").groupBy("provider_id").agg(
        F.count("*").alias("n"), F.sum("readmitted_30d").alias("s"))
    roster = star.dims["providers"].select("provider_id", "provider_name", "specialty")
    own = seen.join(roster, "provider_id").withColumn("peers", F.struct("specialty")).withColumn("p", F.col("s") / F.col("n"))
    pooled = own.groupBy("peers").agg(
        F.count("*").alias("k"), F.sum("n").alias("total"), (F.sum("s") / F.sum("n")).alias("q"),
        # the sum of n (p - q)^2 over the peers
        (F.sum(F.col("s") * F.col("p")) - F.sum("s") * (F.sum("s") / F.sum("n"))).alias("spread"),
        F.sum(F.col("n").cast("double") * F.col("n")).alias("squares"))
    chance = F.col("q") * (1 - F.col("q"))
    between = F.when(F.col("k") > 1, F.greatest(F.lit(0.0), F.try_divide(
        F.col("spread") - (F.col("k") - 1) * chance, F.col("total") - F.col("squares") / F.col("total"))))
    pooled = pooled.select("peers", "q", chance.alias("chance"), F.coalesce(between, F.lit(0.0)).alias("between"))
    weight = F.when(F.col("between") > 0, F.col("between") / (F.col("between") + F.col("chance") / F.col("n"))).otherwise(0.0)
    reach = 3 * F.sqrt(F.col("chance") / F.col("n"))
    rated = own.join(pooled, "peers").select(
        "provider_id", "provider_name", "specialty", F.col("n").alias("encounters"),
        (100 * F.col("p")).alias("readmission_rate"),
        (100 * (F.col("q") + weight * (F.col("p") - F.col("q")))).alias("adjusted_rate"),
        (100 * F.greatest(F.lit(0.0), F.col("q") - reach)).alias("lower_limit"),
        (100 * F.least(F.lit(1.0), F.col("q") + reach)).alias("upper_limit"))
    ranked = with_global_rank(rated.withColumn("__falling", -F.col("adjusted_rate")), "__falling")
    return ranked.select(*rated.columns, F.col("__rank").cast("int").alias("rank"))


def provider_fair_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Providers by readmission, small ones included."""
    return fair_ranking(curated_star(spark, folder))


PROVIDER_FAIR_RANKING_SQL = CURATED_STAR_SQL + """,
own AS (
  SELECT provider_id, provider_name, specialty, count(*) AS n, sum(readmitted_30d) / count(*) AS p
  FROM wide WHERE readmitted_30d IS NOT NULL GROUP BY ALL
),
pooled AS (SELECT *, sum(n * p) OVER same / sum(n) OVER same AS q FROM own WINDOW same AS (PARTITION BY specialty)),
v AS (
  SELECT *, CASE WHEN count(*) OVER same = 1 THEN 0 ELSE greatest(0,
    (sum(n * (p - q) ** 2) OVER same - (count(*) OVER same - 1) * q * (1 - q))
    / (sum(n) OVER same - sum(n * n) OVER same / sum(n) OVER same)) END AS v
  FROM pooled WINDOW same AS (PARTITION BY specialty)
),
r AS (SELECT *, q + CASE WHEN v > 0 THEN v / (v + q * (1 - q) / n) ELSE 0 END * (p - q) AS a FROM v)
SELECT provider_id, provider_name, specialty, n AS encounters, 100 * p AS readmission_rate, 100 * a AS adjusted_rate,
  100 * greatest(0, q - 3 * sqrt(q * (1 - q) / n)) AS lower_limit,
  100 * least(1, q + 3 * sqrt(q * (1 - q) / n)) AS upper_limit,
  rank() OVER (ORDER BY round(a, 13) DESC)::INTEGER AS rank
FROM r
"""


# ---- root causes ----------------------------------------------------------------

ATTRIBUTES = ["region", "facility_name", "specialty", "clinical_category", "encounter_type", "payer_type", "age_band"]


def root_causes(star: EncounterStar, flag: str = "complication_flag", min_encounters: int = 200,
                depth: int = 3) -> DataFrame:
    """Groups of encounters that share up to ``depth`` attributes, with how far
    their rate lies above that of the wider groups around them.

    The score is the smallest over the groups left when one attribute is freed,
    in standard errors, so a group that only inherits a high rate scores low.
    Encounters are first added up over all attributes at once. What is left is
    bounded by the values of the attributes and not by the encounters, and only
    that is combined to wider groups.
    """
    wide = star.wide("region", "facility_name", "specialty", "clinical_category").where(F.col(flag).isNotNull())
    cells = wide.withColumn("age_band", band("patient_age", AGE_EDGES, AGE_LABELS)).groupBy(*ATTRIBUTES).agg(
        F.count("*").alias("rows"), F.sum(flag).alias("flagged"))
    segments = []
    for size in range(depth + 1):
        for fixed in combinations(ATTRIBUTES, size):
            known = F.lit(True)
            for name in fixed:
                known = known & F.col(name).isNotNull()
            segment = F.struct(*[(F.col(a) if a in fixed else F.lit(None).cast("string")).alias(a) for a in ATTRIBUTES])
            segments.append(F.when(known, segment))
    groups = (cells.select(F.explode(F.array_compact(F.array(*segments))).alias("segment"), "rows", "flagged")
              .groupBy("segment").agg(F.sum("rows").alias("rows"), F.sum("flagged").alias("flagged")))
    wider = [F.when(F.col(f"segment.{a}").isNotNull(), F.col("segment").withField(a, F.lit(None).cast("string")))
             for a in ATTRIBUTES]
    inner = groups.where(F.col("rows") >= min_encounters).withColumn("parent", F.explode(F.array_compact(F.array(*wider))))
    around = groups.select(F.col("segment").alias("parent"), (F.col("flagged") / F.col("rows")).alias("q"))
    p, q = F.col("flagged") / F.col("rows"), F.col("q")
    score = F.when(p == q, 0.0).otherwise(F.try_divide(p - q, F.sqrt(q * (1 - q) / F.col("rows"))))
    return (inner.join(around, "parent").groupBy("segment", "rows", "flagged").agg(F.min(score).alias("score"))
            .select("segment.*", F.col("rows").alias("encounters"), (100 * p).alias("rate"), "score"))


def outcome_root_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Where complications are more frequent than their surroundings explain."""
    return root_causes(curated_star(spark, folder))


# ---- alerts ---------------------------------------------------------------------

def outcome_alerts(star: EncounterStar, threshold: float = 4.5) -> DataFrame:
    """Runs of a provider's encounters in which complications were about twice
    as likely as the diagnoses explain.

    A score adds up the evidence for a doubled risk, encounter by encounter, and
    never falls below zero. It equals the running sum less the lowest sum so
    far, and the place of that lowest sum names the run. Both can be found for
    each day by itself and then carried from day to day, so a provider with very
    many encounters is spread over as many groups as it has days.
    """
    rows = star.fact.where("complication_flag IS NOT NULL").select(
        "provider_id", "admit_date", "encounter_id", "primary_icd10_code", "complication_flag")
    risks = rows.groupBy("primary_icd10_code").agg(F.avg("complication_flag").alias("risk"))
    gain = F.log((1 + F.col("complication_flag")) / (1 + F.col("risk")))
    in_day = Window.partitionBy("provider_id", "admit_date").orderBy("encounter_id")
    rows = rows.join(risks, "primary_icd10_code").withColumn("place", F.row_number().over(in_day))
    rows = rows.withColumn("sum", F.sum(gain).over(in_day.rowsBetween(Window.unboundedPreceding, 0)))

    def low(total):  # of equal sums the latest counts, so places are negated
        return F.struct(total.alias("sum"), (-F.unix_date("admit_date")).alias("day"), (-F.col("place")).alias("place"))

    by_day = Window.partitionBy("provider_id").orderBy("admit_date")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("provider_id", "admit_date").agg(
        F.max_by("sum", "place").alias("change"), F.min(F.struct("sum", -F.col("place"))).alias("lowest"),
        F.max("encounter_id").alias("last_id"))
    days = days.withColumn("before", F.coalesce(F.sum("change").over(earlier), F.lit(0.0)))
    day_low = F.struct((F.col("before") + F.col("lowest.sum")).alias("sum"), (-F.unix_date("admit_date")).alias("day"),
                       F.col("lowest.col2").alias("place"))
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(2**31 - 1).alias("day"), F.lit(0).alias("place"))
    days = days.select("provider_id", "admit_date", "before", F.least(start, F.min(day_low).over(earlier)).alias("low_before"),
                       F.lead("admit_date").over(by_day).isNull().alias("last_day"), "last_id")
    scored = rows.join(days, ["provider_id", "admit_date"]).withColumn("total", F.col("before") + F.col("sum"))
    scored = scored.withColumn("low", F.least("low_before", F.min(low(F.col("total"))).over(
        in_day.rowsBetween(Window.unboundedPreceding, 0)))).withColumn("score", F.col("total") - F.col("low.sum"))
    ends = F.col("last_day") & (F.col("encounter_id") == F.col("last_id"))
    runs = scored.where("score > 0").groupBy("provider_id", "low.day", "low.place").agg(
        F.min(F.struct("admit_date", "encounter_id")).alias("first"),
        F.min(F.when(F.col("score") > threshold, F.col("admit_date"))).alias("alert_date"),
        F.when(~F.max(ends), F.max("admit_date")).alias("end_date"), F.count("*").alias("encounters"),
        F.sum("complication_flag").alias("complications"), F.sum("risk").alias("expected"), F.max("score").alias("peak"))
    names = star.dims["providers"].select("provider_id", "provider_name")
    return runs.where(F.col("peak") > threshold).join(names, "provider_id").select(
        F.col("first.encounter_id").alias("start_encounter_id"), "provider_id", "provider_name",
        F.col("first.admit_date").alias("start_date"), "alert_date", "end_date", "encounters", "complications",
        "expected", "peak")


def provider_outcome_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Providers whose complications began to run above expectation."""
    return outcome_alerts(curated_star(spark, folder))
