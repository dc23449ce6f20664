"""Results that share one selection, and named SQL datasets with parameters."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.operators.filters import filter_all
from starlens.plans.publishing import PUBLISHED_NAMESPACE, publish
from starlens.plans.workbook import category_region_heatmap, facility_vs_region, readmission_by_state
from starlens.sources.tables import dataset


def outcome_page(spark: SparkSession, folder: str, regions: Sequence[str]) -> DataFrame:
    """Three results of a dashboard page under one selection of regions, one
    below the other. A result without a region stays whole, and an empty
    selection filters nothing."""
    page = {"facility_vs_region": facility_vs_region(spark, folder),
            "category_region_heatmap": category_region_heatmap(spark, folder),
            "readmission_by_state": readmission_by_state(spark, folder)}
    chosen = filter_all(page, {"region": [region.strip() for region in regions]})
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                  (df.withColumn("result", F.lit(name)) for name, df in chosen.items()))
    return rows.select("result", "region", "facility_name", "clinical_category", "state", "rate_pct",
                       "vs_region_avg_pts", "comp_rate_pct", "readmit_rate_pct", "enc")


def filter_shared(spark: SparkSession, folder: str) -> DataFrame:
    """The page for the Front Range."""
    return outcome_page(spark, folder, ["Front Range"])


# Datasets by name. Integer division rounds half up without binary fractions.
DATASETS = {"Provider performance": f"""
WITH kept AS (
  SELECT provider_name, specialty, count(*) AS enc,
    sum(readmitted_30d) AS rs, count(readmitted_30d) AS rc,
    sum(complication_flag) AS cs, count(complication_flag) AS cc,
    sum(length_of_stay_days) AS ls, count(length_of_stay_days) AS lc
  FROM {PUBLISHED_NAMESPACE}.fact_encounters JOIN {PUBLISHED_NAMESPACE}.dim_provider USING (provider_id)
  GROUP BY provider_name, specialty HAVING count(*) >= :min_encounters
), ranked AS (
  SELECT *, count(*) OVER () AS n,
    rank() OVER (ORDER BY try_divide(rs * 100D, rc) NULLS FIRST) AS place,
    ntile(4) OVER (ORDER BY try_divide(rs * 100D, rc) NULLS FIRST, provider_name, specialty NULLS FIRST) AS tile
  FROM kept
)
SELECT :min_encounters AS min_encounters, provider_name, specialty, enc,
  CASE WHEN rc > 0 THEN ((2000 * rs + rc) div (2 * rc)) / 10D END AS readmit_rate_pct,
  CASE WHEN cc > 0 THEN ((2000 * cs + cc) div (2 * cc)) / 10D END AS comp_rate_pct,
  CASE WHEN lc > 0 THEN ((20 * ls + lc) div (2 * lc)) / 10D END AS avg_los_days,
  CASE WHEN n > 1 THEN ((200 * (place - 1) + n - 1) div (2 * (n - 1))) / 100D ELSE 0D END AS readmit_pctile,
  tile AS readmit_quartile
FROM ranked
"""}


def run_dataset(spark: SparkSession, name: str, **parameters: int) -> DataFrame:
    """A named dataset with whole-number parameters, bound as values."""
    for key, value in parameters.items():
        if isinstance(value, bool) or not isinstance(value, int):
            raise TypeError(f"{key} takes a whole number, not {value!r}")
    view = "_".join([name.lower().replace(" ", "_"), *map(str, parameters.values())])
    return dataset(spark, view, DATASETS[name], parameters)


def sql_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Provider performance over the published star, with floors of 200 and
    of 500 encounters."""
    publish(spark, folder)
    low, high = (run_dataset(spark, "Provider performance", min_encounters=floor) for floor in (200, 500))
    return low.union(high)
