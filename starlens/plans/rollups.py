"""Stored summaries that answer the dashboard's questions for any month and
filter selection without the encounters.

Each bucket of the curated table keeps sums, counts and a sketch of its patients
for every combination of month, region, category, encounter type and payer. A
later delivery writes these again for the buckets it touches, so corrections
take effect although a sketch can't forget a patient. The buckets' states are
merged, combined to all coarser summaries and stored; a question then reads only
the coarsest summary that has the dimensions it names.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.operators.summaries import coarser_summaries
from starlens.plans.batches import BatchMerger
from starlens.plans.curation import RawStar
from starlens.plans.increments import load_root
from starlens.sources.buckets import add_records, read_records

DIMENSIONS = ["month", "region", "clinical_category", "encounter_type", "payer_type"]
RATES = {"readmission_rate": "readmitted_30d", "mortality_rate": "mortality_flag", "complication_rate": "complication_flag"}
SUMMED = [*RATES.values(), "length_of_stay_days"]
SKETCH_SIZE = 14  # 2^14 registers: a standard error of about 0.8%
STATES = "month date, region string, clinical_category string, encounter_type string, payer_type string, encounters long, " \
    + ", ".join(f"sum_{c} long, known_{c} long" for c in SUMMED) + ", patients binary"
WRITTEN = "number long, path string"


def merged_states() -> list[Column]:
    """Aggregates that merge states of several groups into one."""
    sums = ["encounters", *(f"{part}_{c}" for c in SUMMED for part in ("sum", "known"))]
    return [*(F.sum(c).alias(c) for c in sums), F.hll_union_agg("patients").alias("patients")]


def measured(states: DataFrame, *keys: str) -> DataFrame:
    """The measures that the states stand for. A rate without known flags is null."""
    rates = [F.try_divide(F.lit(100.0) * F.col(f"sum_{c}"), F.col(f"known_{c}")).alias(name) for name, c in RATES.items()]
    encounters = F.coalesce("encounters", F.lit(0).cast("long"))
    patients = F.coalesce(F.hll_sketch_estimate("patients"), F.lit(0).cast("long"))
    stay = F.try_divide(F.col("sum_length_of_stay_days").cast("double"), F.col("known_length_of_stay_days"))
    return states.select(*keys, encounters.alias("encounters"), F.least(patients, encounters).alias("patients"), *rates,
                         stay.alias("avg_length_of_stay"))


class MetricSummaries(BatchMerger):
    """Summaries kept under ``root``, brought up to date by new batches."""

    def __init__(self, spark: SparkSession, raw: RawStar, root: str, bucket_rows: int = 1_000_000):
        super().__init__(spark, raw, root, bucket_rows)

    def attributes(self) -> list[tuple[DataFrame, str]]:
        """The dimension columns that the summaries use, and their fact keys."""
        places = self.raw.facilities.select(F.trim("facility_id").alias("facility_id"), F.trim("region").alias("region"))
        codes = self.raw.diagnoses.select(F.trim("icd10_code").alias("primary_icd10_code"),
                                          F.trim("clinical_category").alias("clinical_category"))
        return [(places, "facility_id"), (codes, "primary_icd10_code")]

    def dimension_keys(self) -> str:
        """Also changes when a facility or diagnosis moves to another group, so
        that all buckets are summarized again."""
        prints = [dim.agg(F.sum(F.xxhash64(*dim.columns).cast("decimal(38,0)"))).first()[0] for dim, _ in self.attributes()]
        return "-".join(map(str, [super().dimension_keys(), *prints]))

    def derived(self, curated: DataFrame) -> dict[str, DataFrame]:
        for dim, key in self.attributes():
            curated = curated.join(dim, key)
        parts = [part(c).cast("long").alias(f"{name}_{c}") for c in SUMMED for name, part in (("sum", F.sum), ("known", F.count))]
        return {"cells": curated.withColumn("month", F.trunc("admit_date", "month")).groupBy("bucket", *DIMENSIONS).agg(
            F.count("*").alias("encounters"), *parts, F.hll_sketch_agg("patient_id", SKETCH_SIZE).alias("patients"))}

    def stored(self) -> DataFrame:
        """The states of all summaries as last written, with the name of each
        one's ``grouping``."""
        last = read_records(self.spark, f"{self.root}/rollups", WRITTEN).orderBy(F.desc("number")).first()
        if last is None:
            raise ValueError(f"no summaries written under {self.root} yet")
        return self.spark.read.schema(f"grouping string, {STATES}").parquet(last.path)

    def update(self) -> None:
        """Take in the batches delivered since, and write the summaries again if
        that changed anything."""
        self.run()
        version = self.tables.latest()
        number = version.number if version else -1
        written = read_records(self.spark, f"{self.root}/rollups", WRITTEN)
        if not written.where(F.col("number") == number).isEmpty():
            return
        path = f"{self.root}/rollup_files/{uuid.uuid4().hex}"
        coarser_summaries(self.tables.read("cells", STATES), DIMENSIONS, merged_states()).write.parquet(path)
        add_records(self.spark.createDataFrame([(number, path)], WRITTEN), f"{self.root}/rollups")

    def answer(self, by: Sequence[str] = (), where: Mapping[str, Sequence] | None = None) -> DataFrame:
        """The measures per group of ``by`` over the rows whose dimensions have
        one of the values given in ``where``, from stored summaries alone."""
        where = where or {}
        unknown = {*by, *where} - set(DIMENSIONS)
        if unknown:
            raise KeyError(f"not in the summaries: {sorted(unknown)}")
        rows = self.stored().where(F.col("grouping") == ",".join(d for d in DIMENSIONS if d in by or d in where))
        for name, values in where.items():
            rows = rows.where(F.col(name).isin(list(values)))
        return measured(rows.groupBy(*by).agg(*merged_states()), *by)


def metric_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """All measures for every combination of month, region, category, encounter
    type and payer, and for every coarser one."""
    summaries = MetricSummaries(spark, RawStar.read(spark, folder), load_root(spark, folder, "summaries"))
    summaries.update()
    return measured(summaries.stored(), "grouping", *DIMENSIONS)
