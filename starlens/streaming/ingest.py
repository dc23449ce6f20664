"""Keep the curated encounter table, and monthly regional KPIs, current
while the raw feed streams in.

Each micro-batch is one commit of the incremental state, recorded under its
epoch id: late rows are applied whenever they come, repeats count once and
later versions replace earlier ones. Structured Streaming checkpoints the
progress, and an epoch replayed after a restart is skipped.

Each bucket of the curated table keeps counts by month and facility, which are
written again with the bucket. The KPIs add these up, so corrections of
encounters and of dimensions both reach them without another pass over the
encounters; only the KPIs that changed are written.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.plans import schema as S
from starlens.plans.curation import CURATED_ENCOUNTERS_SQL, CURATED_STAR_SQL, RawStar
from starlens.plans.increments import EncounterIncrements, load_root
from starlens.plans.metrics import sql_rate
from starlens.session import ensure_checkpoint_dir
from starlens.sources.buckets import add_records, read_records
from starlens.sources.tables import table_path

log = logging.getLogger(__name__)

KPI_FLAGS = {"readmission_rate": "readmitted_30d", "complication_rate": "complication_flag"}
KPIS = "number long, month date, region string, encounters long, readmission_rate double, complication_rate double"
MONTHLY = "month date, facility_id string, encounters long, " + ", ".join(
    f"sum_{flag} long, known_{flag} long" for flag in KPI_FLAGS.values())


class StreamingCurator(EncounterIncrements):
    """Streams the Parquet files found in ``source`` into the state under
    ``root``."""

    def __init__(self, spark: SparkSession, raw: RawStar, source: str, root: str,
                 max_files_per_trigger: int | None = None, bucket_rows: int = 100_000):
        super().__init__(spark, raw, root, bucket_rows)
        self.source, self.max_files = source, max_files_per_trigger

    def apply(self, batch: DataFrame, epoch: int) -> None:
        if not self.commits().where(F.col("unit") == epoch).isEmpty():
            log.info("epoch %s already applied; skipped", epoch)
            return
        self.commit(batch, self.spark.createDataFrame([(epoch, None)], "unit long, content string"))
        log.info("epoch %s applied", epoch)

    def run(self) -> None:
        """Process all input available now, then stop."""
        reader = self.spark.readStream.schema(S.ENCOUNTERS).option("recursiveFileLookup", "true")
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        query = (reader.parquet(self.source).writeStream.foreachBatch(self.apply)
                 .option("checkpointLocation", f"{self.root}/checkpoint")
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def derived(self, curated: DataFrame) -> dict[str, DataFrame]:
        parts = [part(flag).cast("long").alias(f"{name}_{flag}") for flag in KPI_FLAGS.values()
                 for name, part in (("sum", F.sum), ("known", F.count))]
        return {"monthly": curated.groupBy("bucket", F.trunc("admit_date", "month").alias("month"), "facility_id").agg(
            F.count("*").alias("encounters"), *parts)}

    def kpis(self) -> DataFrame:
        """Encounters and rates per admission month and region, from the stored
        table, with what has changed since it was last written put in place."""
        self.refresh()
        regions = self.raw.facilities.select(F.trim("facility_id").alias("facility_id"), F.trim("region").alias("region"))
        rates = [(100.0 * F.sum(f"sum_{flag}") / F.nullif(F.sum(f"known_{flag}"), F.lit(0))).alias(name)
                 for name, flag in KPI_FLAGS.items()]
        now = self.tables.read("monthly", MONTHLY).join(regions, "facility_id").groupBy("month", "region").agg(
            F.sum("encounters").alias("encounters"), *rates)
        before = self.stored_kpis()
        gone = before.select("month", "region").exceptAll(now.select("month", "region"))
        changed = now.exceptAll(before).unionByName(gone.withColumn("encounters", F.lit(0).cast("long")), allowMissingColumns=True)
        ensure_checkpoint_dir(self.spark)
        changed = changed.checkpoint()
        if not changed.isEmpty():
            last = read_records(self.spark, f"{self.root}/kpis", KPIS).agg(F.max("number")).first()[0]
            number = F.lit(0 if last is None else last + 1).cast("long")
            add_records(changed.select(number.alias("number"), *before.columns), f"{self.root}/kpis")
        return self.stored_kpis()

    def stored_kpis(self) -> DataFrame:
        """The last row written for each month and region; those that no longer
        have encounters are left out."""
        written = read_records(self.spark, f"{self.root}/kpis", KPIS)
        values = [c for c in written.columns if c not in ("number", "month", "region")]
        return (written.groupBy("month", "region").agg(F.max_by(F.struct(*values), "number").alias("last"))
                .select("month", "region", "last.*").where("encounters > 0"))


def curator(spark: SparkSession, folder: str) -> StreamingCurator:
    """The stream over the feed in ``folder``, with all available input applied."""
    stream = StreamingCurator(spark, RawStar.read(spark, folder), table_path(folder, "encounters"),
                              load_root(spark, folder, "stream"))
    stream.run()
    return stream


def stream_encounter_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed into the curated table (resuming from the checkpoint)
    and return the table once all available input is applied."""
    return curator(spark, folder).table()


def streaming_region_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly counts and rates per region kept current by the stream."""
    return curator(spark, folder).kpis()


STREAM_ENCOUNTER_INGEST_SQL = CURATED_ENCOUNTERS_SQL
STREAMING_REGION_KPIS_SQL = CURATED_STAR_SQL + f"""
SELECT date_trunc('month', admit_date)::DATE AS month, region, count(*) AS encounters,
  {sql_rate("readmitted_30d")} AS readmission_rate, {sql_rate("complication_flag")} AS complication_rate
FROM wide GROUP BY 1, 2
"""
