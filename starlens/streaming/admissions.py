"""Admissions per facility in event-time windows while the feed streams in.

Event time is the admission date. A watermark trails the latest admission
seen by ``delay``; rows whose admission is older than the watermark when they
arrive are dropped, and repeated encounter ids within the watermark count
once. Every micro-batch writes the counts it changed. A window stays open, and
its count may grow, until the watermark passes its end. State older than the
watermark is evicted, which bounds memory however long the stream runs.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.plans import schema as S
from starlens.plans.increments import load_root
from starlens.sources.buckets import add_records, read_records
from starlens.sources.tables import table_path

log = logging.getLogger(__name__)

COUNTS = "facility_id string, window_start date, window_end date, admissions long"


def windowed_counts(stream: DataFrame, window: str = "7 days", delay: str = "30 days") -> DataFrame:
    """Distinct admissions per (facility, window) of a stream of encounter
    rows, with late rows dropped by a watermark on the admission time."""
    events = (stream.where(F.col("admit_date").isNotNull() & F.col("facility_id").isNotNull()
                           & F.col("encounter_id").isNotNull())
              .select(F.trim("encounter_id").alias("encounter_id"), F.trim("facility_id").alias("facility_id"),
                      F.col("admit_date").cast("timestamp").alias("event_time")))
    deduped = events.withWatermark("event_time", delay).dropDuplicatesWithinWatermark(["encounter_id"])
    return (deduped.groupBy(F.window("event_time", window).alias("w"), "facility_id")
            .agg(F.count(F.lit(1)).alias("admissions"))
            .select("facility_id", F.col("w.start").cast("date").alias("window_start"),
                    F.col("w.end").cast("date").alias("window_end"), "admissions"))


class AdmissionWindows:
    """A file-stream query from ``landing`` into tables under ``root``."""

    def __init__(self, spark: SparkSession, landing: str, root: str, window: str = "7 days",
                 delay: str = "30 days"):
        self.spark, self.landing, self.root = spark, landing, root
        self.window, self.delay = window, delay

    def process_available(self) -> None:
        stream = (self.spark.readStream.schema(S.ENCOUNTERS).option("recursiveFileLookup", "true")
                  .parquet(self.landing))
        query = (windowed_counts(stream, self.window, self.delay).writeStream.outputMode("update")
                 .foreachBatch(lambda counts, _: counts.write.mode("append").parquet(f"{self.root}/counts"))
                 .option("checkpointLocation", f"{self.root}/checkpoint")
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        reached = None
        for p in query.recentProgress:
            reached = p["eventTime"].get("watermark", reached)
            for op in p["stateOperators"]:
                if op["numRowsDroppedByWatermark"]:
                    log.info("batch %s dropped %s late rows", p["batchId"], op["numRowsDroppedByWatermark"])
        if reached:
            passed = self.spark.createDataFrame([(reached,)], "watermark string")
            add_records(passed.select(F.to_date(F.substring("watermark", 1, 10)).alias("watermark")),
                        f"{self.root}/watermarks")

    def result(self) -> DataFrame:
        """The latest count of every window; ``is_final`` once the watermark
        has passed its end. Counts only grow, so the latest is the greatest."""
        counts = read_records(self.spark, f"{self.root}/counts", COUNTS)
        passed = read_records(self.spark, f"{self.root}/watermarks", "watermark date").agg(F.max("watermark")).first()[0]
        return (counts.groupBy("facility_id", "window_start", "window_end").agg(F.max("admissions").alias("admissions"))
                .withColumn("is_final", F.coalesce(F.col("window_end") <= F.lit(passed).cast("date"), F.lit(False))))


def windowed_admissions_with_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly admissions per facility of the feed in ``folder``, continued
    with each new file, with a 30-day watermark."""
    job = AdmissionWindows(spark, table_path(folder, "encounters"), load_root(spark, folder, "admission-windows"))
    job.process_available()
    return job.result()
