"""Incremental loading: merge arriving batches of the raw feed into the
curated encounter table.

A batch is the rows that share a ``batch_id``. Each committed batch is recorded
with a fingerprint of its rows: a rerun skips it, and takes it again if rows of
it have been delivered since. A backlog is committed in order, as many batches
at a time as together have about ``group_rows`` rows, so a stopped job goes on
after the last group. Within a group the latest version of an encounter wins, as
it does when its batches are applied one after another.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.plans.curation import CURATED_ENCOUNTERS_SQL, RawStar
from starlens.plans.increments import EncounterIncrements, load_root
from starlens.session import ensure_checkpoint_dir

log = logging.getLogger(__name__)


class BatchMerger(EncounterIncrements):
    """Merges raw batches into the state under ``root``."""

    group_rows = 20_000_000

    def pending(self) -> DataFrame:
        """Batches not committed with the rows they have now: (unit, content,
        rows). Reads three narrow columns of the feed."""
        row = F.xxhash64("encounter_id", "ingested_at").cast("decimal(38,0)")
        batches = self.raw.encounters.groupBy(F.col("batch_id").alias("unit")).agg(
            F.concat_ws("-", F.count("*"), F.sum(row)).alias("content"), F.count("*").alias("rows"))
        done = self.commits().select(F.col("unit").alias("__unit"), F.col("content").alias("__content"))
        return batches.join(
            done, F.col("unit").eqNullSafe(F.col("__unit")) & (F.col("content") == F.col("__content")), "left_anti")

    def run(self, batches: int | None = None) -> DataFrame:
        """Commit all pending batches, or the first ``batches`` of them by id,
        and return the curated table."""
        units = self.pending()
        if batches is not None:
            units = units.orderBy("unit").limit(batches)
        # One row a batch, so the running total over all of them stays small.
        units = units.selectExpr("*", f"int((sum(rows) OVER (ORDER BY unit) - rows) / {self.group_rows}) AS group")
        ensure_checkpoint_dir(self.spark)
        units = units.checkpoint()  # the same batches for the rows and the record
        groups = units.groupBy("group").agg(F.min("unit").alias("low"), F.max("unit").alias("high"), F.count("*").alias("n"))
        for group in groups.orderBy("group").collect():
            chosen = units.where(F.col("group") == group["group"])
            rows = self.raw.encounters.where(
                F.col("batch_id").between(group.low, group.high) | F.col("batch_id").isNull())  # reaches the scan
            self.commit(rows.join(chosen.select(F.col("unit").alias("__unit")),
                                  F.col("batch_id").eqNullSafe(F.col("__unit")), "left_semi"), chosen)
            log.info("committed %s batches up to %s", group.n, group.high)
        return self.table()


def merge_encounter_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every pending batch of the raw feed in ``folder`` into the
    curated table kept under the shared folder, and return that table."""
    return BatchMerger(spark, RawStar.read(spark, folder), load_root(spark, folder, "merge")).run()


MERGE_ENCOUNTER_BATCHES_SQL = CURATED_ENCOUNTERS_SQL
