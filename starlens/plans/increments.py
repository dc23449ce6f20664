"""State of the incremental loads of the raw encounter feed.

A commit writes a summary of the versions in the rows it adds, their invalid
rows, and then a record that names both, so its cost follows the rows it adds.
What a stopped commit leaves without a record is never read. Summaries merge in
any order and any number of times to the same result, so rows may come late,
repeatedly or in any split.

The curated table is brought up to date apart from the commits. Its state lies
in buckets by encounter: new summaries are merged into the buckets that hold
their encounters, and only these are validated and written again. Where nothing
has been committed and no dimension key has changed, the table stays as it is.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens.operators.versions import merge_summaries, pack_summary, packed_schema, unpack_summary, version_summary
from starlens.plans import schema as S
from starlens.plans.curation import COLUMNS, ORPHAN_RULES, RULES_VERSION, RawStar
from starlens.plans.publishing import source_tag
from starlens.session import stable_path
from starlens.sources.buckets import BucketedTables, add_records, bucket_of, read_records, write_buckets
from starlens.sources.tables import exists, list_files, table_path

COMMITS = "unit long, content string, part string"
FILES = "generation long, path string, modified timestamp, length long"


class EncounterIncrements:
    """The commits under ``root`` and the curated table made from them."""

    def __init__(self, spark: SparkSession, raw: RawStar, root: str, bucket_rows: int = 100_000):
        self.spark, self.raw, self.root = spark, raw, root
        self.tables = BucketedTables(spark, f"{root}/tables", bucket_rows)

    def commits(self) -> DataFrame:
        """A row for each unit (batch or epoch) committed, with the part of the
        state that holds it; ``content`` tells its rows from other rows."""
        return read_records(self.spark, f"{self.root}/commits", COMMITS)

    def commit(self, rows: DataFrame, units: DataFrame) -> None:
        """Add ``rows`` and record the ``units`` (unit, content) they make up."""
        part = f"p{uuid.uuid4().hex}"
        summary = version_summary(rows, F.trim("encounter_id"), "ingested_at", COLUMNS)
        pack_summary(summary, COLUMNS).write.parquet(f"{self.root}/summaries/part={part}")
        self.raw.row_rule_failures(rows).write.parquet(f"{self.root}/quarantine/part={part}")
        add_records(units.select("unit", "content", F.lit(part).alias("part")), f"{self.root}/commits")

    def quarantine(self) -> DataFrame:
        """Each distinct invalid row committed, with the first rule it failed
        when it came."""
        found = self.spark.read.parquet(f"{self.root}/quarantine")
        return (found.join(self.commits(), "part", "left_semi")
                .dropDuplicates(["encounter_id", "ingested_at", "batch_id", "row_hash"]).drop("part", "row_hash"))

    def dimension_keys(self) -> str:
        """A fingerprint of the keys that encounters are checked against."""
        keys = None
        for rule, _, dim, key in ORPHAN_RULES:
            found = self.raw.key_set(dim, key).select(F.xxhash64(F.lit(rule), "__k").cast("decimal(38,0)").alias("h"))
            keys = found if keys is None else keys.unionAll(found)
        return str(keys.agg(F.sum("h")).first()[0])

    def derived(self, curated: DataFrame) -> dict[str, DataFrame]:
        """Further tables to keep for each bucket of the curated one."""
        return {}

    def table(self) -> DataFrame:
        """The curated table with every commit in it."""
        self.refresh()
        return self.tables.read("curated", S.ENCOUNTERS)

    def refresh(self) -> None:
        """Take the commits since the last version into the tables."""
        if not exists(self.spark, f"{self.root}/commits"):
            return
        last, dimensions = self.tables.latest(), self.dimension_keys()
        fresh = self.commits().select(F.col("part").alias("source")).distinct().join(
            self.tables.sources(), "source", "left_anti")
        parts = [row.source for row in fresh.collect()]  # one a commit
        if last and last.note == dimensions and not parts:
            return
        schema, key = packed_schema(S.ENCOUNTERS), F.trim("encounter_id")
        state = self.tables.read("state", schema)
        added = state.limit(0) if not parts else self.spark.read.schema(schema).parquet(
            *(f"{self.root}/summaries/part={part}" for part in parts))
        buckets = self.tables.buckets_for(state.count() + added.count())
        if last and (last.note, last.buckets) == (dimensions, buckets):
            touched = [row.bucket for row in added.select(bucket_of(key, buckets).alias("bucket")).distinct().collect()]
            state = self.tables.read("state", schema, touched)
        else:
            touched = list(range(buckets))
        place = self.tables.start()
        placed = added.unionByName(state).withColumn("bucket", bucket_of(key, buckets)).repartition("bucket")
        merged = merge_summaries(unpack_summary(placed, key, "ingested_at", COLUMNS, "bucket"), by=["bucket", "__key"])
        write_buckets({"state": pack_summary(merged, COLUMNS, "bucket")}, place)
        current = self.spark.read.schema(schema).parquet(f"{place}/state").where("__lo IS NULL")  # no conflict
        curated = self.raw.keep_valid(current).withColumn("bucket", bucket_of("encounter_id", buckets))
        write_buckets({"curated": curated}, place)
        columns = S.struct_of([*S.ENCOUNTER_COLUMNS, ("bucket", T.IntegerType(), "")])
        write_buckets(self.derived(self.spark.read.schema(columns).parquet(f"{place}/curated")), place)
        self.tables.replace(place, buckets, touched, dimensions, fresh)


def load_root(spark: SparkSession, folder: str, job: str) -> str:
    """Where ``job`` keeps its state for the feed in ``folder``.

    New files continue the state. Once a file that was there before is gone or
    replaced, the state holds rows that the feed no longer has, so the job
    starts again in a new place.
    """
    base = stable_path(spark, job, RULES_VERSION, source_tag(folder))
    files = list_files(spark, table_path(folder, "encounters"))
    known = read_records(spark, f"{base}/files", FILES)
    generation = known.agg(F.max("generation")).first()[0] or 0
    seen = known.where(F.col("generation") == generation).drop("generation")
    if not seen.join(files, ["path", "modified", "length"], "left_anti").isEmpty():
        generation, seen = generation + 1, seen.limit(0)
    new = files.join(seen, ["path", "modified", "length"], "left_anti")
    if not new.isEmpty():
        new.select(F.lit(generation).cast("long").alias("generation"), "path", "modified", "length").write.mode(
            "append").parquet(f"{base}/files")
    return f"{base}/{generation:06d}"
