"""Tables that are updated by key without being rewritten.

Rows lie in buckets by a hash of their key. An update writes new files for the
buckets that hold its keys, and then one record that puts these files in place
of the earlier ones. Until that record exists readers see the old files, so an
update can be stopped anywhere and started again. Nothing is deleted; files
that no record needs any longer can be removed by a retention job.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens.sources.tables import exists, list_files

# A version's record has a row for each bucket it replaces, each file it wrote
# and each source it took in.
RECORDS = "number long, buckets int, note string, bucket int, name string, path string, source string"


def read_records(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The records in ``path``; none before the first is written."""
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def add_records(records: DataFrame, path: str) -> None:
    """Append records as one file, so that all of them appear or none."""
    records.coalesce(1).write.mode("append").parquet(path)


class BucketedTables:
    """Tables under ``root`` that share their buckets and change together.

    There are as many buckets as keep about ``bucket_rows`` rows in each, so
    the cost of an update depends on its own keys and not on the size of the
    table. When the table has outgrown its buckets, the next update writes all
    of it into more of them.
    """

    def __init__(self, spark: SparkSession, root: str, bucket_rows: int = 100_000):
        self.spark, self.root, self.bucket_rows = spark, root, bucket_rows

    def records(self) -> DataFrame:
        return read_records(self.spark, f"{self.root}/records", RECORDS)

    def latest(self) -> Row | None:
        """Number, buckets and note of the last version."""
        return self.records().orderBy(F.desc("number")).select("number", "buckets", "note").first()

    def sources(self) -> DataFrame:
        """What the versions so far have taken in."""
        return self.records().where("source IS NOT NULL").select("source").distinct()

    def buckets_for(self, rows: int) -> int:
        """The number of buckets that a table of ``rows`` rows should have."""
        last = self.latest()
        if last and rows <= 2 * self.bucket_rows * last.buckets:
            return last.buckets
        return 1 << max(0, -(-rows // self.bucket_rows) - 1).bit_length()

    def read(self, name: str, schema: T.StructType | str, buckets: Iterable[int] | None = None) -> DataFrame:
        """Table ``name`` as it is now, or only some of its buckets."""
        held = self.records().where("bucket IS NOT NULL")
        live = held.groupBy("bucket").agg(F.max("number").alias("number"))
        files = held.where(F.col("name") == name).join(live, ["bucket", "number"]).select("bucket", "path")
        wanted = None if buckets is None else set(buckets)
        paths = sorted(row.path for row in files.collect() if wanted is None or row.bucket in wanted)
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def start(self) -> str:
        """A new folder for the files of one update."""
        return f"{self.root}/files/{uuid.uuid4().hex}"

    def replace(self, place: str, buckets: int, replaced: Iterable[int], note: str, sources: DataFrame) -> None:
        """Make the tables written to ``place`` (``<name>/bucket=<n>/``) the
        content of the ``replaced`` buckets; those without a file are empty."""
        last = self.latest()
        written = list_files(self.spark, place).where(F.col("path").contains("/bucket=")).select(
            F.regexp_extract("path", r"/bucket=(\d+)/", 1).cast("int").alias("bucket"),
            F.regexp_extract("path", r"/(\w+)/bucket=", 1).alias("name"), "path")
        rows = self.spark.createDataFrame([(b,) for b in replaced], "bucket int")
        rows = rows.unionByName(written, allowMissingColumns=True).unionByName(
            sources.select("source"), allowMissingColumns=True)
        version = {"number": F.lit(last.number + 1 if last else 0).cast("long"), "buckets": F.lit(buckets), "note": F.lit(note)}
        add_records(rows.withColumns(version).select("number", "buckets", "note", "bucket", "name", "path", "source"),
                    f"{self.root}/records")


def bucket_of(key: str | Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def write_buckets(tables: Mapping[str, DataFrame], place: str) -> None:
    """Write tables that have a column ``bucket``, a folder for each."""
    for name, table in tables.items():
        table.write.partitionBy("bucket").parquet(f"{place}/{name}")
