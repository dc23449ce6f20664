"""Curating, publishing and documenting the encounter star.

Every write goes to a new folder under the shared storage root, is checked
there, and only then is registered in the catalog, replacing the earlier
registration of that name. Earlier versions stay on storage until a
retention job removes them; nothing here deletes files.
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starlens.operators.checks import require_primary_key
from starlens.plans import schema as S
from starlens.plans.curation import CURATED_ENCOUNTERS_SQL, RawStar, curated_star, trim_strings
from starlens.session import stable_path
from starlens.sources.tables import read_comments, register_external

log = logging.getLogger(__name__)

CURATED_NAMESPACE = "starlens_curated"
PUBLISHED_NAMESPACE = "starlens_star"
QUARANTINE_COMMENT = "Raw encounter rows that curation did not keep, with the first rule each fails."
QUARANTINE_COLUMNS = {
    "encounter_id": "Encounter key as stored in the raw feed.",
    "ingested_at": "Arrival time of the rejected row.",
    "batch_id": "Load batch of the rejected row.",
    "reason": "First failed rule: null_key, superseded, conflict, orphan_*, bad_dates, bad_stay, bad_age or bad_flag.",
}


def source_tag(folder: str) -> str:
    """A short stable tag for an input folder, to keep outputs apart."""
    return hashlib.sha1(folder.encode()).hexdigest()[:12]


def foreign_key_properties(table: str) -> dict[str, str]:
    """Recorded keys of a published table as table properties."""
    published = {raw: pub for pub, (raw, _, _) in S.PUBLISHED.items()}
    raw = S.PUBLISHED[table][0]
    props = {"primary_key": S.RAW_TABLES[raw][1]}
    fks = [f"{cc} -> {published[pt]}.{pc}" for ct, cc, pt, pc in S.FOREIGN_KEYS if ct == raw]
    if fks:
        props["foreign_keys"] = ", ".join(fks)
    return props


def write_checked(spark: SparkSession, df: DataFrame, root: str, namespace: str, table: str, comment: str,
                  column_comments: dict[str, str], key: str | None, properties: dict[str, str]) -> tuple[str, int]:
    """Write ``df`` to a new folder, refuse it when ``key`` is null or
    repeated in the written data, register it, and return its name and row
    count."""
    path = f"{root}/{table}/v-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    written = spark.read.parquet(path)
    if key:
        require_primary_key(written, key, table)
    name = register_external(spark, namespace, table, path, written.schema, comment, column_comments, properties)
    rows = spark.table(name).count()
    log.info("wrote %s: %d rows at %s", name, rows, path)
    return name, rows


@dataclass
class CurationReport:
    fact_table: str
    quarantine_table: str
    fact_rows: int
    quarantine_rows: int


def write_quarantine(spark: SparkSession, folder: str, namespace: str = CURATED_NAMESPACE) -> tuple[str, int]:
    """Write the rows that curation doesn't keep, in place of those found
    before, and return the table's name and row count."""
    root = stable_path(spark, "curation", source_tag(folder))
    return write_checked(spark, RawStar.read(spark, folder).quarantine(), root, namespace, "quarantine_encounters",
                         QUARANTINE_COMMENT, QUARANTINE_COLUMNS, None, {})


def run_curation(spark: SparkSession, folder: str, namespace: str = CURATED_NAMESPACE) -> CurationReport:
    """Read the raw feed with declared schemas, write the curated fact table
    and the quarantine (each replacing the earlier version), with comments and
    recorded keys, and report their row counts."""
    root = stable_path(spark, "curation", source_tag(folder))
    comments = {c: d for c, _, d in S.ENCOUNTER_COLUMNS}
    # the session's curated fact for these exact input files, curated once
    curated = curated_star(spark, folder).fact
    fact, n_fact = write_checked(spark, curated, root, namespace, "fact_encounters",
                                 S.PUBLISHED["fact_encounters"][2], comments, "encounter_id",
                                 foreign_key_properties("fact_encounters"))
    quar, n_quar = write_quarantine(spark, folder, namespace)
    report = CurationReport(fact, quar, n_fact, n_quar)
    log.info("curation: %s", report)
    return report


def curate_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Run the curation job and return the written fact table."""
    return spark.table(run_curation(spark, folder).fact_table)


CURATE_ENCOUNTERS_SQL = CURATED_ENCOUNTERS_SQL


def publish(spark: SparkSession, folder: str, namespace: str = PUBLISHED_NAMESPACE) -> DataFrame:
    """Publish the curated fact and the four trimmed dimensions into
    ``namespace`` (created if absent), replacing earlier versions and
    refusing null or repeated primary keys. Returns one row per table."""
    raw = RawStar.read(spark, folder)
    root = stable_path(spark, "published", source_tag(folder))
    rows = []
    for table, (source, columns, comment) in S.PUBLISHED.items():
        df = curated_star(spark, folder).fact if table == "fact_encounters" else trim_strings(raw.table(source))
        key = S.RAW_TABLES[source][1]
        _, n = write_checked(spark, df, root, namespace, table, comment, {c: d for c, _, d in columns}, key,
                             foreign_key_properties(table))
        rows.append((table, n, key))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, primary_key string")


def publish_star(spark: SparkSession, folder: str) -> DataFrame:
    return publish(spark, folder)


PUBLISH_STAR_SQL = "WITH curated AS (" + CURATED_ENCOUNTERS_SQL + """)
SELECT 'fact_encounters' AS table_name, (SELECT count(*) FROM curated) AS row_count, 'encounter_id' AS primary_key
UNION ALL SELECT 'dim_provider', (SELECT count(*) FROM providers), 'provider_id'
UNION ALL SELECT 'dim_facility', (SELECT count(*) FROM facilities), 'facility_id'
UNION ALL SELECT 'dim_diagnosis', (SELECT count(*) FROM diagnoses), 'icd10_code'
UNION ALL SELECT 'dim_procedure', (SELECT count(*) FROM procedures), 'procedure_code'
"""


def dictionary(spark: SparkSession, namespace: str = PUBLISHED_NAMESPACE) -> DataFrame:
    """Table and column comments of the published tables, read back from the
    catalog: (table_name, column_name or null for the table, comment)."""
    rows = []
    for table in S.PUBLISHED:
        for column, comment in read_comments(spark, f"{namespace}.{table}"):
            rows.append((table, column, comment))
    return spark.createDataFrame(rows, "table_name string, column_name string, comment string")


def data_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the star (comments are written with every publish) and read
    the comments back."""
    publish(spark, folder)
    return dictionary(spark)
