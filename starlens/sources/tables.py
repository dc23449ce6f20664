"""Table sources and sinks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read Parquet files, with a declared schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def list_files(spark: SparkSession, *paths: str) -> DataFrame:
    """The files in ``paths`` with their times and sizes, contents unread."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
            .selectExpr("path", "modificationTime AS modified", "length"))


def _file_system(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    store, place = _file_system(spark, path)
    return store.exists(place)


def move(spark: SparkSession, source: str, target: str) -> bool:
    """Give a finished folder its final name, unless that is taken."""
    store, place = _file_system(spark, target)
    if store.exists(place):
        return False
    store.mkdirs(place.getParent())
    return store.rename(_file_system(spark, source)[1], place)


def dataset(spark: SparkSession, name: str, sql: str, args: Mapping | None = None) -> DataFrame:
    """Run a named SQL query, with bound parameters, and register it as a
    temporary view for reuse by later queries."""
    df = spark.sql(sql, args=dict(args) if args else None)
    df.createOrReplaceTempView(name)
    return df


def quote_sql_string(text: str) -> str:
    """A SQL string literal: backslashes and single quotes escaped."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def column_ddl(schema: T.StructType, comments: Mapping[str, str]) -> str:
    """Column list for CREATE TABLE with a comment per column."""
    parts = []
    for f in schema.fields:
        c = comments.get(f.name)
        parts.append(f"{quote_ident(f.name)} {f.dataType.simpleString()}" + (f" COMMENT {quote_sql_string(c)}" if c else ""))
    return ", ".join(parts)


def register_external(spark: SparkSession, namespace: str, table: str, path: str, schema: T.StructType,
                      comment: str, column_comments: Mapping[str, str],
                      properties: Mapping[str, str] | None = None) -> str:
    """Point catalog table ``namespace.table`` at Parquet files in ``path``,
    with table and column comments and properties, replacing an earlier
    registration of the same name. Only external tables are replaced, so
    files are never deleted; a managed table of that name is an error."""
    name = f"{quote_ident(namespace)}.{quote_ident(table)}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_ident(namespace)}")
    if spark.catalog.tableExists(f"{namespace}.{table}"):
        kind = spark.catalog.getTable(f"{namespace}.{table}").tableType
        if kind and kind.upper() == "MANAGED":
            raise ValueError(f"{namespace}.{table} is a managed table; refusing to replace it")
        spark.sql(f"DROP TABLE {name}")
    props = ""
    if properties:
        props = " TBLPROPERTIES (" + ", ".join(
            f"{quote_sql_string(k)} = {quote_sql_string(v)}" for k, v in properties.items()) + ")"
    spark.sql(
        f"CREATE TABLE {name} ({column_ddl(schema, column_comments)}) USING parquet "
        f"LOCATION {quote_sql_string(path)} COMMENT {quote_sql_string(comment)}{props}")
    return f"{namespace}.{table}"


def read_comments(spark: SparkSession, qualified: str) -> list[tuple[str | None, str | None]]:
    """(column or None for the table, comment) pairs read back from the
    catalog."""
    out = [(None, spark.catalog.getTable(qualified).description)]
    for c in spark.catalog.listColumns(qualified):
        out.append((c.name, c.description))
    return out
