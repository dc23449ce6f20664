"""Helpers that the corpus operators share: reading the tables, cutting Arrow
batches to a bounded amount of text, and staging intermediate tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from starlens.session import fresh_path

# The white space that separates words, as bytes and as a Java regex class.
SPACE_BYTES = b"\t\n\x0b\x0c\r "
SPACE_CLASS = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared folder and read it back, so that
    later steps neither recompute it nor depend on the executors that made it."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def identified_text(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Only the key and the text, null text as empty."""
    return docs.select(F.col(key).cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def text_slices(batches: Iterable[pa.RecordBatch], limit: int = 1 << 20,
                column: str = "text", rows: int = 1 << 30) -> Iterator[pa.RecordBatch]:
    """Cut batches so that one slice holds at most ``limit`` bytes of text and
    ``rows`` rows, or a single longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = int(ends[start - 1]) if start else 0
            end = int(np.searchsorted(ends, before + limit, side="right"))
            end = min(max(end, start + 1), start + rows)
            yield batch.slice(start, end - start)
            start = end
        pa.default_memory_pool().release_unused()  # workers outlive their tasks


def as_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column without nulls."""
    return column.cast(pa.binary()).to_pylist()
