"""Finds texts that are equal up to white space, at any corpus size."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from starlens.llm.texts import SPACE_CLASS, identified_text, read_table, staged


@dataclass
class CountingQuotientFilter:
    """A multiset of fingerprints as sorted remainders in runs.

    The upper bits of a fingerprint, its quotient, name the run; only the
    remainder is stored, with its count. Quotients and remainders together are
    the whole fingerprint, so merging loses nothing: the runs of both filters
    are merged in order and the counts of equal remainders added.
    """

    quotients: np.ndarray   # of the runs, ascending
    runs: np.ndarray        # length of each run
    remainders: np.ndarray  # ascending within a run
    counts: np.ndarray
    remainder_bits: int = 40

    @classmethod
    def build(cls, fingerprints: np.ndarray, counts: np.ndarray | None = None) -> CountingQuotientFilter:
        """A filter of unsigned 64-bit fingerprints, each counted once or as given."""
        order = np.argsort(fingerprints, kind="stable")
        ordered = fingerprints[order].astype(np.uint64)
        weights = np.ones(len(ordered), np.int64) if counts is None else counts[order]
        first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(ordered) else np.zeros(0, int)
        totals = np.add.reduceat(weights, first) if len(first) else weights
        shift = np.uint64(cls.remainder_bits)
        quotients, runs = np.unique(ordered[first] >> shift, return_counts=True)
        return cls(quotients.astype("<u4"), runs.astype("<u4"),
                   ordered[first] & (np.uint64(1) << shift) - np.uint64(1), totals.astype("<i8"))

    def fingerprints(self) -> np.ndarray:
        above = np.repeat(self.quotients.astype(np.uint64), self.runs) << np.uint64(self.remainder_bits)
        return above | self.remainders

    @classmethod
    def merge(cls, filters: list[CountingQuotientFilter]) -> CountingQuotientFilter:
        return cls.build(np.concatenate([f.fingerprints() for f in filters]),
                         np.concatenate([f.counts for f in filters]))


FILTER = "block int, quotients binary, runs binary, remainders binary, counts binary"


def repeated_fingerprints(prints: DataFrame, block_rows: int = 1 << 16) -> DataFrame:
    """The values of the long column ``fingerprint`` that occur more than once.

    Every task builds filters of what it reads, one for each block of the
    fingerprints' range; those of a block are then merged. A fingerprint that
    a third of the rows share costs one entry a task. ``block_rows`` sets how
    many rows one merge has to hold.
    """
    blocks = 1 << max(0, (prints.count() // block_rows).bit_length())

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            block = (values % np.uint64(blocks)).astype(np.int64)
            order = np.argsort(block, kind="stable")
            present, starts = np.unique(block[order], return_index=True)
            filters = [CountingQuotientFilter.build(part) for part in np.split(values[order], starts[1:])]
            yield pa.record_batch(
                [pa.array(present, pa.int32()),
                 *(pa.array([getattr(f, part).tobytes() for f in filters], pa.binary())
                   for part in ("quotients", "runs", "remainders", "counts"))],
                names=["block", "quotients", "runs", "remainders", "counts"])

    def merge(table: pa.Table) -> pa.Table:
        kinds = {"quotients": "<u4", "runs": "<u4", "remainders": "<u8", "counts": "<i8"}
        columns = [[np.frombuffer(b, kind) for b in table.column(name).to_pylist()]
                   for name, kind in kinds.items()]
        merged = CountingQuotientFilter.merge([CountingQuotientFilter(*parts) for parts in zip(*columns)])
        return pa.table({"fingerprint": merged.fingerprints()[merged.counts > 1].view(np.int64)})

    filters = prints.select("fingerprint").mapInArrow(build, FILTER)
    return filters.groupBy("block").applyInArrow(merge, "fingerprint long")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document with the document that stays for its text.

    Texts are equal when the same after deleting all ASCII white space; null
    counts as empty, and all empty texts are equal. Of equal texts the longest
    original stays, then the smallest ``doc_id``. Fingerprints only choose
    whose texts are compared; the groups are those of equal bytes. Rows that
    repeat a ``doc_id`` are rows of their group like any other. An empty table
    gives an empty result. Further columns are ignored.
    """
    texts = identified_text(docs)
    normalised = F.regexp_replace("text", f"{SPACE_CLASS}+", "")
    prints = staged(
        texts.select("doc_id", F.length("text").alias("chars"), normalised.alias("text"))
        .select("doc_id", "chars", F.unhex(F.sha2("text", 256)).alias("digest"),
                F.xxhash64("text").alias("fingerprint")), "text-prints")
    repeated = repeated_fingerprints(prints)
    suspects = staged(prints.join(repeated, "fingerprint", "left_semi").drop("fingerprint"), "repeated-prints")

    # Compare bytes: equal texts are combined within each task before they move.
    compared = (
        texts.join(suspects.select("doc_id").distinct(), "doc_id", "left_semi")
        .groupBy(normalised.alias("text")).agg(F.count("*").alias("group_size"))
        .select(F.unhex(F.sha2("text", 256)).alias("digest"), "group_size"))
    stays = suspects.groupBy("digest").agg(F.max(F.struct("chars", -F.col("doc_id"))).alias("best"))
    groups = staged(
        compared.where("group_size > 1").join(stays, "digest")
        .select(F.col("digest").alias("group"), (-F.col("best.col2")).alias("keep_id"), "group_size"),
        "text-groups")
    return (
        prints.join(groups, F.col("digest") == F.col("group"), "left")
        .select("doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
                F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                F.coalesce(F.col("keep_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
                F.lower(F.hex("digest")).alias("text_sha256")))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays for its text."""
    return exact_duplicates(read_table(spark, folder, "documents"))
