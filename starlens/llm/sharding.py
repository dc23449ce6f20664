"""Deals rows into shards in an order that looks random but can be computed.

Rows are numbered by their key, and a keyed permutation of those numbers says
where each one goes. So the same rows, seed and number of shards always give
the same shards, and both ways can be asked without data: where row n lies, and
which row lies in a given slot.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from starlens.llm.texts import identified_text, read_table, staged

ROUNDS = 8


@dataclass(frozen=True)
class Permutation:
    """A permutation of the numbers from 0 to ``size`` - 1, chosen by ``seed``.

    A Feistel network permutes the numbers of as many bits as ``size`` needs:
    each round changes one half of the bits by a function of the other, which
    can be undone whatever that function is. A result that is too large goes
    through the network again until it fits; as the network permutes, this ends
    at a number that no other one ends at.
    """

    size: int
    seed: int = 0

    def _rounds(self) -> list[tuple[np.uint64, np.uint64, np.uint64, np.uint64]]:
        """For each round: where the half that it reads starts and its mask,
        and the same of the half that it changes."""
        bits = max(2, (self.size - 1).bit_length())
        low = bits // 2
        halves = [(low, (1 << bits - low) - 1), (0, (1 << low) - 1)]
        return [tuple(np.uint64(x) for x in (*halves[k % 2], *halves[1 - k % 2])) for k in range(ROUNDS)]

    def _once(self, numbers: np.ndarray, order: range) -> np.ndarray:
        rounds = self._rounds()
        for k in order:
            at, mask, to, room = rounds[k]
            mixed = (numbers >> at & mask) + np.uint64((self.seed * ROUNDS + k + 1) * 0x9E3779B97F4A7C15 % 2**64)
            for multiplier in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
                mixed = (mixed ^ mixed >> np.uint64(33)) * np.uint64(multiplier)
            numbers = numbers ^ (mixed >> np.uint64(32) & room) << to
        return numbers

    def _walk(self, numbers: np.ndarray, order: range) -> np.ndarray:
        found = self._once(numbers.astype(np.uint64), order)
        while (outside := found >= np.uint64(self.size)).any():
            found[outside] = self._once(found[outside], order)
        return found.astype(np.int64)

    def apply(self, numbers: np.ndarray) -> np.ndarray:
        return self._walk(numbers, range(ROUNDS))

    def invert(self, numbers: np.ndarray) -> np.ndarray:
        return self._walk(numbers, range(ROUNDS - 1, -1, -1))


def number_rows(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with their place ``row_number``, from 0, in the order of ``key``.

    Rows are sorted in ranges, written, and each range counted, so no task sees
    more than its range. Rows of one key follow in the order of a hash of their
    columns; equal rows may even lie in different ranges.
    """
    columns = [c for c in rows.columns if c != "row_number"]
    order = [F.col(key), F.col("_tie"), F.col("_read")]
    ranges = staged(
        rows.select(*columns, F.xxhash64(*columns).alias("_tie"), F.monotonically_increasing_id().alias("_read"))
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .select(*columns, F.monotonically_increasing_id().alias("_place")), "sorted-rows")
    task = F.shiftright("_place", 33)  # the upper bits of these ids name the task
    sizes = ranges.groupBy(task.alias("_task")).agg(F.count("*").alias("_rows"))
    before = sizes.selectExpr(
        "_task", "sum(_rows) OVER (ORDER BY _task) - _rows AS _before")  # one row a range
    return ranges.join(before, task == F.col("_task")).select(
        *columns, (F.col("_before") + F.col("_place").bitwiseAND((1 << 33) - 1)).alias("row_number"))


def deal(rows: DataFrame, shards: int = 16, seed: int = 0, key: str = "doc_id") -> DataFrame:
    """``rows`` with the ``shard`` and the ``slot`` in it, both from 0, of each.

    Shards differ by one row at most and their slots have no gaps. The result
    depends on the rows, ``shards`` and ``seed`` alone, not on how the table is
    stored or read. Null keys come first in numbering, repeated rows get a slot
    each, and columns named ``shard``, ``slot`` or ``row_number`` are replaced.
    An empty table gives an empty result. Writing with ``partitionBy("shard")``,
    sorted by ``slot``, gives shuffled training files.
    """
    numbered = number_rows(rows.drop("shard", "slot"), key)
    permutation = Permutation(max(1, rows.count()), seed)

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permutation.apply(numbers.to_numpy()))

    return numbered.withColumn("_to", place("row_number")).select(
        *(c for c in numbered.columns if c != "row_number"),
        (F.col("_to") % shards).cast("int").alias("shard"), F.floor(F.col("_to") / shards).alias("slot"))


def sharded_documents(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Every document's shard and slot, with the size and checksum of its text."""
    sizes = identified_text(read_table(spark, folder, "documents")).select(
        "doc_id", (F.octet_length("text") + 1).cast("long").alias("size"), F.crc32(F.col("text").cast("binary")).alias("text_crc32"))
    return deal(sizes, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
