"""Packs documents into fixed-length training sequences of equal cost."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from starlens.llm.texts import as_bytes, identified_text, read_table, text_slices
from starlens.llm.tokens import vocabulary_path, word_encoder

PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, "
          "offset long, ids binary")


@dataclass(frozen=True)
class PackingPlan:
    """``capacity`` tokens a sequence; a piece of n tokens costs
    n + n * n / (6 * hidden_size), the ratio of a transformer layer's attention
    to its matrix products. ``block_tokens`` are packed at a time."""

    capacity: int = 2048
    hidden_size: int = 1024
    block_tokens: int = 1 << 21

    def cost(self, length: int) -> float:
        return length + length * length / (6 * self.hidden_size)


class OpenSequences:
    """Sequences that have room left, found by least cost among those with
    enough of it. Equal costs take the lower sequence."""

    NONE = (float("inf"), -1)

    def __init__(self, capacity: int):
        self.width = 1 << capacity.bit_length()
        self.by_room: list[list[tuple[float, int]]] = [[] for _ in range(self.width)]
        self.least = [self.NONE] * (2 * self.width)  # of each range of rooms, as a binary tree

    def _update(self, room: int) -> None:
        least, held = self.least, self.by_room[room]
        at = room + self.width
        least[at] = held[0] if held else self.NONE
        while at > 1:
            at >>= 1
            least[at] = min(least[2 * at], least[2 * at + 1])

    def add(self, room: int, cost: float, sequence: int) -> None:
        held = self.by_room[room]
        heapq.heappush(held, (cost, sequence))
        if held[0][1] == sequence:
            self._update(room)

    def cheapest(self, room: int) -> tuple[float, int]:
        """The cheapest sequence with at least ``room``, or NONE."""
        found, low, high = self.NONE, room + self.width, 2 * self.width
        while low < high:
            if low & 1:
                found = min(found, self.least[low])
                low += 1
            low, high = low >> 1, high >> 1  # the upper end is always a whole range
        return found

    def remove(self, room: int) -> None:
        heapq.heappop(self.by_room[room])
        self._update(room)


def assign(lengths: np.ndarray, plan: PackingPlan) -> list[tuple[int, int, int, int, int]]:
    """Place documents, longest first, into the cheapest sequence with room.

    Returns (document, start, length, sequence, offset) per piece. The
    sequences' capacities add up to the tokens given: full ones, and for the
    rest one for each power of two in it. So each ends exactly full and none
    needs padding. A document is cut when it is longer than a sequence, and
    when no sequence has room for all of it; the cheapest one then takes what it
    can. Equal lengths keep their order.
    """
    total = int(lengths.sum())
    room = [plan.capacity] * (total // plan.capacity)
    room += [1 << b for b in reversed(range(plan.capacity.bit_length())) if total % plan.capacity >> b & 1]
    size = list(room)
    open_ = OpenSequences(plan.capacity)
    for sequence in range(len(room)):
        open_.add(room[sequence], 0.0, sequence)
    pieces = []
    waiting = [(-min(int(n) - at, plan.capacity), d, at)
               for d, n in enumerate(lengths) for at in range(0, int(n), plan.capacity)]
    heapq.heapify(waiting)
    while waiting:
        length, document, start = heapq.heappop(waiting)
        length = -length
        cost, sequence = open_.cheapest(length)
        if sequence < 0:
            cost, sequence = open_.cheapest(1)
        open_.remove(room[sequence])
        taken = min(length, room[sequence])
        pieces.append((document, start, taken, sequence, size[sequence] - room[sequence]))
        room[sequence] -= taken
        if room[sequence]:
            open_.add(room[sequence], cost + plan.cost(taken), sequence)
        if taken < length:
            heapq.heappush(waiting, (taken - length, document, start + taken))
    return pieces


def pack(docs: DataFrame, vocabulary: str, end_id: int = 1,
         plan: PackingPlan = PackingPlan()) -> DataFrame:
    """One row per piece of a document: its place in the document and in its
    sequence, and its ids as little-endian unsigned 32-bit integers.

    Each task packs what it reads, ``block_tokens`` at a time, so nothing is
    shuffled and a lost task is simply packed again. Every document ends with
    ``end_id``; null and empty texts are that id alone. Repeated rows are
    packed each. An empty table gives no pieces. Further columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        ending = np.array([end_id], "<u4").tobytes()
        next_sequence = TaskContext.get().partitionId() << 36
        keys: list[int] = []
        ids: list[bytes] = []
        held = 0

        def packed() -> pa.RecordBatch:
            nonlocal next_sequence
            lengths = np.fromiter(map(len, ids), np.int64) // 4
            rows = assign(lengths, plan)
            document, start, length, sequence, offset = np.array(rows, dtype=np.int64).T
            next_sequence, first = next_sequence + int(sequence.max()) + 1, next_sequence
            return pa.record_batch(
                [pa.array(np.array(keys, np.int64)[document]), pa.array(start), pa.array(length),
                 pa.array(lengths[document]), pa.array(sequence + first), pa.array(offset),
                 pa.array([ids[d][4 * s:4 * (s + n)] for d, s, n, _, _ in rows], pa.binary())],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        for batch in text_slices(batches):
            found = encoder.ids(as_bytes(batch.column("text")))
            for key, text_ids in zip(batch.column("doc_id").to_pylist(), found):
                keys.append(key)
                ids.append(text_ids + ending)
                held += len(text_ids) // 4 + 1
                if held >= plan.block_tokens:
                    yield packed()
                    keys, ids, held = [], [], 0
        if ids:
            yield packed()

    return identified_text(docs).mapInArrow(run, PIECES)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of
    each piece's ids in place of the ids."""
    pieces = pack(read_table(spark, folder, "documents"), vocabulary_path())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
