"""Ranks documents for search items by the terms they share.

Documents and items are both grouped into hierarchies whose nodes hold, for
each term, the largest value below them. Their product bounds the score of
every pair below two nodes. If that can't reach what the weakest of the items
already has in its last place, the whole batch of pairs is skipped.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from starlens.llm.texts import as_bytes, identified_text, read_table, staged, text_slices

# Bytes of terms: digits, letters (capitals as small ones) and all beyond ASCII.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
FAN = 16  # children of a node


def terms(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


@dataclass
class Sparse:
    """Rows of (term, value) entries, ordered by row and then by term."""

    row: np.ndarray
    term: np.ndarray
    value: np.ndarray
    rows: int

    def parents(self) -> Sparse:
        """The largest value of each term in every FAN rows."""
        row = self.row // FAN
        order = np.lexsort((self.term, row))
        row, term, value = row[order], self.term[order], self.value[order]
        first = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (term[1:] != term[:-1])]) if len(row) else order
        largest = np.maximum.reduceat(value, first) if len(row) else value
        return Sparse(row[first], term[first], largest, -(-self.rows // FAN))

    def times(self, dense: np.ndarray, chosen: np.ndarray, entries: int = 1 << 15) -> np.ndarray:
        """The chosen rows times a matrix of terms and items; exact integers."""
        ends = np.searchsorted(self.row, np.arange(self.rows + 1))
        out = np.zeros((len(chosen), dense.shape[1]), np.int64)
        for k, r in enumerate(chosen):
            for start in range(ends[r], ends[r + 1], entries):
                part = slice(start, min(start + entries, ends[r + 1]))
                out[k] += self.value[part] @ dense[self.term[part]]
        return out


class Ranking:
    """The best documents so far of each item: ``k`` of them, equal scores by
    ascending id. ``weights`` has a row a term and a column an item."""

    def __init__(self, weights: np.ndarray, k: int):
        self.k = k
        # Items whose weightiest term is the same are neighbours, so that they share nodes.
        self.order = np.argsort(weights.argmax(axis=0), kind="stable")
        self.levels = [np.ascontiguousarray(weights[:, self.order])]
        while self.levels[-1].shape[1] > 1:
            below = self.levels[-1]
            self.levels.append(np.maximum.reduceat(below, np.arange(0, below.shape[1], FAN), axis=1))
        items = weights.shape[1]
        self.scores = np.zeros((items, k), np.int64)
        self.ids = np.zeros((items, k), np.int64)
        self.compared = 0

    def weakest(self) -> list[np.ndarray]:
        """The least last score below each node; scores of 0 don't count."""
        found = [np.maximum(self.scores[:, -1], 1)]
        for above in self.levels[1:]:
            found.append(np.minimum.reduceat(found[-1], np.arange(0, len(found[-1]), FAN)))
            assert len(found[-1]) == above.shape[1]
        return found

    def add(self, ids: np.ndarray, documents: Sparse) -> None:
        """Rank one batch of documents along both hierarchies, from the top."""
        tree = [documents]
        while len(tree) < len(self.levels) or tree[-1].rows > FAN:
            tree.append(tree[-1].parents())
        weakest = self.weakest()
        alive = None
        for depth in range(len(tree) - 1, -1, -1):
            level = min(depth, len(self.levels) - 1)
            nodes, weights = tree[depth], self.levels[level]
            if alive is None:
                alive = np.ones((nodes.rows, weights.shape[1]), bool)
            else:
                alive = np.repeat(alive, FAN, axis=0)[:nodes.rows]
                if alive.shape[1] != weights.shape[1]:
                    alive = np.repeat(alive, FAN, axis=1)[:, :weights.shape[1]]
            rows, columns = np.flatnonzero(alive.any(axis=1)), np.flatnonzero(alive.any(axis=0))
            bounds = np.zeros(alive.shape, np.int64)
            bounds[np.ix_(rows, columns)] = nodes.times(weights[:, columns], rows)
            alive &= bounds >= weakest[level]
        self.compared += len(rows) * len(columns)
        for item in np.flatnonzero(alive.any(axis=0)):  # at the bottom, bounds are the scores
            new = np.flatnonzero(alive[:, item])
            scores = np.concatenate([self.scores[item], bounds[new, item]])
            keys = np.concatenate([self.ids[item], ids[new]])
            best = np.lexsort((keys, -scores))[:self.k]
            self.scores[item], self.ids[item] = scores[best], keys[best]

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        item, place = np.nonzero(self.scores)
        return self.order[item], self.ids[item, place], self.scores[item, place]


def term_frequencies(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document its number of terms, and how often it has each term of
    ``vocabulary``, as 32-bit integers side by side."""
    size = len(vocabulary) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            split = [terms(text) for text in as_bytes(batch.column("text"))]
            lengths = np.array([len(words) for words in split], np.int64)
            found = np.fromiter((k for words in split for k in map(vocabulary.get, words, repeat(size - 1))),
                                np.int64, int(lengths.sum()))
            keys, counts = np.unique(found + np.repeat(np.arange(len(split)) * size, lengths), return_counts=True)
            known = keys % size < size - 1
            keys, counts = keys[known], counts[known].astype("<i4")
            ends = np.searchsorted(keys, np.arange(len(split) + 1) * size)
            cuts = pa.py_buffer((4 * ends).astype("<i4").tobytes())
            data = ((keys % size).astype("<i4"), counts)
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(lengths),
                 *(pa.Array.from_buffers(pa.binary(), len(split), [None, cuts, pa.py_buffer(x.tobytes())]) for x in data)],
                names=["doc_id", "length", "terms", "counts"])

    return identified_text(docs).mapInArrow(run, "doc_id long, length long, terms binary, counts binary")


def document_frequencies(frequencies: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each term of the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(_integers(batch.column("terms")), minlength=size)
        held = np.flatnonzero(total)
        yield pa.record_batch([pa.array(held), pa.array(total[held])], names=["term", "n"])

    rows = frequencies.select("terms").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = np.zeros(size, np.int64)
    for row in rows.collect():  # one row a term of the items at hand
        found[row["term"]] = row["n"]
    return found


def _integers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i4").astype(np.int64)


def best_documents(docs: DataFrame, items: list[tuple[int, str | None]], k: int) -> DataFrame:
    """``(item_id, rank, doc_id, score)`` for as many items as fit in a task."""
    asked = [terms((text or "").encode("utf-8", "replace")) for _, text in items]
    vocabulary: dict[bytes, int] = defaultdict()
    vocabulary.default_factory = vocabulary.__len__
    asked = [[vocabulary[word] for word in words] for words in asked]
    vocabulary = dict(vocabulary)
    size = max(1, len(vocabulary))
    frequencies = staged(term_frequencies(docs, vocabulary), "term-frequencies")
    count, total = frequencies.where("length > 0").agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(1))).first()
    value = [math.floor(1000 * math.log((2 * count + 2) / (2 * int(df) + 1))) for df in document_frequencies(frequencies, size)]
    weights = np.zeros((size, len(items)), np.int64)
    for item, words in enumerate(asked):
        for word in words:
            weights[word, item] += value[word]
    names = np.array([key for key, _ in items], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = Ranking(weights, k)
        for whole in batches:
            for start in range(0, whole.num_rows, FAN ** 3):
                batch = whole.slice(start, FAN ** 3)
                term, times = _integers(batch.column("terms")), _integers(batch.column("counts"))
                entries = np.array([len(x) // 4 for x in batch.column("terms").to_pylist()])
                relative = 75 + 25 * batch.column("length").to_numpy() * count // total
                value = 1_000_000_000 * times // (1000 * times + 12 * np.repeat(relative, entries))
                # Documents with the same rarest term become neighbours, so that nodes hold fewer terms.
                rare = weights.max(axis=1)[term] * value
                row = np.repeat(np.arange(batch.num_rows), entries)
                lead = np.full(batch.num_rows, -1)
                by_value = np.argsort(rare, kind="stable")
                lead[row[by_value]] = term[by_value]
                order = np.argsort(lead, kind="stable")
                place = np.empty_like(order)
                place[order] = np.arange(len(order))
                sort = np.argsort(place[row], kind="stable")
                ranking.add(batch.column("doc_id").to_numpy()[order],
                            Sparse(place[row][sort], term[sort], value[sort], batch.num_rows))
        item, doc, score = ranking.rows()
        yield pa.record_batch([pa.array(item), pa.array(names[item]), pa.array(doc), pa.array(score)],
                              names=["item", "item_id", "doc_id", "score"])

    found = frequencies.mapInArrow(run, "item long, item_id long, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 20, block: int = 1000) -> DataFrame:
    """The ``k`` documents that score highest for each item.

    Terms are runs of letters, digits and signs beyond ASCII, capitals A-Z as
    small ones. A term counts more the fewer documents hold it, and less with
    every repetition and in longer documents. Only scores above 0 are returned,
    equal ones by ascending ``doc_id``.

    Null or empty texts have no terms: such documents are never found, such items
    find nothing. Each row of a repeated ``doc_id`` is a document, each row of a
    repeated ``item_id`` an item. Without documents or items the result is
    empty. Further columns are ignored. About ``block`` items at a time go to
    the tasks, and the documents are read once for each block.
    """
    asked = items.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    blocks = 1 + asked.count() // block
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    result = None
    for number in range(blocks):
        rows = [tuple(row) for row in asked.where(part == number).collect()]
        if rows or result is None:
            found = best_documents(docs, rows or [(0, None)], k)
            result = found if result is None else result.union(found)
    return result


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best documents for every benchmark item."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
