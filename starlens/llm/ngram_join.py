"""Links documents whose sets of word n-grams are alike, without comparing all.

The incidence matrix of documents and n-grams is multiplied by its transpose
in blocks: first only a selection of columns per document decides which rows
can belong together, then the blocks of such rows are multiplied in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from starlens.llm.links import components
from starlens.llm.ngram_model import likely_text
from starlens.llm.texts import as_bytes, identified_text, read_table, staged, text_slices

WORDS = 5
CELLS = 1 << 20  # of the table of rough n-gram frequencies
PARTS = 64       # that the table travels in
FEW = 32         # sets with an n-gram in common that are compared pair by pair
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """Each text's distinct n-grams of WORDS words, as ascending 64-bit hashes.
    Letters A-Z count as small ones. A text of fewer words is one n-gram; one
    without words has none."""
    split = [text.lower().split() for text in texts]
    hashes = np.frombuffer(b"".join(xxhash.xxh3_64_digest(w) for words in split for w in words), ">u8").astype(np.uint64)
    spread = np.zeros(len(hashes) + WORDS, np.uint64)
    spread[:len(hashes)] = hashes
    grams = np.zeros(len(hashes), np.uint64)
    for k in range(WORDS):
        grams = (grams ^ spread[k:k + len(hashes)]) * _MIX
        grams ^= grams >> np.uint64(29)
    found, at = [], 0
    for words in split:
        n = len(words)
        if n >= WORDS:
            found.append(np.unique(grams[at:at + n - WORDS + 1]))
        else:
            found.append(np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=n)] if n else [], np.uint64))
        at += n
    return found


def measure(docs: DataFrame) -> DataFrame:
    """Per document a hash ``print`` of its text, the size of its set and a key
    that equal sets share; and, in rows of their own with a ``part``, rough
    frequencies of all n-grams."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(CELLS, np.uint32)
        names = ["doc_id", "print", "n", "key", "part", "cells"]
        for batch in text_slices(batches):
            sets = shingle_sets(as_bytes(batch.column("text")))
            cells = np.concatenate(sets) % np.uint64(CELLS)
            seen += np.bincount(cells.astype(np.int64), minlength=CELLS).astype(np.uint32)
            keys = [xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets]
            none = pa.nulls(len(sets))
            yield pa.record_batch([batch.column("doc_id"), batch.column("print"), pa.array(list(map(len, sets)), pa.int64()),
                                   pa.array(np.array(keys, np.uint64).view(np.int64)),
                                   none.cast(pa.int32()), none.cast(pa.binary())], names=names)
        none = pa.nulls(PARTS).cast(pa.int64())
        if seen.any():
            yield pa.record_batch([none, none, none, none, pa.array(range(PARTS), pa.int32()),
                                   pa.array([x.tobytes() for x in np.split(seen, PARTS)])], names=names)

    return identified_text(docs).withColumn("print", F.xxhash64("text")).mapInArrow(
        run, "doc_id long, print long, n long, key long, part int, cells binary")


def frequency_classes(measured: DataFrame) -> np.ndarray:
    """For each cell how much more than the mean it holds, on a scale of
    doublings. The size of this table is fixed."""

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, np.uint32).astype(np.float64) for x in table.column("cells").to_pylist())
        return pa.table({"part": table.column("part").slice(0, 1), "cells": pa.array([total.tobytes()])})

    parts = measured.where("part is not null").select("part", "cells").groupBy("part").applyInArrow(
        add, "part int, cells binary").orderBy("part").collect()
    if not parts:
        return np.zeros(CELLS, np.uint8)
    cells = np.frombuffer(b"".join(row.cells for row in parts))
    return np.minimum(np.log2(1 + cells / cells.mean()), 15).astype(np.uint8)


def shared_columns(docs: DataFrame, classes: np.ndarray, blocks: int) -> DataFrame:
    """``(gram, node)`` for selected n-grams that several sets have.

    All sets rank n-grams alike, roughly rare ones first. Two sets with 80% of
    their union in common have at least 80% of each in common, so among the
    first 20% + 10% of their ranks they share at least a tenth of the smaller
    one's. Only those are looked at. Equal sets are one node, so copies add
    nothing."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in text_slices(batches):
            grams, nodes = [], []
            for found in shingle_sets(as_bytes(batch.column("text"))):
                key, n = xxhash.xxh3_64_intdigest(found.tobytes()), len(found)
                if not n or key in seen:
                    continue
                seen.add(key)
                first = n - -(-8 * n // 10) + n // 10 + 1
                rank = classes[(found % np.uint64(CELLS)).astype(np.int64)].astype(np.uint64) << np.uint64(60) | found >> np.uint64(4)
                grams.append(np.partition(rank, first - 1)[:first] if first < n else rank)
                nodes.append(np.full(min(first, n), key, np.uint64))
            if not grams:
                continue
            gram, node = np.concatenate(grams), np.concatenate(nodes)
            block = (gram % np.uint64(blocks)).astype(np.int64)
            order = np.argsort(block, kind="stable")
            present, starts = np.unique(block[order], return_index=True)
            yield pa.record_batch([pa.array(present), *(
                pa.array([x.tobytes() for x in np.split(values[order], starts[1:])]) for values in (gram, node))],
                names=["block", "grams", "nodes"])

    def join(table: pa.Table) -> pa.Table:
        gram, node = (np.frombuffer(b"".join(table.column(c).to_pylist()), np.uint64) for c in ("grams", "nodes"))
        order = np.lexsort((node, gram))
        gram, node = gram[order], node[order]
        new = np.r_[True, (gram[1:] != gram[:-1]) | (node[1:] != node[:-1])]
        gram, node = gram[new], node[new]
        same = gram[1:] == gram[:-1]
        several = np.r_[same, False] | np.r_[False, same]
        return pa.table({"gram": gram[several].view(np.int64), "node": node[several].view(np.int64)})

    return identified_text(docs).mapInArrow(select, "block long, grams binary, nodes binary").groupBy(
        "block").applyInArrow(join, "gram long, node long")


def likely_links(columns: DataFrame, sizes: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect all sets which can be alike, given their
    selected n-grams ``(gram, node)`` and sizes ``(node, n)``.

    Alike sets share more than a tenth of the smaller one's size in selected
    n-grams. Those that at most FEW sets have are counted pair by pair, so a
    phrase that texts share by chance links nothing, however large the corpus.
    Any other links all sets that have it, by way of the lowest, which needs no
    more rows than there are sets."""
    # A set that shares too few of its selected n-grams links with nothing.
    enough = columns.groupBy("node").agg(F.count("*").alias("shared")).join(sizes, "node").where(
        "shared > floor(n * 8 / 100)").select("node", "n")
    columns = staged(columns.join(staged(enough, "likely-sets"), "node").select("gram", "node", "n"), "likely-columns")
    owners = columns.groupBy("gram").agg(F.count("*").alias("owners"), F.min("node").alias("low")).where("owners > 1")
    columns = staged(columns.join(owners, "gram"), "shared-columns")
    several = columns.where(F.col("owners") > FEW).select(F.col("node").alias("a"), F.col("low").alias("b"))
    sets = columns.where(F.col("owners") <= FEW).groupBy("gram").agg(
        F.sort_array(F.collect_list(F.struct("node", "n"))).alias("sets"))
    smaller, larger = F.least("a.n", "b.n"), F.greatest("a.n", "b.n")
    pairs = (
        sets.select("sets", F.posexplode("sets").alias("place", "a"))
        .select("a", F.explode(F.slice("sets", F.col("place") + 2, F.lit(FEW))).alias("b"))
        .where(10 * smaller >= 8 * larger)
        .groupBy(F.col("a.node").alias("a"), F.col("b.node").alias("b"), F.floor(smaller / 10).alias("least")).count()
        .where("count > least").select("a", "b"))
    return several.union(pairs)


def overlaps(sets: list[np.ndarray], limit: int = 2048) -> Iterator[tuple[int, int, np.ndarray]]:
    """Blocks of the incidence matrix times its transpose: the first row and
    column of each, and the overlap counts. Sets have to come in order of size;
    blocks whose sizes rule out a similarity of 80% are left out."""
    sizes = np.array(list(map(len, sets)))
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(column, kind="stable")
    order = order[count[column[order]] > 1]  # others add to no overlap
    column, owner = np.unique(column[order], return_inverse=True)[1], owner[order]
    columns = int(column[-1]) + 1 if len(column) else 0
    step = 512
    for top in range(0, len(sets), step):
        for left in range(top, len(sets), step):
            if 10 * sizes[min(top + step, len(sets)) - 1] < 8 * sizes[left]:
                break
            height, width = min(step, len(sets) - top), min(step, len(sets) - left)
            total = np.zeros((height, width), np.float32)
            above, beside = (owner >= top) & (owner < top + step), (owner >= left) & (owner < left + step)
            both = np.zeros(columns, np.uint8)
            both[column[above]] = 1
            used = np.zeros(columns, np.uint8)
            used[column[beside]] = 1
            place = np.cumsum(both & used) - 1
            for first in range(0, int(place[-1]) + 1 if columns else 0, limit):
                tiles = []
                for chosen, start, rows in ((above, top, height), (beside, left, width)):
                    at = place[column[chosen]]
                    inside = (at >= first) & (at < first + limit) & ((both & used)[column[chosen]] == 1)
                    tile = np.zeros((rows, limit), np.float32)
                    tile[owner[chosen][inside] - start, at[inside] - first] = 1
                    tiles.append(tile)
                total += tiles[0] @ tiles[1].T
            yield top, left, total


def similar_sets(table: pa.Table, percent: int) -> pa.Table:
    """Links that connect what is alike within one block of documents."""
    ids, texts = table.column("doc_id").to_numpy(), table.column("text").combine_chunks()
    sets = shingle_sets(as_bytes(texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts))
    order = np.argsort([len(s) for s in sets], kind="stable")
    ids, sets = ids[order], [sets[k] for k in order]
    sizes = np.array([len(s) for s in sets], np.int64)
    root = np.arange(len(sets))
    pairs = []
    for top, left, shared in overlaps(sets):
        union = sizes[top:top + len(shared), None] + sizes[None, left:left + shared.shape[1]] - shared
        a, b = np.nonzero(100 * shared.astype(np.int64) >= percent * union.astype(np.int64))
        pairs.append(np.stack([a + top, b + left]))
    a, b = np.concatenate(pairs, axis=1)
    while True:  # spread the smallest place along the links
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    return pa.table({"a": ids, "b": ids[root]})


def similar_documents(docs: DataFrame, percent: int = 80, block_size: int = 1 << 20) -> DataFrame:
    """Per document the size of its set of word 5-grams, and its component:
    the smallest ``doc_id`` that links lead to, itself included.

    Two documents link when their sets have at least ``percent`` of their
    union in common; 80 is the least that is supported. No link is lost, and
    there is no limit to how many a document has. Null texts and texts without
    words have an empty set and no links. Rows that repeat a ``doc_id`` are
    each returned, with the component of their own text. Further columns are ignored, and an empty table gives an
    empty result. ``block_size`` is how many n-grams one product may hold.
    """
    if percent < 80:
        raise ValueError("similarities below 80 percent need a longer selection of columns")
    measured = staged(measure(docs), "shingle-sets")
    sizes = measured.where("part is null").select("doc_id", "n", "key")
    nodes = staged(measured.where("part is null and n > 0").groupBy("key").agg(
        F.min(F.struct(F.col("doc_id").alias("first_id"), F.col("print").alias("first_print"))).alias("first"),
        F.first("n").alias("n")).select("key", "first.*", "n"), "distinct-sets")
    grams = nodes.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    columns = staged(shared_columns(docs, frequency_classes(measured), 1 + int(grams) * 3 // 10 // block_size),
                     "shared-columns")

    blocks = components(likely_links(columns, nodes.select(F.col("key").alias("node"), "n")))

    # Rows of a large block are split; every two parts then meet in a block of their own.
    members = blocks.join(nodes, F.col("node") == F.col("key")).select("component", "key", "first_id", "first_print", "n")
    parts = staged(members.groupBy("component").agg((F.sum("n") / block_size + 1).cast("int").alias("parts")), "blocks")
    part = F.pmod(F.xxhash64("key"), F.col("parts")).cast("int")
    placed = staged(members.join(parts, "component").withColumn("part", part).drop("n"), "block-rows")
    texts = (likely_text(docs, placed.select(F.col("first_id").alias("doc_id")))  # most texts are in no block
             .withColumn("print", F.xxhash64("text")).dropDuplicates(["doc_id", "print"]))
    tiles = (
        texts.join(placed, (F.col("doc_id") == F.col("first_id")) & (F.col("print") == F.col("first_print")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(F.col("key").alias("doc_id"), "text", "component", F.least("part", "other").alias("row"),
                F.greatest("part", "other").alias("column")))
    links = tiles.groupBy("component", "row", "column").applyInArrow(
        lambda table: similar_sets(table.select(["doc_id", "text"]), percent), "a long, b long")
    joined = staged(components(links).join(nodes, F.col("node") == F.col("key")).select("key", "component", "first_id"), "components")
    least = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = joined.join(least, "component").select(F.col("key").alias("linked"), "component_id")
    classes = staged(
        nodes.join(linked, F.col("key") == F.col("linked"), "left")
        .select(F.col("key").alias("set_key"), F.coalesce("component_id", "first_id").alias("component_id")), "set-components")
    return sizes.join(classes, (F.col("key") == F.col("set_key")) & (F.col("n") > 0), "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the component of near copies it belongs to."""
    return similar_documents(read_table(spark, folder, "documents"))
