"""Finds phrases whose words occur together more often than apart.

Counts of phrases are kept as streams sorted by phrase. There every phrase is
followed at once by its continuations, so one pass over runs of up to five
words counts the phrases of every length, and sorted streams can be merged to
look up how often the parts of a phrase occur.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from starlens.llm.texts import as_bytes, read_table, staged, text_slices

LONGEST = 5
BITS = 1 << 25  # of the map of pairs
_BREAKS = b".,;:!?\n\x0b\x0c\r"
_READ = bytes(ord(".") if b in _BREAKS else 32 if b == 9 else b for b in range(256)).lower()
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(29)) * _MIX
    return values ^ values >> np.uint64(32)


class Words:
    """The words of several texts in a row as numbers, and whether each continues
    the piece of the one before; with hashes of each word in its language,
    ``single``, and of it and the one before, ``pair``."""

    def __init__(self, batch: pa.RecordBatch):
        seen: dict[bytes, int] = defaultdict()
        seen.default_factory = seen.__len__
        stop = seen[b"."]
        split = [text.translate(_READ).replace(b".", b" . ").split() for text in as_bytes(batch.column("text"))]
        found = np.fromiter(map(seen.__getitem__, chain.from_iterable(split)), np.int64, sum(map(len, split)))
        text = np.repeat(np.arange(len(split)), list(map(len, split)))
        word = found != stop
        piece = (np.cumsum(~word) + text)[word]  # grows with every sign that ends a piece, and every text
        self.number, self.words = found[word], list(seen)
        language = batch.column("lang").dictionary_encode()
        self.languages = language.dictionary.to_pylist()
        self.language = language.indices.to_numpy()[text[word]].astype(np.int64)
        self.joined, self.pair = np.zeros(len(piece), bool), np.zeros(len(piece), np.uint64)
        self.joined[1:] = piece[1:] == piece[:-1]
        hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in self.words], np.uint64)
        salts = np.array([xxhash.xxh3_64_intdigest(x.encode()) for x in self.languages], np.uint64)
        self.single = _mixed(hashes[self.number] ^ salts[self.language])
        self.pair[1:] = _mixed(self.single[:-1] * _MIX + self.single[1:])


def frequent_pairs(texts: DataFrame, least: int) -> np.ndarray:
    """A bit map of fixed size that marks every word and every pair of
    neighbours found at least ``least`` times. The larger the corpus, the more
    others it lets through too; none is ever missing."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=4 << 20):
            words = Words(batch)
            pairs, counts = np.unique(np.concatenate([words.single, words.pair[words.joined]]), return_counts=True)
            yield pa.record_batch([pa.array(pairs.view(np.int64)), pa.array(counts)], names=["pair", "n"])

    slot = F.col("pair").bitwiseAND(BITS - 1)
    parts = (texts.mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
             .groupBy(F.shiftright(slot, 15).alias("part"))
             .agg(F.bitmap_construct_agg(slot.bitwiseAND(32767)).alias("bits")).collect())  # BITS at most
    marks = np.zeros((BITS >> 15, 4096), np.uint8)
    for row in parts:
        marks[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return marks.reshape(-1)


def runs_of_words(texts: DataFrame, marks: np.ndarray) -> DataFrame:
    """For every word of the corpus the run that starts there: up to LONGEST
    words within a piece, as long as all words and pairs in it are marked; an
    empty one if not even the first is. Equal runs are counted together within
    tasks. Each word of a run ends with a blank."""

    def marked(values: np.ndarray) -> np.ndarray:
        slot = (values & np.uint64(BITS - 1)).astype(np.int64)
        return marks[slot >> 3] >> (slot & 7) & 1 == 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=4 << 20):
            words = Words(batch)
            if not len(words.number):
                continue
            linked, known = words.joined & marked(words.pair), marked(words.single)
            # Give equal runs one number, word by word; 0 is no word.
            _, group = np.unique(words.language * len(words.words) + np.where(known, words.number, 0), return_inverse=True)
            starts, length = np.flatnonzero(known), known.astype(np.int64)
            for k in range(1, LONGEST):
                starts = starts[starts + k < len(known)]
                starts = starts[linked[starts + k] & known[starts + k]]
                if not len(starts):
                    break
                length[starts] += 1
                _, longer = np.unique(group[starts] * len(words.words) + words.number[starts + k], return_inverse=True)
                group[starts] = longer + group.max() + 1
            _, first, counts = np.unique(group, return_index=True, return_counts=True)
            names = words.words
            yield pa.record_batch([
                pa.array([words.languages[k] for k in words.language[first]], pa.string()),
                pa.array([b"".join(names[w] + b" " for w in words.number[a:a + n]) for a, n in zip(first, length[first])]),
                pa.array(counts)], names=["lang", "phrase", "n"])

    return texts.mapInArrow(run, "lang string, phrase binary, n long")


def phrase_counts(runs: DataFrame, least: int) -> DataFrame:
    """``(lang, phrase, n)`` for all phrases of up to LONGEST words that occur
    at least ``least`` times.

    The runs are sorted in ranges. A phrase's occurrences are the neighbouring
    runs that start with it, so a task holds no more than the phrases that lead
    to the current run. Phrases at the ends of a range may go on in the next
    one, and their counts are added up afterwards.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path: list[bytes] = []   # the words of the current run
        before: list[int] = []   # occurrences read before the phrase up to each word began
        edge = total = 0         # as many of these phrases may have begun in an earlier range
        place, found = None, []

        def counted() -> pa.RecordBatch:
            columns = [pa.array(x, kind) for x, kind in zip(zip(*found), (pa.string(), pa.binary(), pa.int64()))]
            found.clear()
            return pa.record_batch(columns, names=["lang", "phrase", "n"])

        for batch in batches:
            for lang, phrase, n in zip(*(column.to_pylist() for column in batch.columns)):
                words = phrase.split(b" ")
                words.pop()
                same = 0
                if lang == place:
                    for old, new in zip(path, words):
                        if old != new:
                            break
                        same += 1
                while len(path) > same:
                    if total - before[-1] >= least or len(path) <= edge:
                        found.append((place, b" ".join(path), total - before[-1]))
                    path.pop()
                    before.pop()
                edge = min(edge, same) if total else len(words)
                path += words[same:]
                before += [total] * (len(words) - same)
                total += n
                place = lang
            if found:
                yield counted()
        for size, start in enumerate(before, 1):  # these may go on in the next range
            found.append((place, b" ".join(path[:size]), total - start))
        if found:
            yield counted()

    # Counts are part of the order, so that even one phrase's runs can lie in several ranges.
    order = ["lang", "phrase", "n"]
    parts = runs.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        scan, "lang string, phrase binary, n long")
    return (parts.groupBy("lang", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least))


def collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to LONGEST words of each language whose words
    belong together most.

    Only phrases found at least ``least`` times count. Each is cut in two in
    every way; ``score`` is how many thousandths of the chance rate it occurs at
    where that is lowest, from the counts ``a`` of the phrase, ``l`` and ``r``
    of the parts and ``n`` of all words. A phrase that is always part of the same
    longer one is left out in its favour.

    Capitals A-Z count as small ones and phrases don't cross punctuation or
    lines. Null texts are empty, null languages are ``und``, repeated rows count
    each, and an empty table gives an empty result. Further columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    runs = staged(runs_of_words(texts, frequent_pairs(texts, least)), "word-runs")
    totals = runs.groupBy("lang").agg(F.sum("n").alias("total"))
    counts = staged(phrase_counts(runs, least), "phrase-counts")

    # Merge the stream of cut phrases with the counts in the order of first parts, then in that of the rest.
    words = F.split("phrase", " ")
    cuts = counts.where(F.size(words) > 1).withColumn("size", F.size(words)).withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", F.col("n").alias("a"), "size", "cut",
        F.array_join(F.slice(words, 1, F.col("cut")), " ").alias("before"),
        F.array_join(F.slice(words, F.col("cut") + 1, F.col("size")), " ").alias("after"))
    part = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(count)).hint("merge")
    merged = staged(cuts.join(part("before", "l"), ["lang", "before"]).join(part("after", "r"), ["lang", "after"]), "phrase-cuts")

    # Where a phrase and its extension by one word are equally frequent, the extension covers it.
    covered = merged.where("cut = size - 1 AND l = a").select("lang", F.col("before").alias("phrase")).union(
        merged.where("cut = 1 AND r = a").select("lang", F.col("after").alias("phrase")))
    whole = lambda name: F.col(name).cast("decimal(38,0)")
    scored = (
        merged.join(totals, "lang")
        .withColumn("score", F.expr("(1000 * cast(a as decimal(38,0)) * total) div (cast(l as decimal(38,0)) * r)"))
        .groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r", "total")).alias("lowest"))
        .join(covered, ["lang", "phrase"], "left_anti").select("lang", "phrase", "lowest.*"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return scored.withColumn("rank", place).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def ranked_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language in the documents."""
    return collocations(read_table(spark, folder, "documents"))
