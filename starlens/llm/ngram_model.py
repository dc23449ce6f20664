"""Rates texts by their perplexity under a character model of trusted text,
and by how varied they are: a text that repeats itself may well use likely signs.

The model is an interpolated trigram model with modified Kneser-Ney smoothing.
Its counts are tables keyed by n-gram that never meet in one place. Documents are
rated where they lie, by a table of the commonest trigrams that has a fixed size;
their other trigrams get their probabilities from a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starlens.llm.texts import as_bytes, identified_text, read_table, staged, text_slices

BITS = 18  # of a character; the few beyond count as the one with the same low bits
GROUP = 256  # documents whose trigrams are counted together
COMMON = 1 << 19  # trigrams whose chances every task holds
START = 1
SCALE = 200  # hundredths of a logarithm that limits may lie from what is usual
LOW = (1 << BITS) - 1


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All trigrams as integers, and the place of their text. White space runs
    read as one blank; each text follows two start signs."""
    joined = [b"\x01\x01" + b" ".join(text.split()) for text in texts]
    codes = np.frombuffer(b"".join(joined).decode("utf-8", "replace").encode("utf-32-le"), "<u4")
    codes = codes.astype(np.int64) & LOW
    first = np.flatnonzero((codes[:-1] == START) & (codes[1:] == START)) if len(joined) > 1 else np.zeros(1, int)
    if len(first) != len(joined):  # start signs inside texts: take each text by itself
        sizes = [len(text.decode("utf-8", "replace")) for text in joined]
        first = np.cumsum([0, *sizes[:-1]])
    owner = np.zeros(len(codes), np.int64)
    owner[first[1:]] = 1
    owner = np.cumsum(owner)
    grams = codes[:-2] << 2 * BITS | codes[1:-1] << BITS | codes[2:]
    inside = owner[2:] == owner[:-2]
    return grams[inside], owner[2:][inside]


def likely_text(docs: DataFrame, ids: DataFrame, bits: int = 1 << 23) -> DataFrame:
    """The documents whose ``doc_id`` is in ``ids``, and a few others.

    A bit map of fixed size, marked by hashes of the ids, drops most others
    within their tasks, so the order of rows stays that of the input."""
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(bits)).cast("int")
    marked = ids.select(slot.alias("slot")).groupBy((F.col("slot") / 32768).cast("int").alias("part")).agg(
        F.bitmap_construct_agg(F.col("slot") % 32768).alias("map")).collect()  # at most ``bits`` bits
    table = np.zeros((bits // 32768, 4096), np.uint8)
    for row in marked:
        table[row["part"]] = np.frombuffer(row["map"], np.uint8)
    marks = np.unpackbits(table.reshape(-1), bitorder="little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = marks[batch.column("slot").to_numpy()] == 1
            yield batch.select(["doc_id", "text"]).filter(pa.array(chosen))

    return identified_text(docs).withColumn("slot", slot).mapInArrow(run, "doc_id long, text string")


def gram_counts(texts: DataFrame) -> DataFrame:
    """How often each trigram occurs, added up within tasks first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            grams, counts = np.unique(_grams(as_bytes(batch.column("text")))[0], return_counts=True)
            yield pa.record_batch([pa.array(grams), pa.array(counts)], names=["gram", "n"])

    return texts.select("text").mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _discount(counts: DataFrame) -> Column:
    """The discount of a count, from how many n-grams occur one to four times."""
    seen = counts.agg(*(F.count(F.when(F.col("n") == k, 1)) for k in range(1, 5))).first()
    n1, n2, n3, n4 = (max(1, n) for n in seen)
    y = n1 / (n1 + 2 * n2)
    one, two, more = (min(max(d, 0.1), k - 0.1) for k, d in
                      ((1, 1 - 2 * y * n2 / n1), (2, 2 - 3 * y * n3 / n2), (3, 3 - 4 * y * n4 / n3)))
    return F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)


def kneser_ney(counts: DataFrame) -> dict[str, DataFrame]:
    """The model's tables: probabilities ``p3``, ``p2``, ``p1`` of the n-grams
    seen, and ``left3``, ``left2``, the share that a context leaves to shorter ones.

    The lower orders count in how many different contexts an n-gram was seen,
    not how often."""
    three = counts
    two = staged(three.groupBy(F.col("gram").bitwiseAND((1 << 2 * BITS) - 1).alias("pair")).agg(
        F.count("*").alias("n")), "pair-counts")
    one = staged(two.groupBy(F.col("pair").bitwiseAND(LOW).alias("sign")).agg(F.count("*").alias("n")), "sign-counts")
    cut3, cut2, cut1 = _discount(three), _discount(two), _discount(one)
    totals = one.agg(F.sum("n"), F.sum(cut1), F.count("*")).first()
    total, spare, signs = (float(x or 1) for x in totals)
    unseen = spare / total / (signs + 1)
    p1 = staged(one.select("sign", ((F.col("n") - cut1) / total + unseen).alias("p1")), "sign-model")

    def left(table: DataFrame, context: Column, name: str, cut: Column) -> DataFrame:
        return staged(table.groupBy(context.alias(f"context{name}")).agg(
            F.sum("n").alias(f"total{name}"), (F.sum(cut) / F.sum("n")).alias(f"left{name}")), f"contexts{name}")

    before2 = F.shiftright("pair", BITS)
    left2 = left(two, before2, "2", cut2)
    p2 = staged(
        two.join(left2, before2 == F.col("context2")).join(p1, F.col("pair").bitwiseAND(LOW) == F.col("sign"))
        .select("pair", ((F.col("n") - cut2) / F.col("total2") + F.col("left2") * F.col("p1")).alias("p2")), "pair-model")
    before3 = F.shiftright("gram", BITS)
    left3 = left(three, before3, "3", cut3)
    p3 = staged(
        three.join(left3, before3 == F.col("context3"))
        .join(p2, F.col("gram").bitwiseAND((1 << 2 * BITS) - 1) == F.col("pair"))
        .select(F.col("gram").alias("known"), ((F.col("n") - cut3) / F.col("total3") + F.col("left3") * F.col("p2")).alias("p3")),
        "gram-model")
    return {"p3": p3, "p2": p2, "p1": p1, "left3": left3.drop("total3"), "left2": left2.drop("total2"),
            "unseen": unseen}


def gram_chances(texts: DataFrame, model: dict[str, DataFrame]) -> DataFrame:
    """``(known, log, n)``: the logarithm of the model's probability for every
    trigram in ``texts``, and how often it occurs there. Their number is that of
    the alphabets' combinations."""
    pair, sign = F.col("gram").bitwiseAND((1 << 2 * BITS) - 1), F.col("gram").bitwiseAND(LOW)
    lower = F.coalesce("p2", F.coalesce("left2", F.lit(1.0)) * F.coalesce("p1", F.lit(model["unseen"])))
    chance = F.coalesce("p3", F.coalesce("left3", F.lit(1.0)) * lower)
    return staged(
        gram_counts(texts)
        .join(model["p3"], F.col("gram") == F.col("known"), "left")
        .join(model["left3"], F.shiftright("gram", BITS) == F.col("context3"), "left")
        .join(model["p2"], pair == F.col("pair"), "left")
        .join(model["left2"], F.shiftright(pair, BITS) == F.col("context2"), "left")
        .join(model["p1"], sign == F.col("sign"), "left")
        .select(F.col("gram").alias("known"), F.log(chance).cast("float").alias("log"), "n"), "gram-chances")


def common_chances(chances: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """At most ``limit`` of the commonest trigrams, ascending, and their logarithms."""
    doublings = F.floor(F.log2("n")).cast("int")
    held, least = 0, 64
    for row in chances.groupBy(doublings.alias("level")).count().orderBy(F.desc("level")).collect():  # at most 64
        held += row["count"]
        if held > limit:
            break
        least = row["level"]
    table = chances.where(doublings >= least).select("known", "log").toArrow().sort_by("known")
    return table.column("known").to_numpy(), table.column("log").to_numpy()


def document_sums(docs: DataFrame, common: np.ndarray, logs: np.ndarray) -> DataFrame:
    """A ``row`` for each document: its characters, the sum of the ``logs`` of
    its ``common`` trigrams, and that of n log n over all of its trigrams. Each
    other trigram of a document follows in a row of its own, with its ``times``."""
    marked = np.append(common, -1)  # no trigram is below zero
    logs = np.append(logs, 0).astype(np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 32
        names = ["row", "doc_id", "characters", "known_sum", "repeats", "gram", "times"]
        for batch in text_slices(batches, rows=GROUP):
            grams, owner = _grams(as_bytes(batch.column("text")))
            keys, times = np.unique(grams << 8 | owner, return_counts=True)
            grams, owner, size = keys >> 8, keys & 255, batch.num_rows
            place = np.searchsorted(common, grams)
            rare = marked[place] != grams
            sums = (np.bincount(owner, weights, size) for weights in (
                np.where(rare, 0, times.astype(np.float32) * logs[place]), times * np.log(times)))
            none = pa.nulls(size, pa.int64())
            yield pa.record_batch([pa.array(row + np.arange(size)), batch.column("doc_id"), pa.array(
                np.bincount(owner, times, size).astype(np.int64)), *map(pa.array, sums), none, none], names=names)
            if rare.any():
                none = pa.nulls(int(rare.sum()), pa.int64())
                yield pa.record_batch([pa.array(row + owner[rare]), none, none, none.cast(pa.float64()), none.cast(pa.float64()),
                                       pa.array(grams[rare]), pa.array(times[rare])], names=names)
            row += size

    return identified_text(docs).mapInArrow(
        run, "row long, doc_id long, characters long, known_sum double, repeats double, gram long, times long")


def perplexities(docs: DataFrame, model: dict[str, DataFrame], common: int = COMMON) -> DataFrame:
    """Each document's number of characters, and its perplexity and variety,
    null without any. The variety is the perplexity of its trigrams under their
    own frequencies: as many equally frequent ones would be as hard to guess.

    All that the model says of a trigram is looked up once. Up to ``common`` of
    the commonest trigrams go to where the documents are; only the documents'
    other trigrams have to be joined with the model."""
    chances = gram_chances(identified_text(docs), model)
    found = staged(document_sums(docs, *common_chances(chances, common)), "document-sums")
    others = found.where("gram is not null").select(F.col("row").alias("of"), "gram", "times").join(
        chances, F.col("gram") == F.col("known")).groupBy("of").agg(F.sum(F.col("times") * F.col("log")).alias("other_sum"))
    some, size = F.col("characters") > 0, F.col("characters")
    total = F.col("known_sum") + F.coalesce("other_sum", F.lit(0.0))
    return found.where("gram is null").join(others, F.col("row") == F.col("of"), "left").select(
        "doc_id", "characters", F.when(some, F.exp(-total / size)).alias("perplexity"),
        F.when(some, size * F.exp(-F.col("repeats") / size)).alias("variety"))


def choose_limits(judged: DataFrame) -> tuple[float, float]:
    """The highest ``strangeness`` and the lowest ``richness``, both relative to
    what is usual, that best tell ``good`` documents from others: the share of
    good ones kept less that of others kept is largest. Of limits that do
    equally well the middle ones are taken. Without other documents, those
    that are exp(0.5) times off what is usual stand in for them."""
    size = 2 * SCALE + 1
    place = lambda column: F.least(F.greatest(column, F.lit(-SCALE)), F.lit(SCALE)).cast("int") + SCALE
    cells = judged.groupBy("good", place(F.ceil(100 * F.log("strangeness"))).alias("high"),
                           place(F.floor(100 * F.log("richness"))).alias("low")).count().collect()  # at most 2 * size ** 2
    found = np.zeros((2, size, size))
    for row in cells:
        found[int(row["good"]), row["high"], row["low"]] = row["count"]
    if not found[0].any():
        found[0, SCALE + 50, SCALE] = found[0, SCALE, SCALE - 50] = 1
    kept = found.cumsum(axis=1)[:, :, ::-1].cumsum(axis=2)[:, :, ::-1]
    gain = (kept[1] / max(1, found[1].sum()) - kept[0] / found[0].sum())[:-1, 1:]  # the ends hold all beyond
    best = np.argwhere(gain >= gain.max() - 1e-9)
    high, low = best[np.abs(best - best.mean(axis=0)).sum(axis=1).argmin()]
    return float(np.exp((high - SCALE) / 100)), float(np.exp((low + 1 - SCALE) / 100))


def classify(docs: DataFrame, trusted: DataFrame, poor: DataFrame | None = None, held: int = 5,
             steady: int = 50, spread: int = 500) -> DataFrame:
    """Tell which documents read like trusted text of their language.

    ``trusted`` holds the ids of documents to learn from, all of which are
    used, and ``poor`` those of documents known to be bad. A document is kept
    unless its perplexity is too high or its variety too low against the median
    of trusted documents of its language; languages without any use the median
    over all. How far off is too far is chosen on the poor documents and one in
    ``held`` trusted ones, rated by a model that has seen neither.

    The perplexity of a text of n characters wavers, so its limit is raised by
    the factor 1 + steady / n; a short text has little room for variety, so
    that limit is lowered by 1 + spread / n. Null texts and texts of white space
    have no perplexity and aren't kept. Rows that repeat a ``doc_id`` are rated
    each. Without trusted documents nothing can be told and every text is kept.
    Further columns are ignored.
    """
    ids = lambda table: table.select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    trusted = ids(trusted)
    aside = F.pmod(F.xxhash64("doc_id", F.lit(held)), F.lit(held)) == 0
    judged = trusted.withColumn("good", F.lit(True))
    if poor is not None:
        judged = judged.union(ids(poor).join(trusted, "doc_id", "left_anti").withColumn("good", F.lit(False)))
    labelled = staged(likely_text(docs, judged).join(judged, "doc_id"), "labelled-texts")
    if trusted.where(aside).isEmpty():  # too few to do without any
        aside = F.lit(True)
        seen = counts = staged(gram_counts(labelled.where("good")), "gram-counts")
    else:
        seen, rest = (staged(gram_counts(labelled.where("good").where(x)), "gram-counts") for x in (~aside, aside))
        counts = staged(seen.union(rest).groupBy("gram").agg(F.sum("n").alias("n")), "gram-counts")
    languages = staged(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"))
        .groupBy("doc_id").agg(F.min("lang").alias("lang")), "languages")
    wavers, room = 1 + steady / F.col("characters"), 1 + spread / F.col("characters")
    medians = [F.percentile_approx(value, F.lit(0.5), F.lit(10000)).alias(name)
               for value, name in ((F.col("perplexity") / wavers, "level"), (F.col("variety") * room, "range"))]

    apart = aside | ~F.col("good")
    judged = staged(perplexities(labelled.where(apart), kneser_ney(seen)).where("characters > 0")
                    .join(judged.where(apart), "doc_id").join(languages, "doc_id"), "judged-documents")
    usual = staged(judged.where("good").groupBy("lang").agg(*medians), "usual-levels")
    most, least = choose_limits(judged.join(usual, "lang").select(
        "good", (F.col("perplexity") / wavers / F.col("level")).alias("strangeness"),
        (F.col("variety") * room / F.col("range")).alias("richness")))

    rated = staged(perplexities(docs, kneser_ney(counts)).join(languages, "doc_id"), "rated-documents")
    known = rated.where("characters > 0").join(trusted, "doc_id", "left_semi")
    others = known.join(usual, "lang", "left_anti").groupBy("lang").agg(*medians)
    overall = known.agg(*medians).first()
    level, variety = (F.coalesce(name, F.lit(overall[name]).cast("double")) for name in ("level", "range"))
    return rated.join(staged(usual.union(others), "usual-levels"), "lang", "left").select(
        "doc_id", "lang", "characters", "perplexity", F.when(F.col("characters") > 0, most * level * wavers).alias("limit"),
        "variety", F.when(F.col("characters") > 0, least * variety / room).alias("least_variety"),
    ).withColumn("kept", (F.col("characters") > 0) & F.coalesce(
        (F.col("perplexity") <= F.col("limit")) & (F.col("variety") >= F.col("least_variety")), F.lit(True)))


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Documents that readers found good and not toxic."""
    return labels.where("quality = 1 and toxic = 0").select("doc_id")


def poor_ids(labels: DataFrame) -> DataFrame:
    """Documents that readers found bad."""
    return labels.where("quality = 0").select("doc_id")


def classified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its perplexity and whether it reads like trusted text."""
    labels = read_table(spark, folder, "labels")
    return classify(read_table(spark, folder, "documents"), trusted_ids(labels), poor_ids(labels))
