"""Mixes sources to target weights by whole copies of documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from starlens.llm.texts import WORD_PATTERN, read_table, staged

SOURCE = "source_key"  # the source as a key that is never null


def _key(column: str) -> Column:
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Words to take from each source.

    The sources, by code point and null last, weigh ``weights`` in turn and
    share ``share`` times all words by weight. None gets more than ``most``
    times its own words; what is above is shared again among the others. In
    order of words per weight, the sources at their limit come first, so one
    running sum finds the level that the others share.
    """
    sources = sizes.groupBy(SOURCE, "source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    weighed = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")))
    before = Window.orderBy(F.col("source_size") / F.col("weight"), SOURCE).rowsBetween(
        Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (
        (share * F.sum("source_size").over(everything)
         - most * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    levels = weighed.withColumn("level", level)
    below = F.when(F.col("level") * F.col("weight") <= most * F.col("source_size"),
                   F.struct(F.col("source_size") / F.col("weight"), SOURCE, "level"))
    shared = F.coalesce(F.min(below).over(everything)["level"], F.lit(0.0))
    target = F.least(most * F.col("source_size"), shared * F.col("weight"))
    return levels.select(SOURCE, "source_size", target.cast("double").alias("target"),
                         (target >= most * F.col("source_size")).alias("full"))


def tilts(sizes: DataFrame, targets: DataFrame, tolerance: float = 1e-6, rounds: int = 60) -> DataFrame:
    """The dual variable of each source's word constraint.

    Among all rates between 0 and 2 copies a document that meet the targets,
    entropy balancing takes those nearest to one copy each. Their odds are
    tilted exponentially: rate = 2 / (1 + exp(-tilt * size / mean size)). Newton's
    method finds the tilt; from 0 it nears the root from one side and can't
    overshoot. Each round is one aggregation over (source, size) counts, and
    its result is written, so no round repeats an earlier one.
    """
    cells = staged(sizes.where("size > 0").groupBy(SOURCE, "size").agg(F.count("*").alias("n")), "size-counts")
    state = staged(
        cells.groupBy(SOURCE).agg((F.sum(F.col("n") * F.col("size")) / F.sum("n")).alias("mean"))
        .join(targets.where("not full").select(SOURCE, "target"), SOURCE)
        .withColumn("tilt", F.lit(0.0)).withColumn("miss", F.lit(1.0)), "tilts")
    words = F.col("n") * F.col("size")
    scaled = F.col("size") / F.col("mean")
    half = 1 / (1 + F.exp(-F.col("tilt") * scaled))
    for _ in range(rounds):
        totals = cells.join(state, SOURCE).groupBy(SOURCE, "mean", "target", "tilt").agg(
            F.sum(2 * words * half).alias("taken"), F.sum(2 * words * scaled * half * (1 - half)).alias("slope"))
        gap = F.col("target") - F.col("taken")
        state = staged(totals.select(SOURCE, "mean", "target", (F.col("tilt") + gap / F.col("slope")).alias("tilt"),
                                     (F.abs(gap) / F.col("target")).alias("miss")), "tilts")
        if (state.agg(F.max("miss")).first()[0] or 0) < tolerance:
            break
    return state.select(SOURCE, "mean", "tilt")


def mix(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5,
        seed: int = 7, bins: int = 4096) -> DataFrame:
    """How many copies of each document the mix takes: 0, 1 or 2.

    A document's size is its number of words. Its rate from ``tilts`` is
    rounded so that each source's words end within one document of the target:
    every document gets its whole copies, and those with the smallest
    hash / fraction get another until the target is reached. The hash depends
    on ``doc_id`` and ``seed`` only, so reruns agree.

    Null text has size 0; such documents keep one copy, or two where their
    source is taken twice over. A null source is a source of its own. Rows
    that repeat a ``doc_id`` are each mixed. Further columns are ignored, and
    an empty table gives an empty result.
    """
    size = F.regexp_count(F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit(WORD_PATTERN))
    sizes = staged(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                               _key("source").alias(SOURCE), size.cast("long").alias("size")), "document-sizes")
    targets = staged(source_targets(sizes, weights, share), "source-targets")
    tilted = staged(targets.join(tilts(sizes, targets), SOURCE, "left"), "source-tilts")

    rate = F.when(F.col("full"), 2.0).when(F.col("size") == 0, 1.0).otherwise(
        2 / (1 + F.exp(-F.col("tilt") * F.col("size") / F.col("mean"))))
    draw = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 1) / float(1 << 52)
    rated = sizes.join(tilted, SOURCE).withColumn("rate", rate)
    rated = rated.withColumn("whole", F.floor("rate")).withColumn("part", F.col("rate") - F.col("whole"))
    drawn = rated.withColumn("place", F.when((F.col("part") > 0) & (F.col("size") > 0), draw / F.col("part")))
    drawn = drawn.withColumn("bin", F.least(F.floor(F.col("place") * bins), F.lit(4 * bins)))

    # Words still missing after whole copies, and the bin of places that reaches them.
    binned = drawn.groupBy(SOURCE, "target", "bin").agg(
        F.sum(F.col("whole") * F.col("size")).alias("held"), F.sum("size").alias("more"))
    source = Window.partitionBy(SOURCE)
    upto = source.orderBy(F.col("bin").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    added = F.when(F.col("bin").isNull(), 0).otherwise(F.col("more"))
    edges = staged(
        binned.withColumn("missing", F.col("target") - F.sum("held").over(source))
        .withColumn("before", F.coalesce(F.sum(added).over(upto), F.lit(0)))
        .where(F.col("bin").isNotNull() & (F.col("before") <= F.col("missing")))
        .groupBy(SOURCE).agg(F.max(F.struct("bin", F.col("missing") - F.col("before"))).alias("edge"))
        .select(SOURCE, F.col("edge.bin").alias("edge"), F.col("edge.col2").alias("rest")), "mix-edges")
    placed = drawn.join(edges, SOURCE, "left")
    settled = placed.where(F.coalesce(F.col("bin") != F.col("edge"), F.lit(True))).withColumn(
        "extra", F.coalesce((F.col("bin") < F.col("edge")).cast("int"), F.lit(0)))
    ahead = source.orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    on_edge = placed.where(F.col("bin") == F.col("edge")).withColumn(
        "extra", (F.coalesce(F.sum("size").over(ahead), F.lit(0)) + F.col("size") / 2 <= F.col("rest")).cast("int"))
    rounded = staged(
        settled.unionByName(on_edge).select(
            SOURCE, "doc_id", "size", "source_size", "target", "place", "extra",
            (F.col("whole") + F.col("extra")).cast("int").alias("copies")), "rounded-copies")

    # One more document of about the size of what is still missing or too much.
    gap = F.col("target") - F.col("taken")
    gaps = rounded.groupBy(SOURCE, "target").agg(F.sum(F.col("copies") * F.col("size")).alias("taken")).select(
        SOURCE, F.abs(gap).alias("gap"), (gap > 0).cast("int").alias("step"))
    left = F.abs(F.col("size") - F.col("gap"))
    last = (
        rounded.join(staged(gaps, "mix-gaps"), SOURCE)
        .where(F.col("place").isNotNull() & (F.col("extra") != F.col("step")) & (left < F.col("gap")))
        .groupBy(SOURCE).agg(F.min(F.struct(left, "doc_id", "step")).alias("last"))
        .select(SOURCE, F.col("last.doc_id").alias("last_id"), F.col("last.step").alias("last_step")))
    copies = F.when(F.col("doc_id") == F.col("last_id"),
                    F.col("copies") - F.col("extra") + F.col("last_step")).otherwise(F.col("copies"))
    return rounded.join(staged(last, "mix-last"), SOURCE, "left").withColumn("copies", copies).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken"),
        "copies")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of every document."""
    return mix(read_table(spark, folder, "documents"))
