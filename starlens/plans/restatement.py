"""How the figures of a month looked at the start of every later month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.operators.versions import latest_versions
from starlens.plans.curation import COLUMNS, RawStar


def next_month(time: str) -> Column:
    """The first day of a month after ``time``, by the stored clock whatever
    the session's time zone."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(time) / 86_400_000_000).cast("int"))
    return F.add_months(F.trunc(day, "month"), 1)


def restated(raw: RawStar) -> DataFrame:
    """Encounters and readmission rate of every admission month as known at
    each month's start, and how complete the count was.

    Of an encounter's versions only the last one in each month of arrival can be
    seen at a month's start, and it holds until the next such version. A valid
    one therefore adds to its admission month when it appears and takes the same
    away when it is replaced; running sums of these changes give the state at
    every date from one pass over the feed.
    """
    feed = raw.encounters
    arrived = next_month("ingested_at")
    first, last = feed.agg(F.min(arrived), F.max(arrived)).first()
    key = F.struct(F.trim("encounter_id").alias("id"), arrived.alias("seen_from"))
    versions = latest_versions(feed.where("encounter_id IS NOT NULL"), key, "ingested_at", COLUMNS)
    in_order = Window.partitionBy("__key.id").orderBy("__key.seen_from")  # a row a month at most
    versions = versions.select("*", F.col("__key.seen_from").alias("seen_from"),
                               F.lead("__key.seen_from").over(in_order).alias("seen_until"))
    known = raw.keep_valid(versions.where("is_single"), "seen_from", "seen_until")
    moves = F.array(*[F.struct(F.col(date).alias("as_of"), F.lit(sign).alias("sign"))
                      for date, sign in (("seen_from", 1), ("seen_until", -1))])
    changes = known.select(F.trunc("admit_date", "month").alias("month"), "readmitted_30d", F.inline(moves)).where(
        "as_of IS NOT NULL").groupBy("month", "as_of").agg(
        F.sum("sign").alias("encounters"), F.sum(F.col("sign") * F.col("readmitted_30d")).alias("readmitted"),
        F.sum(F.when(F.col("readmitted_30d").isNotNull(), F.col("sign"))).alias("flags"))
    dates = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))
    every = changes.select("month").distinct().withColumn("as_of", F.explode(dates))
    so_far = Window.partitionBy("month").orderBy("as_of")
    total = lambda c, window: F.sum(F.coalesce(c, F.lit(0))).over(window)
    return (
        every.join(changes, ["month", "as_of"], "left")
        .select("month", "as_of", *(total(c, so_far).alias(c) for c in ("encounters", "readmitted", "flags")),
                total("encounters", Window.partitionBy("month")).alias("final"))
        .where("encounters > 0")
        .select("month", "as_of", "encounters", F.try_divide(100.0 * F.col("readmitted"), "flags").alias("readmission_rate"),
                F.try_divide(100.0 * F.col("encounters"), "final").alias("completeness_pct")))


def kpi_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """What late rows and corrections did to the monthly figures."""
    return restated(RawStar.read(spark, folder))
