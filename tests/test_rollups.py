"""Stored summaries equal aggregates of the encounters, before and after a later
delivery with corrections."""

from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from starlens.plans.curation import RawStar
from starlens.plans.rollups import DIMENSIONS, RATES, MetricSummaries, measured
from tests.oracle import data_dir


def check(summaries, star):
    """Compare every stored row with sums over the curated encounters."""
    groups = defaultdict(list)
    rows = star.wide("region", "clinical_category").withColumn("month", F.trunc("admit_date", "month")).collect()
    for r in rows:
        for size in range(len(DIMENSIONS) + 1):
            for kept in combinations(DIMENSIONS, size):
                groups[(",".join(kept), *(r[d] if d in kept else None for d in DIMENSIONS))].append(r)
    groups.setdefault(("",) + (None,) * 5, [])
    found = {tuple(r[:6]): r for r in measured(summaries.stored(), "grouping", *DIMENSIONS).collect()}
    assert found.keys() == groups.keys()
    for key, held in groups.items():
        r = found[key]
        patients = len({h.patient_id for h in held})
        assert r.encounters == len(held) and r.patients <= r.encounters
        assert abs(r.patients - patients) <= 0.05 * patients
        for name, column, scale in [*((n, c, 100) for n, c in RATES.items()), ("avg_length_of_stay", "length_of_stay_days", 1)]:
            known = [h[column] for h in held if h[column] is not None]
            assert r[name] == (pytest.approx(scale * sum(known) / len(known)) if known else None)


def test_summaries_follow_deliveries(spark, tmp_path):
    whole = RawStar.read(spark, data_dir("sf0.001"))
    feed, root = whole.encounters, str(tmp_path / "summaries")
    middle = feed.approxQuantile("batch_id", [0.7], 0.0)[0]

    def delivered(rows):
        return RawStar(rows, whole.providers, whole.facilities, whole.diagnoses, whole.procedures)

    early = delivered(feed.where(F.col("batch_id") <= middle))
    first = MetricSummaries(spark, early, root, bucket_rows=500)
    first.update()
    check(first, early.curated_star())
    later = MetricSummaries(spark, whole, root, bucket_rows=500)
    later.update()
    check(later, whole.curated_star())

    regions = [r.region for r in later.stored().where("grouping = 'region'").collect()][:2]
    answer = later.answer(["payer_type"], {"region": regions})
    rows = whole.curated_star().wide("region").where(F.col("region").isin(regions)).groupBy("payer_type").count().collect()
    assert {r.payer_type: r.encounters for r in answer.collect()} == {r.payer_type: r["count"] for r in rows}
    assert "encounters.parquet" not in answer._jdf.queryExecution().toString()
    with pytest.raises(KeyError):
        later.answer(["provider_id"])


def test_no_encounters_give_a_total_of_zero(spark, tmp_path):
    whole = RawStar.read(spark, data_dir("sf0.001"))
    none = RawStar(whole.encounters.limit(0), whole.providers, whole.facilities, whole.diagnoses, whole.procedures)
    summaries = MetricSummaries(spark, none, str(tmp_path / "none"))
    summaries.update()
    check(summaries, none.curated_star())
