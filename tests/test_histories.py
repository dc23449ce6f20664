"""Episodes, outliers and restated figures on rows worked out by hand, and on
the test tables against plain versions."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from starlens.operators.quantiles import narrowed_percentiles
from starlens.plans import schema as S
from starlens.plans.curation import RawStar
from starlens.plans.episodes import episodes
from starlens.plans.payments import outliers
from starlens.plans.restatement import restated
from tests.oracle import data_dir
from tests.rows import encounter, small_star

D, T = dt.date, dt.datetime


def star_of(spark, rows):
    return small_star(spark.createDataFrame(rows, S.ENCOUNTERS)).curated_star()


def stay(eid, patient, admit, discharge, **kw):
    days = (discharge - admit).days if discharge else None
    return encounter(eid, T(2024, 12, 1), patient_id=patient, admit_date=admit, discharge_date=discharge,
                     length_of_stay_days=days, **kw)


def test_episodes_by_hand(spark):
    rows = [
        stay("A1", "P", D(2024, 1, 1), D(2024, 3, 1), total_paid=10.0),   # a long stay
        stay("A2", "P", D(2024, 1, 5), D(2024, 1, 6), total_paid=None),   # within it
        stay("A3", "P", D(2024, 3, 31), D(2024, 3, 31), total_paid=5.5),  # 30 days after the latest discharge
        stay("A5", "P", D(2024, 5, 1), None, mortality_flag=1),           # 31 days after it; still open
        stay("A4", "P", D(2024, 5, 1), D(2024, 5, 1)),                    # same day, smaller id
        stay("B1", "Q", D(2024, 1, 1), D(2024, 1, 2)),
    ]
    found = {r.index_encounter_id: r for r in episodes(star_of(spark, rows)).collect()}
    assert set(found) == {"A1", "A4", "B1"}
    first, second = found["A1"], found["A4"]
    assert (first.start_date, first.end_date, first.encounters, first.facilities) == (D(2024, 1, 1), D(2024, 3, 31), 3, 1)
    assert (first.stay_days, first.total_paid, first.died) == (61, 15.5, 0)
    assert (second.end_date, second.encounters, second.died, second.stay_days) == (D(2024, 5, 1), 2, 1, 0)


def test_outliers_by_hand(spark):
    charges = [10, 20, 30, 40, 50, 131, 130]  # quartiles 25 and 90 with both, median 40
    rows = [stay(f"E{k}", "P", D(2024, 1, 1), D(2024, 1, 3), total_charges=float(c)) for k, c in enumerate(charges)]
    rows += [stay(f"S{k}", "P", D(2024, 1, 1), D(2024, 1, 4), total_charges=7.0) for k in range(5)]  # all equal
    rows += [stay(f"N{k}", "P", D(2024, 1, 1), None, total_charges=c) for k, c in enumerate([1.0, 1.0, 1.0, 1.0, 1.5, None])]
    found = outliers(star_of(spark, rows)).collect()
    assert [(r.encounter_id, r.peers, r.peer_median, r.fence) for r in found] == [("N4", 5, 1.0, 1.0)]
    nearer = outliers(star_of(spark, rows), spread=0.5).collect()
    assert sorted(r.encounter_id for r in nearer) == ["E5", "E6", "N4"]


def test_percentiles_by_narrowing_equal_sorted_values(spark):
    draw = random.Random(3)
    rows = [("hot", draw.choice([draw.lognormvariate(8, 3), 5.0, -2.5])) for _ in range(3000)]
    rows += [(f"g{k % 40}", round(draw.uniform(0, 9), 1)) for k in range(300)] + [(None, 1e300), (None, -1e300), ("none", None)]
    groups = {}
    for name, value in rows:
        if value is not None:
            groups.setdefault(name, []).append(value)
    ps = {"low": 0.0, "q": 0.25, "mid": 0.5, "high": 0.99}
    found = narrowed_percentiles(spark.createDataFrame(rows, "name string, x double"), ["name"], "x", ps, bins=16).collect()
    assert {r.name: r.peers for r in found} == {name: len(values) for name, values in groups.items()}
    for r in found:
        values = sorted(groups[r.name])
        for name, p in ps.items():
            at = p * (len(values) - 1)
            low, high = values[int(at)], values[min(int(at) + 1, len(values) - 1)]
            assert r[name] == pytest.approx(low + (high - low) * (at - int(at)), rel=1e-12)


def test_restatement_by_hand(spark):
    def version(eid, arrived, admit=D(2024, 1, 10), **kw):
        return encounter(eid, arrived, admit_date=admit, discharge_date=admit, length_of_stay_days=0, **kw)

    rows = [
        version("A", T(2024, 1, 31, 23, 59)),                              # seen from February on
        version("A", T(2024, 2, 1), readmitted_30d=1),                     # midnight: seen from March on
        version("B", T(2024, 2, 10)), version("B", T(2024, 2, 20), readmitted_30d=None),  # only the later one is ever seen
        version("C", T(2024, 2, 5)), version("C", T(2024, 4, 2), patient_age=200),  # invalid from May on
        version("D", T(2024, 3, 3), total_paid=1.0), version("D", T(2024, 3, 3), total_paid=2.0),  # conflict
        version("D", T(2024, 4, 9), admit=D(2024, 2, 2)),                  # resolved, in another month
    ]
    found = sorted(tuple(r) for r in restated(small_star(spark.createDataFrame(rows, S.ENCOUNTERS))).collect())
    january, february = D(2024, 1, 1), D(2024, 2, 1)
    assert found == [
        (january, D(2024, 2, 1), 1, 0.0, 50.0), (january, D(2024, 3, 1), 3, 50.0, 150.0),
        (january, D(2024, 4, 1), 3, 50.0, 150.0), (january, D(2024, 5, 1), 2, 100.0, 100.0),
        (february, D(2024, 5, 1), 1, 0.0, 100.0)]


def test_every_restated_state_equals_curation_at_that_time(spark):
    raw = RawStar.read(spark, data_dir("odd"))
    found = {}
    for r in restated(raw).collect():
        found.setdefault(r.as_of, {})[r.month] = (r.encounters, r.readmission_rate)
    dates = sorted(found)
    for date in (dates[0], dates[len(dates) // 2], dates[-1]):
        feed = raw.encounters.where(F.col("ingested_at") < F.lit(date).cast("timestamp"))
        state = RawStar(feed, raw.providers, raw.facilities, raw.diagnoses, raw.procedures).curated()
        rate = F.try_divide(100.0 * F.sum("readmitted_30d"), F.count("readmitted_30d"))
        expected = state.groupBy(F.trunc("admit_date", "month")).agg(F.count("*"), rate).collect()
        assert found[date] == {r[0]: (r[1], r[2]) for r in expected}
