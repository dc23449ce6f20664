"""Rankings, root causes and alerts against plain loops over the same rows."""

import math
from collections import defaultdict
from itertools import combinations

import pytest

from starlens.plans.curation import curated_star
from starlens.plans.signals import ATTRIBUTES, fair_ranking, outcome_alerts, root_causes
from tests.oracle import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def star(spark, request):
    return curated_star(spark, data_dir(request.param))


def test_adjusted_rate_lies_between_own_and_pooled(star):
    rows = fair_ranking(star).collect()
    flagged = defaultdict(lambda: [0.0, 0])
    for r in rows:
        flagged[r.specialty][0] += r.readmission_rate * r.encounters
        flagged[r.specialty][1] += r.encounters
    for r in rows:
        pooled = flagged[r.specialty][0] / flagged[r.specialty][1]
        low, high = sorted((r.readmission_rate, pooled))
        assert low - 1e-9 <= r.adjusted_rate <= high + 1e-9
        assert r.lower_limit <= pooled + 1e-9 and pooled - 1e-9 <= r.upper_limit
        assert r.rank == 1 + sum(o.adjusted_rate > r.adjusted_rate for o in rows)


def test_root_causes_equal_a_plain_search(star):
    wide = star.wide("region", "facility_name", "specialty", "clinical_category").where("complication_flag IS NOT NULL")
    groups = defaultdict(lambda: [0, 0])
    for r in wide.collect():
        age = "65+" if r.patient_age is None or r.patient_age >= 65 else "<40" if r.patient_age < 40 else "40-64"
        values = {**r.asDict(), "age_band": age}
        for size in range(4):
            for fixed in combinations(ATTRIBUTES, size):
                if all(values[a] is not None for a in fixed):
                    group = groups[tuple(values[a] if a in fixed else None for a in ATTRIBUTES)]
                    group[0] += 1
                    group[1] += r.complication_flag
    expected = {}
    for key, (n, s) in groups.items():
        scores = []
        for i, value in enumerate(key):
            if value is not None:
                m, t = groups[key[:i] + (None,) + key[i + 1:]]
                scores.append(0.0 if s * m == t * n else (s / n - t / m) / math.sqrt(t / m * (1 - t / m) / n))
        if scores and n >= 20:
            expected[key] = (n, 100 * s / n, min(scores))
    found = {tuple(r[:7]): tuple(r[7:]) for r in root_causes(star, min_encounters=20).collect()}
    assert found.keys() == expected.keys() and found
    for key, values in found.items():
        assert values == pytest.approx(expected[key])


def test_alerts_equal_a_plain_walk(star):
    rows = star.wide("provider_name").where("complication_flag IS NOT NULL").collect()
    seen, providers = defaultdict(list), defaultdict(list)
    for r in rows:
        seen[r.primary_icd10_code].append(r.complication_flag)
        providers[r.provider_id].append(r)
    risk = {code: sum(flags) / len(flags) for code, flags in seen.items()}
    expected = {}
    for series in providers.values():
        series.sort(key=lambda r: (r.admit_date, r.encounter_id))
        score, run = 0.0, []
        for r in [*series, None]:
            if r is not None:
                score = max(0.0, score + math.log((1 + r.complication_flag) / (1 + risk[r.primary_icd10_code])))
                if score > 1e-12:
                    run.append((r, score))
                    continue
                score = 0.0
            if run and max(s for _, s in run) > 1.0:
                expected[run[0][0].encounter_id] = (
                    run[0][0].provider_id, run[0][0].provider_name, run[0][0].admit_date,
                    next(x.admit_date for x, s in run if s > 1.0), None if r is None else run[-1][0].admit_date, len(run),
                    sum(x.complication_flag for x, _ in run), sum(risk[x.primary_icd10_code] for x, _ in run),
                    max(s for _, s in run))
            run = []
    found = {r[0]: tuple(r[1:]) for r in outcome_alerts(star, threshold=1.0).collect()}
    assert found.keys() == expected.keys() and found
    for key, values in found.items():
        assert values[:7] == expected[key][:7]
        assert values[7:] == pytest.approx(expected[key][7:])
