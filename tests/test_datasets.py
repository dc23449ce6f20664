import os

import pytest

from starlens.plans.curation import curated_star
from starlens.plans.datasets import outcome_page, run_dataset, sql_dataset
from starlens.plans.questions import named_filter, outcomes_by_region
from starlens.plans.workbook import category_region_heatmap, facility_vs_region, provider_performance, readmission_by_state


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_named_dataset_equals_the_scorecard(spark, folder):
    found = sql_dataset(spark, folder)
    expected = sorted(map(tuple, provider_performance(spark, folder).collect()), key=str)
    assert sorted(map(tuple, found.where("min_encounters = 200").drop("min_encounters").collect()), key=str) == expected
    assert found.where("min_encounters = 500 and enc < 500").count() == 0
    for wrong in (None, "200 OR 1=1", 2.5, True):
        with pytest.raises(TypeError):
            run_dataset(spark, "Provider performance", min_encounters=wrong)


def test_one_selection_for_a_page(spark, folder):
    rows = outcome_page(spark, folder, [" Front Range "]).collect()
    heat = {(r.clinical_category, r.comp_rate_pct, r.enc) for r in category_region_heatmap(spark, folder).collect()
            if r.region == "Front Range"}
    assert {(r.clinical_category, r.comp_rate_pct, r.enc) for r in rows if r.result == "category_region_heatmap"} == heat
    assert sum(r.result == "readmission_by_state" for r in rows) == readmission_by_state(spark, folder).count()
    whole = outcome_page(spark, folder, [])
    assert whole.where("result = 'facility_vs_region'").count() == facility_vs_region(spark, folder).count()


def test_business_terms(spark, folder):
    star = curated_star(spark, folder)
    rows = [r for r in star.wide("region").collect() if r.primary_procedure_code == "27447"]
    found = {r.region: r for r in outcomes_by_region(star, " Knee Replacement ").collect()}
    assert {k: r.encounters for k, r in found.items()} == {k: sum(r.region == k for r in rows) for k in {r.region for r in rows}}
    stays = [r.length_of_stay_days for r in rows if r.region in found and r.length_of_stay_days is not None]
    assert sum(r.avg_length_of_stay is not None for r in found.values()) > 0 and stays
    with pytest.raises(ValueError):
        named_filter("hip replacement")
