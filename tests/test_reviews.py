"""Reviews: laws that their results keep, and the dashboard over the published
star against the queries it stands for."""

import pytest
from pyspark.sql import functions as F

from starlens.plans import dashboard, reviews
from starlens.plans.curation import EncounterStar, curated_star
from starlens.plans.publishing import PUBLISHED_NAMESPACE
from tests.oracle import data_dir


def test_effects_add_up_to_the_change(spark):
    star = curated_star(spark, data_dir("odd"))
    by_year = {r.y: r.rate for r in star.fact.groupBy(F.year("admit_date").alias("y")).agg(
        (F.avg("readmitted_30d") * 100).alias("rate")).collect()}
    sums = reviews.change_drivers(star).groupBy("dimension").agg(
        F.sum(F.col("mix_effect_pts") + F.col("rate_effect_pts")).alias("change")).collect()
    assert len(sums) == len(reviews.DRIVERS)
    assert all(r.change == pytest.approx(by_year[2025] - by_year[2024]) for r in sums)
    assert reviews.change_drivers(star, 1990, 2025).isEmpty()


def test_published_dashboard_equals_its_queries(spark):
    folder = data_dir("odd")
    out = reviews.dashboard_refresh_published(spark, folder)
    for name in reviews.RESULTS:
        expected = getattr(dashboard, name)(spark, folder)
        found = out.where(F.col("result") == name).select(*expected.columns)
        assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect())), name
    lists = dashboard.filter_value_lists(spark, folder).count()
    assert out.where("result LIKE 'filter_%'").count() == lists
    chosen = reviews.dashboard_results(EncounterStar.published(spark, PUBLISHED_NAMESPACE), {"payer_type": ["Medicare"]})
    assert chosen.where("result LIKE 'filter_%'").count() == lists
    medicare = curated_star(spark, folder).fact.where("payer_type = 'Medicare'").count()
    assert chosen.where("result = 'kpi_encounters'").first().encounters == medicare
