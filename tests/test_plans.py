"""Plan properties: no Python UDF or cartesian product on the query paths,
filters and column pruning reach the Parquet scan, and ordered results come
back in their order."""

import contextlib
import io
import re

import pytest

from tests.oracle import data_dir
from tests.test_oracles import PAIRS

SMALL = "sf0.01"


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name,fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_plan_stays_in_the_jvm_without_cross_products(spark, name, fn, sql):
    text = plan_text(fn(spark, data_dir(SMALL)))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name}: {bad}"


def test_date_filter_and_pruning_reach_the_scan(spark):
    from starlens.plans.questions import encounters_in_year_by_region

    text = plan_text(encounters_in_year_by_region(spark, data_dir(SMALL)))
    assert "GreaterThanOrEqual(admit_date,2024-01-01)" in text
    assert "ReadSchema: struct<facility_id:string,admit_date:date>" in text


def test_raw_scans_read_declared_schema(spark):
    from starlens.plans.audits import late_arrival_report

    text = plan_text(late_arrival_report(spark, data_dir(SMALL)))
    assert "IsNotNull(admit_date)" in text


def _values(df, col):
    return [r[col] for r in df.collect()]


def test_ordered_results(spark):
    from starlens.plans import audits, questions, workbook

    folder = data_dir(SMALL)
    trend = _values(workbook.outcome_trend(spark, folder), "month")
    assert trend == sorted(trend)
    counts = _values(audits.region_outcome_check(spark, folder), "cnt")
    assert counts == sorted(counts, reverse=True)
    ranking = _values(workbook.provider_complication_ranking(spark, folder), "comp_rate")
    assert ranking == sorted(ranking, reverse=True)
    comp = _values(questions.facilities_by_complication(spark, folder), "comp_rate_pct")
    assert comp == sorted(comp, reverse=True)
    perf = workbook.provider_performance(spark, folder).collect()
    rates = [r.readmit_rate_pct for r in perf]
    assert rates == sorted(rates, reverse=True)
    assert {r.readmit_quartile for r in perf} <= {1, 2, 3, 4}


def test_per_batch_rule_checks_use_equi_joins(spark):
    from starlens.plans.curation import RawStar

    raw = RawStar.read(spark, data_dir(SMALL))
    text = plan_text(raw.row_rule_failures(raw.encounters))
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text


def test_valid_rows_are_not_compared_with_each_other(spark):
    from starlens.plans.curation import RawStar

    raw = RawStar.read(spark, data_dir(SMALL))
    keys = re.findall(r"Keys \[(\d+)\]", plan_text(raw.row_rule_failures(raw.encounters)))
    assert keys and max(map(int, keys)) == 5
