"""Every query with reference SQL returns the same rows as DuckDB running
that SQL over the same Parquet tables."""

import importlib

import pytest

from tests.oracle import assert_same, data_dir, duck

MODULES = ["dashboard", "workbook", "questions", "analytics", "audits", "reviews", "payments", "episodes", "signals"]
SHARED = {"CURATED_STAR_SQL", "CURATED_ENCOUNTERS_SQL", "QUARANTINED_ENCOUNTERS_SQL"}


def pairs():
    out = []
    for name in MODULES:
        mod = importlib.import_module(f"starlens.plans.{name}")
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and attr not in SHARED:
                fn = getattr(mod, attr[:-4].lower(), None)
                if fn is not None:
                    out.append((f"{name}.{fn.__name__}", fn, getattr(mod, attr)))
    return out


PAIRS = pairs()
DATASETS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def connections():
    return {d: duck(data_dir(d)) for d in DATASETS}


def test_every_plan_module_has_reference_queries():
    assert len(PAIRS) >= 60


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name,fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_reference(spark, connections, dataset, name, fn, sql):
    assert_same(fn(spark, data_dir(dataset)), connections[dataset], sql)
