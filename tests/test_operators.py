"""Operators on small inputs built here, checked against hand results or a
brute-force computation."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starlens.functions.columns import band, canonical, round_ratio
from starlens.functions.measures import rate
from starlens.operators.filters import apply_filters, cross_filter, last_months_bounds, quarter_bounds
from starlens.operators.forecast import forecast
from starlens.operators.quantiles import approx_percentiles, exact_percentiles
from starlens.operators.ranking import ntile_of, percent_rank_of, with_global_rank
from starlens.operators.summaries import drill_levels, grouping_sets
from starlens.operators.versions import (
    latest_versions, merge_summaries, pack_summary, revision_history, unpack_summary, version_status, version_summary)


def test_round_ratio_is_half_up_on_exact_value(spark):
    rows = [(2875, 100), (23 * 100, 80), (-2875, 100), (1, 3), (2, 3), (5, 0), (-1, 20), (0, 7)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r[0] for r in df.select(round_ratio("n", "d", 1)).collect()]
    # 28.75 -> 28.8 (a float round could give 28.7); -28.75 -> -28.8 (away from zero)
    assert got == [28.8, 28.8, -28.8, 0.3, 0.7, None, -0.1, 0.0]
    assert str(got[-1]) == "0.0"


def test_rate_skips_null_flags_and_is_null_without_flags(spark):
    df = spark.createDataFrame([("a", 1), ("a", 0), ("a", None), ("b", None)], "g string, f int")
    got = {r.g: r.r for r in df.groupBy("g").agg(rate("f").alias("r")).collect()}
    assert got == {"a": 50.0, "b": None}


def test_canonical_spelling_ignores_case_and_spaces(spark):
    df = spark.createDataFrame([(" inpatient",), ("OUTPATIENT  ",), ("Self Pay",), (None,)], "v string")
    got = [r[0] for r in df.select(canonical("v", ["Inpatient", "Outpatient", "Self-Pay"])).collect()]
    assert got == ["Inpatient", "Outpatient", "Self Pay", None]


def test_band_puts_missing_values_in_last_band(spark):
    df = spark.createDataFrame([(39,), (40,), (64,), (65,), (None,)], "age int")
    got = [r[0] for r in df.select(band("age", [40, 65], ["<40", "40-64", "65+"])).collect()]
    assert got == ["<40", "40-64", "40-64", "65+", "65+"]


def test_filters_combine_or_within_and_across(spark):
    df = spark.createDataFrame([("N", "A"), ("N", "B"), ("S", "A"), (None, "A")], "region string, payer string")
    assert apply_filters(df, {"region": ["N"], "payer": []}).count() == 2
    assert apply_filters(df, {"region": ["N", "S"], "payer": ["A"]}).count() == 2
    assert apply_filters(df, {"region": []}).count() == 4
    picked = spark.createDataFrame([("S",), (None,)], "region string")
    assert cross_filter(df, picked, "region").count() == 1


def test_period_bounds():
    assert last_months_bounds(dt.date(2025, 12, 14), 24) == (dt.date(2024, 1, 1), dt.date(2025, 12, 14))
    assert quarter_bounds(dt.date(2025, 11, 3)) == (dt.date(2025, 10, 1), dt.date(2025, 12, 31))


def test_latest_versions_flags_conflicts(spark):
    t = dt.datetime
    rows = [  # made-up versions of three keys
        ("k1", t(2024, 1, 1), "a"), ("k1", t(2024, 2, 1), "b"), ("k1", t(2024, 2, 1), "b"),
        ("k2", t(2024, 1, 1), "a"), ("k2", t(2024, 1, 1), "c"),
        ("k3", t(2024, 3, 1), None),
    ]
    df = spark.createDataFrame(rows, "k string, ts timestamp, v string")
    got = {r.k: (r.v, r.is_single) for r in latest_versions(df, "k", "ts", ["k", "ts", "v"]).collect()}
    assert got["k1"] == ("b", True)
    assert got["k2"][1] is False
    assert got["k3"] == (None, True)


def test_versions_differ_by_where_a_value_stands(spark):
    t = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([("k1", t, 1, None), ("k1", t, None, 1), ("k2", t, 1, None), ("k2", t, 1, None)],
                               "k string, ts timestamp, a int, b int")
    assert {r.k: r.is_single for r in latest_versions(df, "k", "ts").collect()} == {"k1": False, "k2": True}


def test_version_summary_carries_a_row_once(spark):
    df = spark.createDataFrame([("k1", dt.datetime(2024, 1, 1), "a")], "k string, ts timestamp, v string")
    assert str(version_summary(df, "k", "ts").schema).count("'v'") == 1


def test_packed_summary_holds_rows_and_conflicts_alone(spark):
    t = dt.datetime
    rows = [("k1", t(2024, 1, 1), "a"), ("k1", t(2024, 2, 1), "b"), ("k2", t(2024, 1, 1), "a"), ("k2", t(2024, 1, 1), None),
            ("k3", t(2024, 1, 1), "a"), ("k3", None, "b"), ("k4", None, "a"), (None, t(2024, 1, 1), "a")]
    summary = version_summary(spark.createDataFrame(rows, "k string, ts timestamp, v string"), "k", "ts")
    packed = pack_summary(summary, ["k", "ts", "v"])
    assert packed.columns == ["k", "ts", "v", "__lo"]
    assert {r.k for r in packed.where("__lo IS NOT NULL").collect()} == {"k2", "k3"}
    back = unpack_summary(packed, "k", "ts", ["k", "ts", "v"])
    assert sorted(map(str, back.collect())) == sorted(map(str, summary.collect()))


def test_versions_of_unrepeated_keys_stay_where_they_are(spark):
    rows = spark.range(0, 300, 1, 3).select(
        F.concat(F.lit("k"), "id").alias("k"), F.lit(dt.datetime(2024, 1, 1)).alias("ts"), F.floor(F.col("id") / 100).alias("part"))
    rows = rows.unionByName(rows.where("k = 'k7'").withColumn("ts", F.lit(dt.datetime(2024, 2, 1))))
    got = latest_versions(rows, "k", "ts").withColumn("at", F.spark_partition_id()).where("k != 'k7'")
    assert got.count() == 299 and got.where("is_single").count() == 299
    places = {(r.part, r["at"]) for r in got.select("part", "at").collect()}
    assert len(places) == len({at for _, at in places}) == 3


def test_version_status_of_rows_alone_and_among_others(spark):
    t = dt.datetime
    rows = [  # made-up versions; two rows without a key
        ("k1", t(2024, 1, 1), "a"), ("k1", t(2024, 2, 1), "b"), ("k1", t(2024, 2, 1), "b"), ("k2", t(2024, 1, 1), "a"),
        ("k3", t(2024, 1, 1), "a"), ("k3", t(2024, 1, 1), "b"), (None, t(2024, 1, 1), "a"), (None, t(2024, 1, 1), "a")]
    got = version_status(spark.createDataFrame(rows, "k string, ts timestamp, v string"), "k", "ts").collect()
    found = sorted((str(r.k), r.v, bool(r.is_superseded), bool(r.is_conflict)) for r in got)
    assert found == [("None", "a", False, False), ("k1", "a", True, False), ("k1", "b", False, False), ("k2", "a", False, False),
                     ("k3", "a", False, True), ("k3", "b", False, True)]


def test_version_summaries_merge_in_any_split(spark):
    rng = random.Random(7)
    rows = [(f"k{rng.randrange(30)}", dt.datetime(2024, 1, 1 + rng.randrange(5)), rng.choice(["a", "b", None]))
            for _ in range(400)]
    df = spark.createDataFrame(rows, "k string, ts timestamp, v string")
    whole = version_summary(df, "k", "ts")
    parts = [version_summary(df.where(F.col("v").eqNullSafe(F.lit(x))), "k", "ts") for x in ("a", "b", None)]
    split = merge_summaries(*parts)
    again = merge_summaries(split, parts[0])  # a part applied twice changes nothing

    def as_set(d):
        return sorted(map(str, d.collect()))

    assert as_set(whole) == as_set(split) == as_set(again)


def test_revision_history_lists_changed_columns(spark):
    t = dt.datetime
    rows = [("e1", t(2024, 1, 1), 1, "x", None), ("e1", t(2024, 1, 5), 2, "x", 3),
            ("e1", t(2024, 1, 5), 2, "x", 3), ("e2", t(2024, 1, 1), 1, "y", None)]
    df = spark.createDataFrame(rows, "id string, ts timestamp, batch int, a string, b int")
    got = revision_history(df, "id", "ts", ignore=["batch"]).collect()
    assert len(got) == 1 and got[0].versions == 2 and list(got[0].changed_columns) == ["b"]


def test_global_rank_matches_single_window(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([None, 1.0, 2.5, 2.5, 3.0, float(rng.randrange(50))]), f"n{rng.randrange(9)}")
            for i in range(700)]
    df = spark.createDataFrame(rows, "id int, v double, name string")
    ranked = with_global_rank(df, "v", ["name", "id"], buckets=16)
    ranked = ranked.withColumn("pr", percent_rank_of("__rank", "__n")).withColumn("q", ntile_of("__row", "__n", 4))
    w1 = Window.orderBy(F.asc_nulls_first("v"))
    w2 = Window.orderBy(F.asc_nulls_first("v"), "name", "id")
    ref = df.withColumn("pr", F.percent_rank().over(w1)).withColumn("q", F.ntile(4).over(w2))
    a = {r.id: (r.pr, r.q) for r in ranked.collect()}
    b = {r.id: (r.pr, r.q) for r in ref.collect()}
    assert a == b


def test_exact_percentiles_match_linear_interpolation(spark):
    rng = np.random.default_rng(5)
    values = [float(x) for x in rng.integers(0, 40, 301)] + [None]
    rows = [("g" + str(i % 3), v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.p50, r.p90) for r in exact_percentiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9}).collect()}
    for g in got:
        xs = [v for k, v in rows if k == g and v is not None]
        assert got[g] == pytest.approx((np.percentile(xs, 50), np.percentile(xs, 90)))


def test_approx_percentiles_rank_error(spark):
    xs = [float(i) for i in range(10000)]
    df = spark.createDataFrame([("a", x) for x in xs], "g string, v double")
    r = approx_percentiles(df, ["g"], "v", {"p50": 0.5}).first()
    assert abs(r.p50 - 5000) <= 0.01 * len(xs)


def test_drill_levels_children_sum_to_parent(spark):
    rows = [("R1", "F1", "P1"), ("R1", "F1", "P2"), ("R1", "F2", None), ("R2", None, "P3"), (None, "F3", "P1")]
    df = spark.createDataFrame(rows * 3, "r string, f string, p string")
    out = drill_levels(df, ["r", "f", "p"], [F.count(F.lit(1)).alias("n")]).collect()
    by_level = {lvl: sum(x.n for x in out if x.level == lvl) for lvl in range(4)}
    assert by_level == {0: 15, 1: 15, 2: 15, 3: 15}
    assert sum(1 for x in out if x.level == 1 and x.r is None) == 1


def test_grouping_sets_keep_null_keys_apart(spark):
    df = spark.createDataFrame([("a", None), ("a", "x"), (None, "x")], "k1 string, k2 string")
    out = grouping_sets(df, {"all": [], "one": ["k1"], "two": ["k2"]},
                        [("k1", F.col("k1")), ("k2", F.col("k2"))], [F.count(F.lit(1)).alias("n")])
    got = sorted(((r.grouping, r.k1, r.k2, r.n) for r in out.collect() if r.grouping != "all"), key=str)
    want = [("one", "a", None, 2), ("one", None, None, 1), ("two", None, None, 1), ("two", None, "x", 2)]
    assert got == sorted(want, key=str)


def test_forecast_recovers_a_straight_line(spark):
    months = [dt.date(2024, m, 1) for m in range(1, 13)]
    df = spark.createDataFrame([(m, 10.0 + 2 * i) for i, m in enumerate(months)], "ds date, y double")
    out = forecast(df, "ds", "y", dt.date(2025, 3, 1)).where("y IS NULL").orderBy("ds").collect()
    assert [r.ds for r in out] == [dt.date(2025, 1, 1), dt.date(2025, 2, 1), dt.date(2025, 3, 1)]
    assert [r.forecast for r in out] == pytest.approx([34.0, 36.0, 38.0])
    assert all(r.lower == pytest.approx(r.forecast) == pytest.approx(r.upper) for r in out)


def test_forecast_band_and_edges(spark):
    rng = random.Random(1)
    months = [dt.date(2023 + (m // 12), m % 12 + 1, 1) for m in range(30)]
    df = spark.createDataFrame([("a", m, 100.0 + rng.gauss(0, 5)) for m in months] + [("b", months[0], 4.0)],
                               "s string, ds date, y double")
    out = forecast(df, "ds", "y", dt.date(2025, 12, 1), by=["s"]).where("y IS NULL").collect()
    a = [r for r in out if r.s == "a"]
    assert len(a) == 6 and all(r.lower <= r.forecast <= r.upper and r.lower < r.upper for r in a)
    b = [r for r in out if r.s == "b"]
    assert b and all(r.forecast == 4.0 and r.lower == r.upper == 4.0 for r in b)
    past = forecast(df, "ds", "y", dt.date(2020, 1, 1), by=["s"]).where("y IS NULL")
    assert past.count() == 0


def test_forecast_of_readmissions_keeps_actuals(spark):
    from starlens.plans.workbook import readmission_forecast
    from tests.oracle import data_dir

    out = readmission_forecast(spark, data_dir("sf0.01"))
    assert out.columns == ["ds", "readmissions", "forecast", "lower", "upper"]
    rows = out.collect()
    actual = [r for r in rows if r.readmissions is not None]
    future = [r for r in rows if r.readmissions is None]
    assert actual and all(r.forecast is None for r in actual)
    assert future and all(r.lower <= r.forecast <= r.upper for r in future)
    assert max(r.ds for r in actual) < min(r.ds for r in future)


def test_projection_percent_and_stack(spark):
    from starlens.operators.summaries import project, stack, with_percent

    df = spark.createDataFrame([(1, 0), (2, None)], "a int, f int")
    assert project(df, {"x": "a"}).columns == ["x"]
    assert [r.p for r in with_percent(df, {"p": "f"}).collect()] == [0.0, None]
    s = stack(df.select("a"), df.select("f"))
    assert s.columns == ["a", "f"] and s.count() == 4


def test_dataset_binds_parameters(spark):
    from starlens.sources.tables import dataset

    df = spark.createDataFrame([(100,), (250,), (300,)], "enc int")
    df.createOrReplaceTempView("volumes")
    out = dataset(spark, "busy", "SELECT * FROM volumes WHERE enc >= :min_encounters", {"min_encounters": 200})
    assert sorted(r.enc for r in out.collect()) == [250, 300]
    assert spark.table("busy").count() == 2


def test_filter_all_applies_only_present_columns(spark):
    from starlens.operators.filters import filter_all

    a = spark.createDataFrame([("N", 1), ("S", 2)], "region string, v int")
    b = spark.createDataFrame([(1,), (2,)], "v int")
    out = filter_all({"a": a, "b": b}, {"region": ["N"]})
    assert out["a"].count() == 1 and out["b"].count() == 2


def test_qualify_and_top_k(spark):
    from starlens.operators.windows import qualify, top_k, top_n_per_group

    df = spark.createDataFrame([("x", 3), ("x", 1), ("x", 2), ("y", 5)], "g string, v int")
    w = Window.partitionBy("g").orderBy("v")
    assert sorted(r.v for r in qualify(df, F.row_number().over(w), lambda c: c <= 2).collect()) == [1, 2, 5]
    assert [r.v for r in top_k(df, [F.desc("v")], 2).collect()] == [5, 3]
    assert top_n_per_group(df, ["g"], [F.asc("v")], 1).count() == 2


def test_generated_providers(spark):
    from starlens.plans.generator import generate_providers
    from tests.oracle import data_dir

    fac = spark.read.parquet(data_dir("sf0.001") + "/facilities.parquet")
    p = generate_providers(spark, fac, 45).collect()
    assert len(p) == 45 and len({r.provider_id for r in p}) == 45
    assert all(r.provider_name.startswith("Dr. ") and len(r.npi) == 10 for r in p)
    ids = {r.facility_id for r in fac.collect()}
    assert all(r.primary_facility_id in ids for r in p)


def test_join_dim_on_shared_and_different_key_names(spark):
    from starlens.operators.joins import join_dim

    fact = spark.createDataFrame([("E1", "P1"), ("E2", "P2"), ("E3", None)], "id string, provider_id string")
    dim = spark.createDataFrame([("P1", "Cardiology"), ("P2", "Nephrology")], "provider_id string, specialty string")
    assert join_dim(fact, dim, "provider_id").columns == ["provider_id", "id", "specialty"]
    other = dim.withColumnRenamed("provider_id", "pid")
    got = sorted((r.id, r.specialty) for r in join_dim(fact, other, "provider_id", "pid", how="left").collect())
    assert got == [("E1", "Cardiology"), ("E2", "Nephrology"), ("E3", None)]


def test_round_ratio_matches_exact_decimal_rounding(spark):
    from decimal import ROUND_HALF_UP, Decimal, localcontext

    rng = random.Random(19)
    rows = [(rng.randrange(-10**7, 10**7), rng.randrange(1, 5000)) for _ in range(3000)]
    rows += [(2 * k + 1, 2 * 10 ** d) for k in range(50) for d in range(3)]  # exact halves at each digit
    df = spark.createDataFrame(rows, "n long, d long")
    for digits in (0, 1, 2):
        got = [r[0] for r in df.select(round_ratio("n", "d", digits)).collect()]
        with localcontext() as ctx:
            ctx.prec = 50
            want = [float((Decimal(n) / Decimal(d)).quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP))
                    for n, d in rows]
        assert got == [w + 0.0 for w in want]


def test_grouping_sets_have_a_total_without_rows(spark):
    from starlens.operators.summaries import grouping_sets

    df = spark.createDataFrame([("a", 1), ("b", 0)], "k string, flag int")
    sets, measures = {"total": [], "by_k": ["k"]}, [F.count("*").alias("n"), F.avg("flag").alias("share")]
    build = lambda rows: sorted(map(tuple, grouping_sets(rows, sets, [("k", F.col("k"))], measures).collect()), key=str)
    assert build(df) == [("by_k", "a", 1, 1.0), ("by_k", "b", 1, 0.0), ("total", None, 2, 0.5)]
    assert build(df.where("flag > 5")) == [("total", None, 0, None)]
