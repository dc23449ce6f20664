"""Curation rules, incremental and streaming loads, publishing, generation
and the risk model, on small built inputs or the test tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starlens.plans import increments, schema as S
from starlens.plans.audits import quarantine_encounters
from starlens.plans.batches import BatchMerger
from starlens.plans.curation import CURATED_ENCOUNTERS_SQL, RawStar
from starlens.plans.generator import GeneratorConfig, StarSize, generate, whole_star, write_whole_star
from starlens.plans.publishing import dictionary, publish
from starlens.session import fresh_path
from starlens.sources import buckets
from starlens.sources.buckets import BucketedTables
from starlens.sources.tables import register_external
from starlens.streaming.admissions import AdmissionWindows
from starlens.streaming.ingest import STREAMING_REGION_KPIS_SQL, StreamingCurator
from tests.oracle import assert_same, data_dir, duck
from tests.rows import encounter, small_star

T = dt.datetime
D = dt.date


@pytest.fixture(scope="module")
def tiny(spark):
    t1, t2 = T(2024, 1, 5), T(2024, 1, 9)
    rows = [
        encounter("E1", t1),                                              # kept
        encounter("E1", t1),                                              # exact repeat of the kept row
        encounter("E2", t1, payer_type="x"), encounter("E2", t2, encounter_type=" inPATIENT", payer_type="self pay "),  # superseded, kept
        encounter("E3", t2, total_paid=1.0), encounter("E3", t2, total_paid=2.0),  # conflict
        encounter("E4", t1, provider_id=None),                            # null_key
        encounter("E5", t1, provider_id="PRV9"),                          # orphan_provider
        encounter("E6", t1, primary_icd10_code="a01.1 "),                 # kept after normalizing
        encounter("E7", t1, primary_procedure_code=None),                 # kept as NONE
        encounter("E8", t1, discharge_date=D(2023, 12, 30), length_of_stay_days=None),  # bad_dates
        encounter("E9", t1, length_of_stay_days=5),                       # bad_stay
        encounter("E10", t1, patient_age=120),                            # bad_age
        encounter("E11", t1, mortality_flag=2),                           # bad_flag
        encounter("E12", t1, primary_procedure_code="99999"),             # orphan_procedure
    ]
    enc = spark.createDataFrame(rows, S.ENCOUNTERS)
    return small_star(enc)


def test_curation_rules(tiny):
    kept = {r.encounter_id: r for r in tiny.curated().collect()}
    assert sorted(kept) == ["E1", "E2", "E6", "E7"]
    assert kept["E2"].encounter_type == "Inpatient" and kept["E2"].payer_type == "Self-Pay"
    assert kept["E6"].primary_icd10_code == "A01.1" and kept["E7"].primary_procedure_code == "NONE"
    reasons = sorted((r.encounter_id, r.reason) for r in tiny.quarantine().collect())
    assert reasons == sorted([
        ("E2", "superseded"), ("E3", "conflict"), ("E3", "conflict"), ("E4", "null_key"),
        ("E5", "orphan_provider"), ("E8", "bad_dates"), ("E9", "bad_stay"), ("E10", "bad_age"),
        ("E11", "bad_flag"), ("E12", "orphan_procedure")])


def test_raw_rows_split_into_kept_quarantined_and_repeats(spark):
    raw = RawStar.read(spark, data_dir("odd"))
    kept, quarantined = raw.curated().count(), raw.quarantine().count()
    assert kept + quarantined == raw.encounters.distinct().count()


def test_merge_resumes_and_equals_curation(spark):
    folder = data_dir("odd")
    raw = RawStar.read(spark, folder)
    root = fresh_path(spark, "test-merge")
    BatchMerger(spark, raw, root).run(batches=300)
    assert BatchMerger(spark, raw, root).commits().count() == 300
    merged = BatchMerger(spark, raw, root).run()
    assert_same(merged, duck(folder), CURATED_ENCOUNTERS_SQL)
    commits = BatchMerger(spark, raw, root).commits().count()
    assert commits == raw.encounters.select("batch_id").distinct().count()
    again = BatchMerger(spark, raw, root).run()
    assert again.inputFiles() == merged.inputFiles()
    assert BatchMerger(spark, raw, root).commits().count() == commits


def with_encounters(raw, encounters):
    return RawStar(encounters, raw.providers, raw.facilities, raw.diagnoses, raw.procedures)


def test_rows_that_come_late_for_a_committed_batch_are_merged(spark, tiny):
    root = fresh_path(spark, "test-late")
    early = tiny.encounters.where("encounter_id NOT IN ('E3', 'E7', 'E11')")
    assert BatchMerger(spark, with_encounters(tiny, early), root).run().count() == 3
    merger = BatchMerger(spark, tiny, root)
    assert sorted(merger.run().collect()) == sorted(tiny.curated().collect())
    assert sorted(r.encounter_id for r in merger.quarantine().collect()) == sorted(
        ["E4", "E5", "E8", "E9", "E10", "E11", "E12"])


STEPS = {"invalid rows": (RawStar, "row_rule_failures"), "commit": (increments, "add_records"),
         "state": (increments, "write_buckets"), "validation": (RawStar, "keep_valid"),
         "replacement": (BucketedTables, "replace"), "record": (buckets, "add_records")}


@pytest.mark.parametrize("step", STEPS)
def test_merge_stopped_at_any_step_starts_again(spark, tiny, monkeypatch, step):
    def stop(*_):
        raise InterruptedError

    root = fresh_path(spark, "test-stop")
    early = tiny.encounters.where("encounter_id IN ('E1', 'E3', 'E9')")
    BatchMerger(spark, with_encounters(tiny, early), root, bucket_rows=4).run()
    with monkeypatch.context() as m:
        m.setattr(*STEPS[step], stop)
        with pytest.raises(InterruptedError):
            BatchMerger(spark, tiny, root, bucket_rows=4).run()
    merger = BatchMerger(spark, tiny, root, bucket_rows=4)
    assert sorted(r.encounter_id for r in merger.tables.read("curated", S.ENCOUNTERS).collect()) == ["E1"]
    assert sorted(r.encounter_id for r in merger.run().collect()) == ["E1", "E2", "E6", "E7"]


def test_small_delivery_rewrites_only_its_buckets(spark):
    raw = RawStar.read(spark, data_dir("sf0.001"))
    root = fresh_path(spark, "test-buckets")
    last = raw.encounters.agg(F.max("batch_id")).first()[0]
    late = F.col("batch_id") > last - 2
    merger = BatchMerger(spark, with_encounters(raw, raw.encounters.where(~late)), root, bucket_rows=200)
    before = set(merger.run().inputFiles())
    keys = raw.encounters.where(late).select(F.trim("encounter_id")).distinct().count()
    merger = BatchMerger(spark, raw, root, bucket_rows=200)
    table = merger.run()
    after = set(table.inputFiles())
    assert 0 < len(after - before) <= keys < len(before) / 2
    assert digest(table) == digest(raw.curated())
    # An outgrown table gets more buckets; a changed dimension has all rows validated again.
    buckets_before = merger.tables.latest().buckets
    small = BatchMerger(spark, raw, root, bucket_rows=50)
    small.commit(raw.encounters.limit(1), spark.createDataFrame([(-1, "x")], "unit long, content string"))
    assert digest(small.table()) == digest(table) and small.tables.latest().buckets > buckets_before
    fewer = RawStar(raw.encounters, raw.providers.where("provider_id > 'PRV000000010'"), raw.facilities, raw.diagnoses, raw.procedures)
    assert digest(BatchMerger(spark, fewer, root).table()) == digest(fewer.curated())


def test_backlog_is_committed_in_order(spark, monkeypatch):
    raw = RawStar.read(spark, data_dir("sf0.001"))
    root = fresh_path(spark, "test-groups")
    merger = BatchMerger(spark, raw, root)
    merger.group_rows = raw.encounters.count() // 4
    commit, done = merger.commit, []

    def twice(rows, units):
        if len(done) == 2:
            raise InterruptedError
        commit(rows, units)
        done.append(units.agg(F.min("unit"), F.max("unit")).first())

    monkeypatch.setattr(merger, "commit", twice)
    with pytest.raises(InterruptedError):
        merger.run()
    assert done[0][1] < done[1][0]
    assert merger.commits().agg(F.max("unit")).first()[0] == done[1][1]
    assert digest(BatchMerger(spark, raw, root).run()) == digest(raw.curated())


def test_only_changed_kpis_are_written(spark, tiny):
    root = fresh_path(spark, "test-kpis")
    stream = StreamingCurator(spark, tiny, "/nonexistent", root)
    moved = [encounter("E2", T(2024, 2, 1), admit_date=D(2024, 3, 5), discharge_date=None, length_of_stay_days=None, readmitted_30d=1),
             encounter("N1", T(2024, 2, 1), admit_date=D(2024, 2, 5), discharge_date=None, length_of_stay_days=None)]
    stream.apply(tiny.encounters, 0)
    assert [(r.month, r.encounters) for r in stream.kpis().collect()] == [(D(2024, 1, 1), 4)]
    stream.apply(spark.createDataFrame(moved, S.ENCOUNTERS), 1)
    assert sorted((r.month, r.encounters, r.readmission_rate) for r in stream.kpis().collect()) == [
        (D(2024, 1, 1), 3, 0.0), (D(2024, 2, 1), 1, 0.0), (D(2024, 3, 1), 1, 100.0)]
    stream.apply(spark.createDataFrame([encounter("N1", T(2024, 2, 2), patient_age=150)], S.ENCOUNTERS), 2)  # N1 becomes invalid
    assert sorted((r.month, r.encounters) for r in stream.kpis().collect()) == [(D(2024, 1, 1), 3), (D(2024, 3, 1), 1)]
    written = spark.read.parquet(f"{root}/kpis").groupBy("number").count().orderBy("number").collect()
    assert [tuple(r) for r in written] == [(0, 1), (1, 3), (2, 1)]


def test_stream_in_several_files_equals_curation(spark):
    folder = data_dir("odd")
    raw = RawStar.read(spark, folder)
    feed = fresh_path(spark, "test-feed")
    for i, (lo, hi) in enumerate([(0, 500), (500, 1000), (1000, 10 ** 9)]):
        raw.encounters.where((F.col("batch_id") >= lo) & (F.col("batch_id") < hi)).write.parquet(f"{feed}/part{i}")
    root = fresh_path(spark, "test-stream")
    c = StreamingCurator(spark, raw, feed, root, max_files_per_trigger=1)
    c.run()
    con = duck(folder)
    assert c.commits().count() >= 2
    assert_same(c.table(), con, CURATED_ENCOUNTERS_SQL)
    assert_same(c.kpis(), con, STREAMING_REGION_KPIS_SQL)
    again = StreamingCurator(spark, raw, feed, root)
    again.run()
    assert again.commits().count() == c.commits().count()
    assert_same(again.table(), con, CURATED_ENCOUNTERS_SQL)


def test_epoch_replay_is_skipped(spark, tiny):
    root = fresh_path(spark, "test-epoch")
    c = StreamingCurator(spark, tiny, "/nonexistent", root)
    c.apply(tiny.encounters, 0)
    c.apply(tiny.encounters, 0)
    assert c.commits().count() == 1
    assert c.table().count() == 4


def test_kpis_follow_a_provider_that_comes_later(spark, tiny):
    root = fresh_path(spark, "test-provider")
    unknown = RawStar(tiny.encounters, tiny.providers.limit(0), tiny.facilities, tiny.diagnoses, tiny.procedures)
    first = StreamingCurator(spark, unknown, "/nonexistent", root)
    first.apply(tiny.encounters.where("encounter_id = 'E1'"), 0)
    assert first.kpis().count() == 0
    second = StreamingCurator(spark, tiny, "/nonexistent", root)
    second.apply(tiny.encounters.where("encounter_id <> 'E1'"), 1)
    assert [(r.region, r.encounters) for r in second.kpis().collect()] == [("North", 4)]


def test_publish_twice_and_dictionary(spark):
    folder = data_dir("sf0.001")
    first = sorted(publish(spark, folder, namespace="test_star").collect())
    second = sorted(publish(spark, folder, namespace="test_star").collect())
    assert first == second and len(first) == 5
    d = dictionary(spark, "test_star").collect()
    assert all(r.comment for r in d)
    assert len([r for r in d if r.table_name == "fact_encounters" and r.column_name]) == 21
    quoted = [r.comment for r in d if r.column_name == "complication_type"]
    assert quoted == ["What went wrong, one of eight kinds. It's missing where nothing did."]


def test_rerun_replaces_the_quarantine(spark, tiny):
    folder = fresh_path(spark, "test-quarantine")
    for name in S.RAW_TABLES:
        tiny.table(name).write.parquet(f"{folder}/{name}.parquet")
    assert quarantine_encounters(spark, folder).count() == 10
    again = quarantine_encounters(spark, folder)
    assert again.count() == 10 and spark.table("starlens_curated.quarantine_encounters").count() == 10


def test_publish_refuses_repeated_keys(spark):
    from starlens.operators.checks import KeyViolation
    from starlens.plans.publishing import write_checked

    df = spark.createDataFrame([("P1", "x"), ("P1", "y")], "provider_id string, v string")
    with pytest.raises(KeyViolation):
        write_checked(spark, df, fresh_path(spark, "test-refuse"), "test_refuse", "t", "c", {}, "provider_id", {})
    assert not spark.catalog.tableExists("test_refuse.t")


def test_comment_quotes_round_trip(spark):
    path = fresh_path(spark, "test-comment")
    df = spark.createDataFrame([(1,)], "a int")
    df.write.parquet(path)
    text = "it's \"quoted\" and a back\\slash"
    register_external(spark, "test_comments", "t", path, df.schema, text, {"a": text})
    assert spark.catalog.getTable("test_comments.t").description == text
    assert [c.description for c in spark.catalog.listColumns("test_comments.t")] == [text]


def test_watermark_drops_late_rows(spark):
    root = fresh_path(spark, "test-watermark")
    job = AdmissionWindows(spark, f"{root}/landing", root, window="7 days", delay="10 days")

    def land(i, rows):
        spark.createDataFrame([encounter(e, T(2024, 6, 1), admit_date=a, facility_id="F") for e, a in rows],
                              S.ENCOUNTERS).write.parquet(f"{root}/landing/arrival-{i}")
        job.process_available()

    land(0, [("A", D(2024, 1, 1)), ("B", D(2024, 1, 2))])
    land(1, [("C", D(2024, 3, 1))])                      # watermark moves to 2024-02-20
    land(2, [("D", D(2024, 1, 3)), ("E", D(2024, 2, 25)), ("A", D(2024, 1, 1))])  # D is late; A is old
    land(3, [("F", D(2024, 6, 1))])                      # closes the earlier windows
    got = {(r.window_start, r.admissions, r.is_final) for r in job.result().collect()}
    assert (D(2023, 12, 28), 2, True) in got             # A and B; D dropped as late
    assert any(s <= D(2024, 2, 25) < s + dt.timedelta(days=7) for s, _, _ in got)
    assert sum(n for _, n, final in got if final) == 4   # A, B, C, E
    assert [n for _, n, final in got if not final] == [1]  # F's window is still open


def test_admission_windows_reach_the_last_admission(spark):
    from starlens.streaming.admissions import windowed_admissions_with_watermark

    folder = data_dir("sf0.001")
    feed = RawStar.read(spark, folder).encounters.where("facility_id IS NOT NULL AND encounter_id IS NOT NULL")
    rows = windowed_admissions_with_watermark(spark, folder).collect()
    last = feed.agg(F.max("admit_date")).first()[0]
    assert max(r.window_end for r in rows) > last
    assert sum(r.admissions for r in rows) == feed.where("admit_date IS NOT NULL").select(
        F.trim("encounter_id")).distinct().count()
    assert {r.is_final for r in rows} == {True, False}


def digest(d):
    return d.select(F.sum(F.xxhash64(*d.columns).cast("decimal(38,0)"))).first()[0]


def test_generator_is_deterministic_and_consistent(spark):
    raw = RawStar.read(spark, data_dir("sf0.001"))
    cfg = GeneratorConfig(encounters_per_provider=400, chunk_rows=150)
    a = generate(spark, raw.providers, raw.facilities, raw.diagnoses, raw.procedures, cfg)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = generate(spark, raw.providers, raw.facilities, raw.diagnoses, raw.procedures, cfg)
        assert digest(a) == digest(b)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    rows = a.collect()
    assert len({r.encounter_id for r in rows}) == len(rows)
    assert all(D(2023, 1, 1) <= r.admit_date <= D(2025, 12, 31) for r in rows)
    assert all(r.discharge_date >= r.admit_date for r in rows)
    assert all((r.complication_type is None) == (r.complication_flag == 0) for r in rows)
    assert all(not (r.mortality_flag == 1 and r.readmitted_30d == 1) for r in rows)
    assert all(r.length_of_stay_days == 0 for r in rows if r.encounter_type == "Outpatient")
    # generated rows pass curation unchanged
    star = RawStar(a, raw.providers, raw.facilities, raw.diagnoses, raw.procedures)
    assert star.curated().count() == len(rows)


def test_approximate_distinct_patients_within_five_percent(spark):
    from starlens.plans.analytics import approx_distinct_patients_by_facility, distinct_patients_by_facility

    folder = data_dir("sf0.01")
    exact = {r.facility_name: (r.patients, r.encounters) for r in distinct_patients_by_facility(spark, folder).collect()}
    approx = approx_distinct_patients_by_facility(spark, folder).collect()
    assert len(approx) == len(exact)
    for r in approx:
        patients, encounters = exact[r.facility_name]
        assert r.encounters == encounters and r.patients_approx <= encounters
        assert abs(r.patients_approx - patients) <= 0.05 * patients


def test_approximate_quantiles_rank_error(spark):
    import bisect

    from starlens.plans.analytics import approx_charge_quantiles
    from starlens.plans.curation import curated_star

    folder = data_dir("odd")
    values: dict = {}
    for r in curated_star(spark, folder).wide("facility_name").select("facility_name", "total_charges").collect():
        if r.total_charges is not None:
            values.setdefault(r.facility_name, []).append(r.total_charges)
    for r in approx_charge_quantiles(spark, folder).collect():
        xs = sorted(values.get(r.facility_name, []))
        assert r.n == len(xs)
        for p, v in ((0.5, r.charges_p50_approx), (0.9, r.charges_p90_approx)):
            lo, hi = bisect.bisect_left(xs, v), bisect.bisect_right(xs, v)
            assert v in xs
            assert lo - 0.01 * len(xs) - 1 <= p * len(xs) <= hi + 0.01 * len(xs) + 1


def test_queries_over_published_star_match_raw(spark):
    from starlens.plans.curation import EncounterStar, curated_star
    from starlens.plans.dashboard import widget
    from starlens.plans.workbook import provider_scorecard

    folder = data_dir("odd")
    publish(spark, folder, namespace="test_published")
    pub = EncounterStar.published(spark, "test_published")
    raw = curated_star(spark, folder)
    for build in (lambda s: provider_scorecard(s, 200),
                  lambda s: widget(s, ["region", "clinical_category"], ["encounters", "readmission_rate"])):
        assert sorted(map(str, build(pub).collect())) == sorted(map(str, build(raw).collect()))


def test_fully_synthetic_star_passes_curation(spark):
    from starlens.plans.generator import generate_lookups, generate_providers

    fac, dx, px = generate_lookups(spark, n_facilities=12, n_diagnoses=24, n_procedures=18)
    for df, key, n in ((fac, "facility_id", 12), (dx, "icd10_code", 24), (px, "procedure_code", 18)):
        rows = df.collect()
        assert len(rows) == n and len({r[key] for r in rows}) == n
    assert {"27447", "NONE"} <= {r.procedure_code for r in px.collect()}
    prov = generate_providers(spark, fac, 45)
    enc = generate(spark, prov, fac, dx, px, GeneratorConfig(encounters_per_provider=100, chunk_rows=60))
    star = RawStar(enc, prov, fac, dx, px)
    assert star.curated().count() == enc.count()


def test_whole_star_follows_from_its_parameters(spark):
    size = StarSize(encounters=4000, providers=50, facilities=12, diagnoses=30, procedures=20)
    cfg = GeneratorConfig(start=D(2024, 2, 1), end=D(2024, 3, 31), seed=7)
    made = whole_star(spark, size, cfg)
    for name, (_, key) in S.RAW_TABLES.items():
        keys = [r[0] for r in made.table(name).select(key).collect()]
        assert len(keys) == len(set(keys)) == getattr(size, name)
    assert len({r.npi for r in made.providers.collect() if len(r.npi) == 10}) == 50
    star = write_whole_star(spark, size, "test_whole_star", cfg)
    assert star.count() == 4000 == made.curated().count()
    rows = star.collect()
    home = {r.provider_id: r.primary_facility_id for r in made.providers.collect()}
    assert all(r.facility_id == home[r.provider_id] and r.facility_name and r.icd10_description for r in rows)
    assert all(cfg.start <= r.admit_date <= r.discharge_date <= cfg.end for r in rows)
    assert all(r.total_paid <= r.total_charges and (r.complication_type is None) == (r.complication_flag == 0) for r in rows)
    assert {r.encounter_id for r in rows} == {f"ENC{k:08d}" for k in range(1, 4001)}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = whole_star(spark, size, cfg).encounters.repartition(5)
        assert digest(again) == digest(made.encounters)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert digest(whole_star(spark, size).encounters) != digest(made.encounters)


def test_permuted_numbers_are_unique(spark):
    from starlens.plans.generator import permuted

    for size in (1, 2, 10, 89_999):
        found = spark.range(size).select(permuted(F.col("id"), size, seed=3).alias("n"))
        assert found.distinct().count() == size and found.where(~F.col("n").between(0, size - 1)).count() == 0


def test_curated_reuse_follows_new_input_files(spark):
    from starlens.plans.curation import curated_star
    from starlens.plans.dashboard import kpi_encounters

    src = RawStar.read(spark, data_dir("sf0.001"))
    folder = fresh_path(spark, "test-reuse")
    for name in S.RAW_TABLES:
        src.table(name).write.parquet(f"{folder}/{name}.parquet")
    first = kpi_encounters(spark, folder).first().encounters
    assert curated_star(spark, folder).fact.inputFiles() == curated_star(spark, folder).fact.inputFiles()
    # a later load adds a file with new encounters (ids changed so they count)
    extra = src.encounters.limit(10).withColumn("encounter_id", F.concat(F.col("encounter_id"), F.lit("-new")))
    extra.write.mode("append").parquet(f"{folder}/encounters.parquet")
    second = kpi_encounters(spark, folder).first().encounters
    assert second == first + curated_star(spark, folder).fact.where(F.col("encounter_id").endswith("-new")).count()
    assert second > first


def test_reapplying_a_batch_under_a_new_epoch_changes_nothing(spark, tiny):
    root = fresh_path(spark, "test-reapply")
    c = StreamingCurator(spark, tiny, "/nonexistent", root)
    c.apply(tiny.encounters, 0)
    before = (sorted(map(str, c.table().collect())), sorted(map(str, c.kpis().collect())))
    c.apply(tiny.encounters.where(F.col("encounter_id").isin("E1", "E2", "E3")), 1)
    c.apply(tiny.encounters, 2)
    after = (sorted(map(str, c.table().collect())), sorted(map(str, c.kpis().collect())))
    assert before == after


def test_curation_does_not_depend_on_partition_count(spark):
    raw = RawStar.read(spark, data_dir("odd"))
    a = digest(raw.curated())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = digest(raw.curated())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_stream_reads_a_folder_of_part_files(spark):
    from starlens.plans.curation import curated_star
    from starlens.streaming.ingest import stream_encounter_ingest

    src = RawStar.read(spark, data_dir("sf0.001"))
    folder = fresh_path(spark, "test-parts")
    for name in S.RAW_TABLES:
        src.table(name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    assert digest(stream_encounter_ingest(spark, folder)) == digest(curated_star(spark, folder).fact)
    assert stream_encounter_ingest(spark, data_dir("sf0.001")).count() == curated_star(spark, folder).fact.count()


def test_replaced_file_of_the_same_name_is_curated_again(spark, tmp_path):
    import shutil

    import pyarrow.parquet as pq

    from starlens.plans.batches import merge_encounter_batches
    from starlens.plans.curation import curated_star
    from starlens.streaming.ingest import stream_encounter_ingest

    folder = str(tmp_path)
    for name in S.RAW_TABLES:
        shutil.copyfile(f"{data_dir('sf0.001')}/{name}.parquet", tmp_path / f"{name}.parquet")
    before = curated_star(spark, folder).fact.count()
    assert merge_encounter_batches(spark, folder).count() == stream_encounter_ingest(spark, folder).count() == before
    feed = pq.read_table(f"{data_dir('sf0.001')}/encounters.parquet")
    pq.write_table(feed.slice(0, 500), tmp_path / "encounters.parquet")
    after = curated_star(spark, folder).fact.count()
    assert 0 < after < before
    assert merge_encounter_batches(spark, folder).count() == stream_encounter_ingest(spark, folder).count() == after


def test_exact_half_points_round_up(spark):
    from starlens.plans.curation import EncounterStar
    from starlens.plans.workbook import facility_region_benchmark

    class Flat(EncounterStar):
        def wide(self, *attributes, keep=None):
            return self.fact

    sizes = spark.createDataFrame([("A", 1631), ("B", 1515), ("C", 1768)], "facility_name string, readmitted int")
    rows = sizes.crossJoin(spark.range(14000)).select(
        F.lit("R").alias("region"), "facility_name", (F.col("id") < F.col("readmitted")).cast("int").alias("readmitted_30d"))
    found = {r.facility_name: r.vs_region_avg_pts for r in facility_region_benchmark(Flat(rows, {}, {})).collect()}
    assert found["A"] == -0.1


def test_arrival_delay_ignores_the_session_time_zone(spark):
    from starlens.plans.audits import late_arrival_report

    here = sorted(map(tuple, late_arrival_report(spark, data_dir("sf0.001")).collect()))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert sorted(map(tuple, late_arrival_report(spark, data_dir("sf0.001")).collect())) == here
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
