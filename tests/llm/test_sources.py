import base64
import glob
import gzip
import hashlib
import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

from starlens.llm.gated_network import ByteLabeller, train, windows
from starlens.llm.language import held_out, learning_sample, predict
from starlens.llm.warc import read_archives, write_archives
from starlens.session import fresh_path

PAGES = [(5, "http://a.example/x y\r\nz", "<p>same</p>"), (3, None, "<p>same</p>"), (9, "http://b.example", "<p>same</p>"),
         (4, "http://c.example", None), (6, "http://c.example", ""), (7, "http://d.example", "é\r\n\r\n" * 3000)]


def archive(spark, rows, least=0):
    folder = fresh_path(spark, "test-archives")
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("refers_to", F.lit("x"))
    assert write_archives(pages.repartition(3), folder, least) == len(rows)
    return folder


def test_archives_round_trip(spark):
    found = {r.record_id: r for r in read_archives(spark, archive(spark, PAGES)).collect()}
    first = {5: 3, 9: 3, 6: 4}
    for key, _, html in PAGES:
        payload, record = (html or "").encode(), found[f"<urn:page:{key}>"]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (record.payload_bytes, record.payload_digest) == (len(payload), f"sha1:{digest}")
        assert record.record_type == ("revisit" if key in first else "response")
        assert record.refers_to == (f"<urn:page:{first[key]}>" if key in first else None)
        assert (None if record.payload is None else bytes(record.payload)) == (None if key in first else payload)


def test_archives_are_readable_by_others_and_unpacked(spark):
    folder = archive(spark, PAGES)
    plain = tempfile.mkdtemp(prefix="test-plain-")
    for place in glob.glob(f"{folder.removeprefix('file:')}/*.warc.gz"):
        with gzip.open(place) as packed, open(f"{plain}/{os.path.basename(place)[:-3]}", "wb") as out:
            out.write(packed.read())
    rows = [sorted(map(str, read_archives(spark, place).collect())) for place in (folder, f"file://{plain}")]
    assert rows[0] == rows[1] and len(rows[0]) == len(PAGES)


def test_small_payloads_are_all_stored(spark):
    records = read_archives(spark, archive(spark, PAGES, least=5))
    assert records.where("record_type = 'revisit'").count() == 2


def test_header_conditions_reach_the_source(spark):
    records = read_archives(spark, archive(spark, PAGES), payload=False)
    chosen = records.where("record_type = 'response' and target_uri like 'http://d%'")
    assert "Filter" not in chosen._jdf.queryExecution().executedPlan().toString().replace("RuntimeFilters", "")
    assert [(r.record_id, r.payload) for r in chosen.collect()] == [("<urn:page:7>", None)]
    assert read_archives(spark, archive(spark, [])).count() == 0


def test_gradients_equal_differences():
    rng = np.random.default_rng(0)
    model = ByteLabeller.fresh(["a", "b", "c"], 4, rng)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    rows, truth = windows([rng.bytes(50), rng.bytes(64), rng.bytes(64)])[0], np.array([0, 1, 2])
    grads = model.gradients(rows, truth)[1]
    for name, weight in model.weights.items():
        at = np.unravel_index(np.abs(grads[name]).argmax(), weight.shape)
        losses = []
        for step in (1e-3, -2e-3):
            weight[at] += step
            losses.append(model.gradients(rows, truth)[0])
        weight[at] += 1e-3
        assert abs((losses[0] - losses[1]) / 2e-3 - grads[name][at]) < 1e-3


def test_language_of_held_out_texts(spark, documents, odd_texts):
    rng = np.random.default_rng(6)
    parts = {"aa": ["ka", "mo", "ti", "ru"], "bb": ["sch", "ein", "ung", "zu"], "cc": ["да", "не", "ко", "ли"]}
    rows = [(k, " ".join("".join(rng.choice(parts[lang], 3)) for _ in range(60)), lang)
            for k in range(300) for lang in [list(parts)[k % 3]]]
    docs = documents(*rows)
    model = train(*learning_sample(docs.where(~held_out(F.col("doc_id")))), steps=120)
    truth = {row[0]: row[2] for row in rows}
    found = predict(docs.where(held_out(F.col("doc_id"))), model).collect()
    assert len(found) > 40 and np.mean([r.lang_pred == truth[r.doc_id] for r in found]) > 0.97
    odd = {r.doc_id: r for r in predict(documents(*odd_texts), model).collect()}
    assert all((odd[k].lang_pred, odd[k].score) == ("und", 0.0) for k in (1, 2, 3))
    assert all(0 <= r.score <= 1 for r in odd.values()) and odd[8].lang_pred in parts
    assert predict(docs.where("doc_id < 0"), model).count() == 0
    assert {r.lang_pred for r in predict(docs, None).collect()} == {"und"}
