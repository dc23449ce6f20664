"""Sharding, phrases and search against plain versions over small texts."""

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starlens.llm import phrases, search
from starlens.llm.phrases import collocations
from starlens.llm.search import best_documents
from starlens.llm.sharding import Permutation, deal, number_rows, sharded_documents


def test_permutation_can_be_undone():
    for size in (1, 2, 3, 5, 64, 1000, 4097):
        numbers = np.arange(size)
        moved = Permutation(size, seed=7).apply(numbers)
        assert sorted(moved.tolist()) == numbers.tolist()
        assert (Permutation(size, seed=7).invert(moved) == numbers).all()
    first, second = (Permutation(4097, seed).apply(np.arange(4097)) for seed in (1, 2))
    assert (first == second).mean() < 0.01
    assert abs(np.corrcoef(first, np.arange(4097))[0, 1]) < 0.06


def test_shards_are_even_and_do_not_depend_on_storage(spark, documents, odd_texts):
    rows = [*odd_texts, *((k, f"text {k % 7}") for k in range(20, 300)), (20, "other"), *[(21, "same")] * 5, (None, "no id")]
    tables = [documents(*rows, parts=p).select("doc_id", "text", "gram", F.lit(1).alias("slot")) for p in (1, 7)]
    found = [Counter(map(tuple, deal(t, shards=8, seed=3).collect())) for t in tables]
    assert found[0] == found[1] and found[0].total() == len(rows)
    slots = defaultdict(list)
    for *_, shard, slot in found[0].elements():
        slots[shard].append(slot)
    assert set(map(len, slots.values())) <= {len(rows) // 8, len(rows) // 8 + 1}
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    # The row in a slot can be told without the table.
    numbered = {r.row_number: r for r in number_rows(tables[0], "doc_id").collect()}
    assert sorted(numbered) == list(range(len(rows))) and numbered[0].doc_id is None
    row = numbered[int(Permutation(len(rows), 3).invert(np.array([8 * 2 + 5]))[0])]
    assert (row.doc_id, row.text) in {r[:2] for r in found[0] if r[-2:] == (5, 2)}
    assert deal(tables[0].where("doc_id = 0")).count() == 0


def test_registered_shards(tmp_path, documents, odd_texts):
    documents(*odd_texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark = documents(*odd_texts).sparkSession
    found = {r.doc_id: r for r in sharded_documents(spark, str(tmp_path)).collect()}
    for key, text in odd_texts:
        data = (text or "").encode()
        assert (found[key]["size"], found[key].text_crc32, found[key].law) == (len(data) + 1, zlib.crc32(data), "rows")
    assert {r.shard for r in found.values()} == set(range(len(odd_texts)))


def plain_phrases(rows, least, top):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 6):
                counts[lang].update(tuple(words[k:k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        found = []
        for phrase, a in f.items():
            if len(phrase) < 2 or a < least:
                continue
            inside = lambda x: any(x[k:k + len(phrase)] == phrase for k in range(len(x) - len(phrase) + 1))
            if any(len(x) > len(phrase) and f[x] >= max(a, least) and inside(x) for x in f):
                continue
            cuts = [(1000 * a * total[lang] // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            found.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        out += [(lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
                for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def test_collocations_equal_plain_counts(documents, odd_texts, monkeypatch):
    rng = np.random.default_rng(8)
    vocabulary = ["the", "of", "New", "york", "city", "a\x01", "é", "x", "hall", "in"]
    rows = [(*row, None) for row in odd_texts]
    for k in range(60):
        words = rng.choice(vocabulary, 40).tolist()
        words[10:10] = ["San", "Juan", "de", "la", "Cruz", "bay"] * 2
        signs = rng.choice([" ", "  ", "\t", ", ", ".", "\n"], len(words), p=[0.8, 0.05, 0.05, 0.04, 0.03, 0.03])
        rows.append((k, "".join(w + s for w, s in zip(words, signs)), ["en", "es"][k % 2]))
    for least, top in ((5, 40), (12, 2000)):
        found = sorted(map(tuple, collocations(documents(*rows), least, top).collect()))
        assert found == plain_phrases(rows, least, top)
    monkeypatch.setattr(phrases, "BITS", 1 << 15)  # a fuller map lets more pairs through, with the same result
    assert sorted(map(tuple, collocations(documents(*rows), 12).collect())) == found
    assert collocations(documents(*rows).where("doc_id = 999")).count() == 0


def plain_search(rows, items, k):
    pattern = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    split = lambda text: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(pattern, text or "")]
    docs = [(row[0], split(row[1])) for row in rows]
    docs = [(key, words) for key, words in docs if words]
    count, total = len(docs), sum(len(words) for _, words in docs)
    df = Counter(w for _, words in docs for w in set(words))
    out = Counter()
    for item, text in items:
        scored = []
        for key, words in docs:
            tf, m = Counter(words), 100 - 25 + 25 * len(words) * count // total
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * df[w] + 1)))
                        * (1000000000 * tf[w] // (1000 * tf[w] + 12 * m)) for w in split(text) if w in tf)
            scored.append((-score, key))
        out.update((item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scored)[:k], 1) if score)
    return out


def test_search_equals_plain_scores(spark, documents, odd_texts, monkeypatch):
    rng = np.random.default_rng(9)
    share = 1 / np.arange(1, 301) ** 1.1
    text = lambda n: " ".join(f"W{w}," for w in rng.choice(300, n, p=share / share.sum()))
    rows = [*odd_texts, *((100 + k, text(rng.integers(1, 60))) for k in range(700))]
    rows += [(2000 - k, rows[50][1]) for k in range(40)]  # more equal scores than places
    items = [(k, text(12)) for k in range(30)] + [(50, None), (51, "..."), (52, "Ünïcode cat's"), (52, "w1 w1 w1"), (53, rows[50][1])]
    asked = spark.createDataFrame([(*row, "x") for row in items], "item_id long, text string, doc_id string")
    expected = plain_search(rows, items, 20)
    assert Counter(map(tuple, search.search(documents(*rows), asked).collect())) == expected
    assert Counter(map(tuple, search.search(documents(*rows), asked, block=10).collect())) == expected
    monkeypatch.setattr(search, "FAN", 4)  # smaller batches and deeper hierarchies
    assert Counter(map(tuple, best_documents(documents(*rows), items, 20).collect())) == expected
    assert search.search(documents(*rows).where("doc_id = 0"), asked).count() == 0
    assert search.search(documents(*rows), asked.where("item_id < 0")).count() == 0


def test_search_skips_batches():
    weights = np.eye(64, dtype=np.int64)[:, :48] * 5
    ranking = search.Ranking(weights, 2)
    for start in range(0, 4096, 1024):
        row = np.arange(1024)
        ranking.add(row + start, search.Sparse(row, row // 16, np.full(1024, 9 if start == 0 else 3), 1024))
    assert ranking.compared < 4096 * 48 / 4
    item, ids, scores = ranking.rows()
    assert len(item) == 96 and set(scores) == {45} and ids.max() < 1024
