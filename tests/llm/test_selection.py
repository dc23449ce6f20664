import hashlib
import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starlens.llm import ngram_join
from starlens.llm.exact_dedup import CountingQuotientFilter, exact_duplicates
from starlens.llm.links import components
from starlens.llm.mixing import mix
from starlens.llm.ngram_join import similar_documents
from starlens.llm.ngram_model import (
    choose_limits, classify, common_chances, document_sums, gram_chances, gram_counts, kneser_ney, perplexities)
from starlens.llm.quality_rules import rate
from starlens.llm.texts import staged

SPACE = r"[\x20\x09-\x0D]"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_filters_merge_without_loss():
    rng = np.random.default_rng(1)
    parts = [rng.integers(0, 2**64 - 1, 50, dtype=np.uint64)[rng.integers(0, 50, 400)] for _ in range(3)]
    parts[1][:100] = parts[0][:100]
    merged = CountingQuotientFilter.merge([CountingQuotientFilter.build(p) for p in parts])
    assert dict(zip(merged.fingerprints().tolist(), merged.counts.tolist())) == Counter(np.concatenate(parts).tolist())


def test_exact_duplicates(documents, odd_texts):
    rows = [*odd_texts, (20, "ab c"), (21, "a bc "), (22, " a b c"), (22, " a b c"), (23, "Ab c")]
    groups = defaultdict(list)
    for key, text in rows:
        groups[re.sub(SPACE, "", text or "")].append((-len(text or ""), key))
    expected = Counter()
    for text, members in groups.items():
        for _, key in members:
            keep = min(members)[1]
            expected[key, keep, len(members), key == keep, hashlib.sha256(text.encode()).hexdigest()] += 1
    assert Counter(map(tuple, exact_duplicates(documents(*rows)).collect())) == expected
    assert exact_duplicates(documents(*rows).where("doc_id = 0")).count() == 0


def test_similar_documents_equal_brute_force(documents, odd_texts):
    rng = np.random.default_rng(3)
    rows = list(odd_texts)
    for group in range(6):  # copies with more and more changed words
        base = [f"w{rng.integers(500)}" for _ in range(120)]
        for copy in range(12):
            changed = list(base)
            for at in rng.integers(0, 120, copy // 2):
                changed[at] = f"n{rng.integers(10**6)}"
            rows.append((100 * group + 100 + copy, " ".join(changed)))
    rows += [(900, "One two"), (901, "one  TWO"), (902, "one two three"), (903, "a " * 50), (904, "a " * 70)]
    sets = {}
    for key, text in rows:
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in words(text)]
        sets[key] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {key: key for key in sets}

    def find(key):
        while root[key] != key:
            key = root[key]
        return key

    for a, b in combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    for size in (1 << 20, 2000):  # whole blocks, and blocks in parts
        found = similar_documents(documents(*rows), block_size=size).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {k: (len(s), find(k)) for k, s in sets.items()}
    assert similar_documents(documents(*rows).where("doc_id = 0")).count() == 0
    with pytest.raises(ValueError):
        similar_documents(documents(*rows), percent=70)


def test_repeated_ids_lose_no_link(documents):
    texts = [" ".join(f"{name}{k}" for k in range(60)) for name in "abc"]
    rows = [(1, texts[0]), (2, texts[0] + " more"), (1, texts[1]), (5, texts[1] + " more"), (1, texts[2]), (0, texts[2] + " more")]
    for order in (rows, rows[::-1]):
        found = similar_documents(documents(*order)).collect()
        assert sorted((r.doc_id, r.component_id) for r in found) == [(0, 0), (1, 0), (1, 1), (1, 1), (2, 1), (5, 1)]


def test_phrases_shared_by_chance_bring_no_documents_together(documents, monkeypatch):
    """Each two documents have one phrase in common, far too little to be alike."""
    blocks = []
    monkeypatch.setattr(ngram_join, "components", lambda links: blocks.append(components(links)) or blocks[-1])
    phrase = lambda a, b: " ".join(f"w{min(a, b)}x{max(a, b)}x{k}" for k in range(10))
    rows = [(a, " ".join(phrase(a, b) for b in range(21) if b != a)) for a in range(21)]
    found = similar_documents(documents(*rows)).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(k, k) for k in range(21)]
    assert blocks[0].count() == 0


def test_a_large_group_of_near_copies_stays_whole(documents):
    base = [f"w{k}" for k in range(120)]
    rows = [(k, " ".join([*base[:k], f"other{k}", *base[k + 1:]])) for k in range(ngram_join.FEW + 8)]
    assert {r.component_id for r in similar_documents(documents(*rows)).collect()} == {0}


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    links = links.union(spark.createDataFrame([(500, 501), (501, 500), (7, 7)], links.schema))
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {n: 0 for n in range(200)} | {500: 500, 501: 500}


def test_components_are_never_left_incomplete(spark):
    links = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    with pytest.raises(RuntimeError):
        components(links, rounds=1)


def test_mix_meets_targets(documents):
    rng = np.random.default_rng(4)
    rows = [(k, "w " * int(rng.integers(1, 300)), None, rng.choice(["a", "b", "B", "é"], p=[0.7, 0.1, 0.1, 0.1])) for k in range(800)]
    rows = [(k, t, s, str(source)) for k, t, s, source in rows] + [(900, "x y z"), (901, None, None, "a")]
    found = mix(documents(*rows)).collect()
    source = {row[0]: row[3] if len(row) > 3 else None for row in rows}
    own, taken, target = Counter(), Counter(), {}
    for r in found:
        assert r.taken <= 2 * r.size
        own[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    weights = dict(zip(["B", "a", "b", "é", None], [3, 1, 2, 3, 1]))
    full: set = set()
    while True:  # share what is left until no source is above its limit
        rest = 1.5 * sum(own.values()) - sum(2 * own[s] for s in full)
        level = rest / sum(w for s, w in weights.items() if s not in full)
        above = {s for s in weights if s not in full and level * weights[s] > 2 * own[s]}
        if not above:
            break
        full |= above
    for s in weights:
        assert target[s] == pytest.approx(2 * own[s] if s in full else level * weights[s])
        assert abs(taken[s] - target[s]) <= max(3, 0.01 * target[s])
    again = mix(documents(*rows, parts=5)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, found))
    assert mix(documents(*rows).where("doc_id < 0")).count() == 0


def test_rule_counts_equal_plain_ones(documents, odd_texts):
    rows = [*odd_texts, (30, "one two three four " * 30), (31, "the*** cat$$$ ran### off " * 3 + " ".join(f"w{k}&&" for k in range(90))),
            (32, "\n".join(["same line here", " ", "other", "same line here", ""]))]
    found = {r.doc_id: r for r in rate(documents(*rows)).collect()}
    for key, text in rows:
        w = words(text)
        windows = list(zip(w, w[1:], w[2:]))
        often = Counter(windows)
        covered = {i + k for i, x in enumerate(windows) if often[x] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        r = found[key]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(w) < 50 or 100 * len(covered) > 50 * len(w))
    assert found[30].rejected_by == "base" and found[31].rejected_by == "symbols"
    assert rate(documents(*rows).where("doc_id = 0")).count() == 0


def test_model_probabilities_add_up(documents):
    texts = documents((1, "the cat sat on the mat"), (2, "the hat that the cat had"))
    model = kneser_ney(gram_counts(texts.select("text")))
    after = F.shiftright("known", 18)
    seen = model["p3"].groupBy(after.alias("context3")).agg(F.count("*").alias("n"), F.sum("p3").alias("sum"))
    assert seen.where("sum > 1.000001 or sum <= 0").count() == 0
    unseen_share = model["p1"].agg(F.sum("p1")).first()[0] + model["unseen"]
    assert unseen_share == pytest.approx(1)


def plain_perplexity(learnt, text):
    """The same model with dictionaries."""
    triples = lambda t: list(zip(s := "\x01\x01" + " ".join(words(t)), s[1:], s[2:]))
    three = Counter(g for t in learnt for g in triples(t))
    two = Counter(g[1:] for g in three)
    one = Counter(g[1:] for g in two)

    def discount(counts):
        n1, n2, n3, n4 = (max(1, sum(n == k for n in counts.values())) for k in range(1, 5))
        y = n1 / (n1 + 2 * n2)
        cuts = [min(max(d, 0.1), k - 0.1) for k, d in
                ((1, 1 - 2 * y * n2 / n1), (2, 2 - 3 * y * n3 / n2), (3, 3 - 4 * y * n4 / n3))]
        return lambda n: cuts[min(n, 3) - 1]

    d3, d2, d1 = map(discount, (three, two, one))
    total = sum(one.values())
    unseen = sum(map(d1, one.values())) / total / (len(one) + 1)

    def chance(gram):
        if not gram:
            return unseen
        counts, cut = {3: (three, d3), 2: (two, d2), 1: (one, d1)}[len(gram)]
        n = counts.get(gram, 0)
        same = [c for g, c in counts.items() if g[:-1] == gram[:-1]]
        kept = (n - cut(n)) / sum(same) if n else 0
        left = 1 if not same or len(gram) == 1 else sum(map(cut, same)) / sum(same)
        return kept + left * chance(gram[1:])

    found = [chance(g) for g in triples(text)]
    return math.exp(-sum(map(math.log, found)) / len(found))


def test_perplexity_equals_plain_model(documents):
    learnt = ["the cat sat on the mat", "the hat that the cat had", "a  cat\nhad that"]
    texts = ["the cat had a hat", "zebra", "that that that", learnt[0]]
    model = kneser_ney(staged(gram_counts(documents(*enumerate(learnt)).select("text")), "test-grams"))
    for row in perplexities(documents(*enumerate(texts)), model).collect():
        assert row.perplexity == pytest.approx(plain_perplexity(learnt, texts[row.doc_id]))


def test_rating_moves_only_rare_trigrams(documents):
    texts = ["the cat had a hat", "zebra", "that that that", "", None, "the cat sat"]
    docs = documents(*enumerate(texts))
    model = kneser_ney(staged(gram_counts(docs.select("text").where("text is not null")), "test-grams"))
    chances = gram_chances(docs.fillna("").select("text"), model)
    assert document_sums(docs.repartition(5), *common_chances(chances, 1000)).count() == len(texts)
    few, _ = common_chances(chances, 5)
    assert 0 < len(few) <= 5
    whole, *others = ({r.doc_id: r[1:] for r in perplexities(docs, model, common).collect()} for common in (1000, 5, 0))
    for other in others:
        for key, (size, *values) in whole.items():
            assert other[key][0] == size and other[key][1:] == (pytest.approx(values) if size else (None, None))


def test_classifier_tells_noise_from_language(spark, documents, odd_texts):
    rng = np.random.default_rng(5)
    syllables = ["the", "an", "er", "ing", "on", "re", "st"]
    text = lambda: " ".join("".join(rng.choice(syllables, 2)) for _ in range(80))
    rows = [(100 + k, text(), "en") for k in range(60)] + [(200 + k, text().replace("e", "#$%"), "en") for k in range(10)]
    trusted = spark.range(100, 140).toDF("doc_id")
    found = {r.doc_id: r for r in classify(documents(*rows, *odd_texts), trusted).collect()}
    assert len(found) == len(rows) + len(odd_texts)
    assert all(found[100 + k].kept for k in range(60)) and not any(found[200 + k].kept for k in range(10))
    assert found[1].perplexity is None and not found[1].kept and not found[3].kept
    nothing = classify(documents(*rows), trusted.where("doc_id < 0"))
    assert nothing.where("kept").count() == len(rows)
    assert classify(documents(*rows).where("doc_id < 0"), trusted).count() == 0


def test_classifier_drops_repeated_words(spark, documents):
    rng = np.random.default_rng(6)
    syllables = ["the", "an", "er", "ing", "on", "re", "st"]
    text = lambda: " ".join("".join(rng.choice(syllables, 2)) for _ in range(80))
    rows = [(100 + k, text(), "en") for k in range(60)]
    rows += [(200 + k, f"{text()[:20]} " + f"{word} " * 100, "en") for k, word in enumerate(["thean", "ering", "onre", "stthe"] * 3)]
    trusted, poor = spark.range(100, 140).toDF("doc_id"), spark.range(200, 206).toDF("doc_id")
    for found in (classify(documents(*rows), trusted), classify(documents(*rows), trusted, poor)):
        assert {r.doc_id for r in found.where("kept").collect()} == set(range(100, 160))


def test_limits_lie_between_good_and_bad(spark):
    rows = [(True, 1.0 + k / 100, 1.0) for k in range(10)] + [(False, 1.2, 1.0), (False, 1.0, 0.5), (False, 3.0, 1.0)]
    most, least = choose_limits(spark.createDataFrame(rows, "good boolean, strangeness double, richness double"))
    assert 1.09 <= most < 1.2 and 0.5 < least <= 1
