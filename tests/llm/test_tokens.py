import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from starlens.llm import simple8b
from starlens.llm.packing import PackingPlan, assign, pack, packed_sequences
from starlens.llm.token_counts import document_token_counts, prefix_counts, tokens_of_words, words_within
from starlens.llm.token_files import read_token_files, write_token_files
from starlens.llm.tokens import WordEncoder, vocabulary_path
from starlens.session import fresh_path


@pytest.fixture(scope="module")
def direct():
    """Ids as the tokenizers library gives them for a whole text."""
    tokenizer = Tokenizer.from_file(vocabulary_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_equals_library(name, odd_texts):
    encoder, library = WordEncoder(vocabulary_path(name), capacity=50), Tokenizer.from_file(vocabulary_path(name))
    texts = [text or "" for _, text in odd_texts]
    for text, ids in zip(texts, encoder.ids([text.encode() for text in texts])):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert encoder.by_word == (name == "word_bpe_49k.json")


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="abÀé'’sS<|>,.!12́ \n ßΣ", max_size=30))
def test_encoder_on_mixed_signs(text):
    encoder, library = _encoders()
    found = np.frombuffer(encoder.ids([text.encode()])[0], "<u4").tolist()
    assert found == library.encode(text, add_special_tokens=False).ids


def _encoders(made=[]):
    if not made:
        made += [WordEncoder(vocabulary_path()), Tokenizer.from_file(vocabulary_path())]
    return made


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 50_000), st.integers(0, 2**64 - 1)), max_size=300))
def test_integer_coding_round_trip(values):
    values = np.array(values, dtype=np.uint64)
    assert (simple8b.decode(simple8b.encode(values), len(values)) == values).all()


def test_small_values_share_words():
    assert len(simple8b.encode(np.ones(120, np.uint64))) == 2


def test_token_files_round_trip(spark, documents, odd_texts, direct):
    files = write_token_files(documents(*odd_texts), fresh_path(spark, "test-ids"), vocabulary_path(), block_tokens=1000)
    rows = read_token_files(files).orderBy("doc_id").collect()
    start = 0
    for row, (key, text) in zip(rows, sorted(odd_texts, key=lambda r: r[0]), strict=True):
        expected = direct(text) + [1]
        assert (row.doc_id, row.start, row.n_tokens) == (key, start, len(expected))
        assert np.frombuffer(row.ids, "<u4").tolist() == expected
        start += len(expected)


def test_prefix_counts(documents, odd_texts, direct):
    found = prefix_counts(documents(*odd_texts, (4, "The  cat's 12 hats.")), vocabulary_path())
    texts = dict(odd_texts)
    for row in found.where("doc_id != 4").collect():
        assert (row.n_bytes, row.n_tokens) == (len((texts[row.doc_id] or "").encode()), len(direct(texts[row.doc_id])))
    short = found.where("doc_id = 4 and n_bytes < 30").select(
        "prefix_tokens", words_within(4).alias("fits"), tokens_of_words(2).alias("two")).first()
    words = ["The", "The cat's", "The cat's 12", "The cat's 12 hats."]
    assert short.prefix_tokens == [len(direct(text)) for text in words]
    assert (short.fits, short.two) == (sum(n <= 4 for n in short.prefix_tokens), len(direct("The cat's")))


def test_registered_counts_and_pieces(documents, odd_texts, direct, tmp_path):
    documents(*odd_texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark = documents(*odd_texts).sparkSession
    ids = {key: direct(text) for key, text in odd_texts}
    counts = document_token_counts(spark, str(tmp_path)).collect()
    assert {r.doc_id: (r.n_tokens, r.over_limit) for r in counts} == {k: (len(v), len(v) > 2048) for k, v in ids.items()}
    for row in packed_sequences(spark, str(tmp_path)).collect():
        piece = [*ids[row.doc_id], 1][row.start:row.start + row.length]
        assert row.ids_crc32 == zlib.crc32(np.array(piece, "<u4").tobytes())


def test_packing_covers_every_token_once(documents, odd_texts, direct):
    rows = pack(documents(*odd_texts), vocabulary_path()).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    for key, text in odd_texts:
        ids = b"".join(p.ids for p in sorted(pieces[key], key=lambda p: p.start))
        assert np.frombuffer(ids, "<u4").tolist() == direct(text) + [1]
    for held in sequences.values():
        ends = 0
        for piece in sorted(held, key=lambda p: p.offset):
            assert piece.offset == ends
            ends += piece.length
        assert ends <= 2048 and ends & (ends - 1) == 0  # no padding


@pytest.mark.parametrize("lengths", [
    np.random.default_rng(1).lognormal(5, 1.2, 400).astype(int) + 1, np.array([2000] * 30 + [70] * 300), np.array([1, 5000, 2048, 3])])
def test_packing_takes_the_cheapest_sequence_with_room(lengths):
    plan = PackingPlan()
    total, full = int(lengths.sum()), plan.capacity
    room = [full] * (total // full) + [1 << b for b in range(11, -1, -1) if total % full >> b & 1]
    cost = [0.0] * len(room)
    waiting = sorted((-min(full, n - at), d, at) for d, n in enumerate(lengths.tolist()) for at in range(0, n, full))
    expected = []
    while waiting:
        length, document, start = waiting.pop(0)
        fits = [s for s in range(len(room)) if room[s] >= -length] or [s for s in range(len(room)) if room[s]]
        chosen = min(fits, key=lambda s: (cost[s], s))
        taken = min(-length, room[chosen])
        room[chosen] -= taken
        cost[chosen] += plan.cost(taken)
        expected.append((document, start, taken, chosen))
        if taken < -length:
            waiting = sorted([*waiting, (length + taken, document, start + taken)])
    assert [piece[:4] for piece in assign(lengths, plan)] == expected


def test_packing_evens_out_cost():
    plan = PackingPlan()
    lengths = np.random.default_rng(2).integers(20, 1500, 600)
    cost = defaultdict(float)
    size = defaultdict(int)
    for _, _, length, sequence, _ in assign(lengths, plan):
        cost[sequence] += plan.cost(length)
        size[sequence] += length
    full = [cost[s] for s in cost if size[s] == plan.capacity]
    in_order = np.add.reduceat([plan.cost(n) for n in lengths], range(0, 600, 3))
    assert np.std(full) / np.mean(full) < 0.5 * np.std(in_order) / np.mean(in_order)
    assert assign(np.zeros(0, int), plan) == []


def test_empty_tables(spark, documents):
    none = documents((1, "a")).where("doc_id < 0")
    assert pack(none, vocabulary_path()).count() == 0
    assert prefix_counts(none, vocabulary_path()).count() == 0
    assert read_token_files(write_token_files(none, fresh_path(spark, "test-ids"), vocabulary_path())).count() == 0
