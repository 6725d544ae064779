"""Token counts, packing and mixing against the tokenizer library and plain recounts."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablecraft.llm import mixing, packing, tokens

SCHEMA = "doc_id long, text string, source string, size string, key string"
#: Made-up texts with unusual spacing, special strings and repeated rows.
TEXTS = [
    None, "", " ", "   ", "a", "It's  two   spaces\n\n  and\ttabs ", "<|endoftext|> is a <|endoftext|>mark", "\x01 odd \x01",
    "é日本 語\xa0x", "same text", "same text", "word " * 5000, "x" * 9000, "one\r\ntwo \x85 three \n",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}" if i % 4 else None, "clash", "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def encoder():
    return tokens.WordEncoder(tokens.default_tokenizer())


@settings(max_examples=200, deadline=None)
@given(texts=st.lists(st.text(alphabet="ab'1. \n\t\xa0é\x01!", max_size=30), max_size=5))
def test_words_give_the_ids_of_the_whole_text(encoder, texts):
    found = [(i.tolist(), n.tolist()) for i, n in encoder.encode(pa.array(texts, pa.string()))]
    whole = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [i for ids, _ in found for i in ids] == [i for ids in whole for i in ids]
    assert [n for _, counts in found for n in counts] == [len(ids) for ids in whole]


def test_a_full_cache_changes_no_result(encoder, monkeypatch):
    monkeypatch.setattr(encoder, "cache_words", 3)
    texts = ["one two three four", "four five one", "", "six two  seven one"]
    found = [encoder._by_word(pa.array([t]))[0].tolist() for t in texts]
    assert found == [encoder.tokenizer.encode(t).ids for t in texts]
    assert len(encoder.known[True]) < 8


def test_long_texts_split_where_tokens_part(encoder):
    text = "some words,  and\n more " * 400
    pieces = tokens.split_long(text, 500)
    assert "".join(pieces) == text and len(pieces) > 10
    count = lambda t: len(encoder.tokenizer.encode(t, add_special_tokens=False))
    assert sum(map(count, pieces)) == count(text)


@settings(max_examples=300, deadline=None)
@given(text=st.text(alphabet="ab1'_.,!?。，語é\u0301<|>𠀀 \n", max_size=60))
def test_texts_without_spaces_split_where_tokens_part(encoder, text):
    text += "<|endoftext|>語語。a.b,don't!"
    pieces = tokens.split_long(text, 3, encoder.safe_cut)
    count = lambda t: len(encoder.tokenizer.encode(t, add_special_tokens=False))
    assert "".join(pieces) == text and len(pieces) > 1 and sum(map(count, pieces)) == count(text)


def test_texts_without_spaces_leave_memory_level():
    """200 MB of made-up text in a script without spaces, every text different, after a warm-up."""
    encoder = tokens.WordEncoder(tokens.default_tokenizer())
    letters = np.array([chr(c) for c in range(0x4E00, 0x4E00 + 3000)])
    random = np.random.default_rng(1)
    resident = lambda: int(re.search(r"VmRSS:\s+(\d+)", open("/proc/self/status").read())[1]) / 1024
    sample = "".join(random.choice(letters, 1 << 20))
    pieces = [sample[i:i + 40] for i in range(0, len(sample), 40)]
    before = 0
    for turn in range(60):
        random.shuffle(pieces)
        joined = "。".join(pieces)
        texts = [joined] if turn % 2 else [joined[i:i + 1500] for i in range(0, len(joined), 1500)]
        counts = np.concatenate([n for _, n in encoder.encode(pa.array(texts))])
        assert len(counts) == len(texts)
        if turn == 10:
            before = resident()
        if turn in (0, 1):
            assert counts[0] == len(encoder.tokenizer.encode(texts[0], add_special_tokens=False))
    assert encoder.chars == 0 and resident() - before < 100


def test_token_counts_of_odd_texts(docs, encoder):
    counted = docs.select("doc_id", tokens.token_count("text", tokens.default_tokenizer()).alias("n")).collect()
    expected = {i: len(encoder.tokenizer.encode(t or "", add_special_tokens=False)) for i, t in enumerate(TEXTS)}
    assert dict(counted) == expected


def test_sentence_piece_counts(docs):
    path = tokens.default_tokenizer("piece_bpe_32k.model")
    counted = dict(docs.select("doc_id", tokens.token_count("text", path).alias("n")).collect())
    assert counted[0] == 0 and counted[9] == len(tokens.sentence_encoder(path).encode("same text"))


@settings(max_examples=100, deadline=None)
@given(lengths=st.lists(st.integers(1, 12), max_size=8), capacity=st.integers(0, 30))
def test_fill_is_the_closest_subset_sum(lengths, capacity):
    sums = {0}
    for n in lengths:
        sums |= {s + n for s in sums}
    counts = {n: lengths.count(n) for n in lengths}
    used = packing.fill(counts, capacity)
    assert sum(n * c for n, c in used.items()) == max(s for s in sums if s <= capacity)
    assert all(c <= counts[n] for n, c in used.items())


def test_packed_sequences_hold_every_token_once(docs, encoder):
    rows = packing.pack_documents(docs, tokens.default_tokenizer(), window=64).collect()
    ids: dict[int, dict[int, int]] = {}
    places = []
    for r in rows:
        found = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(found) == r["length"]
        ids.setdefault(r["doc_id"], {}).update(enumerate(found, r["start"]))
        places += [(r["sequence_id"], r["offset"] + i) for i in range(r["length"])]
    for i, text in enumerate(TEXTS):
        expected = [*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [ids[i][k] for k in sorted(ids[i])] == expected
    assert len(places) == len(set(places)) and max(o for _, o in places) < 64
    by_sequence: dict[int, int] = {}
    for s, _ in places:
        by_sequence[s] = by_sequence.get(s, 0) + 1
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    assert all((s, n - 1) in set(places) for s, n in by_sequence.items())


def test_mix_reaches_targets_and_repeats_no_document_more_than_twice(spark):
    rows = [(i, "w " * (1 + i % 40), f"s{i % 5}" if i % 11 else None) for i in range(3000)]
    rows += [(i, "w x y", "hot") for i in range(3000, 6000)]
    found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), [5.0, 2.0, 1.0]).collect()
    again = mixing.mix_sources(spark.createDataFrame(rows[::-1], "doc_id long, text string, source string"), [5.0, 2.0, 1.0]).collect()
    assert sorted(found) == sorted(again)
    source = {i: s for i, _, s in rows}
    names = [*sorted({s for s in source.values() if s}), None]
    sizes = {s: sum(r["size"] for r in found if source[r["doc_id"]] == s) for s in names}
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, left, open_ = {}, 1.5 * sum(sizes.values()), set(names)
    while True:
        level = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if level * weights[s] > 2 * sizes[s]}
        if not full:
            break
        target |= {s: 2 * sizes[s] for s in full}
        left, open_ = left - sum(2 * sizes[s] for s in full), open_ - full
    target |= {s: level * weights[s] for s in open_}
    for s in names:
        of = [r for r in found if source[r["doc_id"]] == s]
        assert all(abs(r["target"] - target[s]) < 1e-6 * target[s] and r["source_size"] == sizes[s] for r in of)
        assert abs(sum(r["taken"] for r in of) - target[s]) <= 40
        assert all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in of)


def test_mix_prefers_documents_of_higher_weight(spark):
    from pyspark.sql import functions as F

    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text"), F.lit("s").alias("source"))
    good = F.when(F.col("doc_id") % 2 == 0, 1.0).otherwise(0.1)
    taken = mixing.mix_sources(docs, [1.0], volume=0.3, quality=good).where("copies > 0").select("doc_id").collect()
    assert sum(r[0] % 2 == 0 for r in taken) > 0.8 * len(taken)


def test_odd_rows_and_empty_tables(spark, docs):
    mixed = mixing.mix_sources(docs, [5.0, 2.0, 1.0]).collect()
    assert {r["doc_id"]: r["size"] for r in mixed} == {i: len(re.findall(mixing.WORD, t or "")) for i, t in enumerate(TEXTS)}
    none = docs.limit(0)
    assert mixing.mix_sources(none, [1.0]).count() == 0
    assert packing.pack_documents(none, tokens.default_tokenizer()).count() == 0
    ids_gone = spark.createDataFrame([(None, "a b", None)] * 3, "doc_id long, text string, source string")
    assert sum(r["taken"] for r in mixing.mix_sources(ids_gone, [1.0]).collect()) in (8, 10)
    assert packing.pack_documents(ids_gone, tokens.default_tokenizer()).count() == 3
