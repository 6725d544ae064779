"""SimHash fingerprints, their links and groups against brute force."""

from __future__ import annotations

import random

import xxhash

from corpus_pipeline import keep_one_of_near_duplicates
from tablecraft.llm.common import stored
from tablecraft.llm.components import connected_components
from tablecraft.llm.simhash import fingerprint, fingerprint_links, near_duplicates

signed = lambda x: x - (1 << 64) if x >> 63 else x


def plain_fingerprint(text: str | None) -> int:
    raw = (text or "").encode().lower().split()
    shingles = [b" ".join(raw[i:i + 3]) for i in range(max(1, len(raw) - 2))] if raw else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_of_odd_and_long_texts():
    for text in (None, "", " \n", "One", "one two", "A b C d", "ÉÉ é x y", "same " * 900, " ".join(map(str, range(2000)))):
        assert fingerprint(text) == plain_fingerprint(text)


def groups(nodes, linked):
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in linked:
        a, b = sorted((top(a), top(b)))
        parent[b] = a
    return {n: top(n) for n in nodes}


def test_links_lose_no_pair_within_two_bits(spark):
    rng = random.Random(3)
    prints = {0}
    for _ in range(60):
        start = rng.getrandbits(64)
        prints |= {start ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(6)} | {start}
    prints = list(prints)
    frame = spark.createDataFrame([(i, signed(p)) for i, p in enumerate(prints)], "node long, fingerprint long")
    expected = {(i, j) for i in range(len(prints)) for j in range(i + 1, len(prints)) if (prints[i] ^ prints[j]).bit_count() <= 2}
    found = [tuple(r) for r in fingerprint_links(frame).collect()]
    assert len(found) == len(set(found)) and set(found) == expected
    assert dict(connected_components(fingerprint_links(frame)).collect()) == {
        n: g for n, g in groups(range(len(prints)), expected).items() if n != g
    }


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 200)] + [(1000, i) for i in range(1001, 1300)] + [(5, 5)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 1 for i in range(2, 201)} | {i: 1000 for i in range(1001, 1300)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_groups_with_copies_nulls_and_repeated_rows(spark):
    text = " ".join(f"w{i}" for i in range(400))
    rows = [(9, text), (4, text), (4, text), (7, text + " end"), (1, None), (2, ""), (3, "quite different words here"), (None, text), (None, "alone here now")]
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in rows], "doc_id long, text string, fingerprint string, node string")
    found = near_duplicates(docs).collect()
    prints = {i: plain_fingerprint(t) for i, t in rows if i is not None}
    linked = [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2]
    expected = groups(prints, linked)
    assert len(found) == len(rows)
    assert {r["doc_id"]: r["component_id"] for r in found if r["doc_id"] is not None} == expected
    assert {r["component_id"] for r in found if r["doc_id"] is None} == {4, None}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    texts = {name: " ".join(f"{name}{i}" for i in range(50)) for name in "abcd"}
    rows = [(1, "a"), (1, "a"), (2, "a"), (None, "b"), (None, "b"), (3, "c"), (4, "c"), (4, "d"), (None, "d")]
    docs = spark.createDataFrame([(i, texts[t], t) for i, t in rows], "doc_id long, text string, source string")
    for given in (docs, stored(docs.repartition(3), "near-duplicates-test")):
        kept = keep_one_of_near_duplicates(spark, given, "")
        assert kept.columns == docs.columns
        assert sorted((r["source"], r["doc_id"]) for r in kept.collect()) == [("a", 1), ("b", None), ("c", 3), ("d", 4)]
