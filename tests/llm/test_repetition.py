"""Runs of repeated words against a plain search of every period."""

from __future__ import annotations

import random

from tablecraft.llm.repetition import repeated_passages


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, by comparing each word with the one a period on."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            length = i - start + q
            shorter = lambda p: words[start:start + length - p] == words[start + p:start + length]
            if length >= max(6, 4 * q) and not any(map(shorter, range(1, q))):
                found.append((start, length, q))
            i = max(i, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def plain_text(words: list[str]) -> str:
    dropped = {i for start, length, q in plain_runs(words) for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_runs_equal_a_plain_search(spark):
    rng = random.Random(4)
    texts = ["a " * 5, "a " * 6, "a b " * 3 + "a", "a b " * 4, "x\x1fy " * 9, "é é " * 9, " \t\n", "", None, "\n one two\rthree\x0bfour\x0cfive "]
    for _ in range(400):
        words = []
        while len(words) < rng.choice([8, 40, 150]):
            passage = [rng.choice("ab" if rng.random() < 0.5 else "abcdefgh") for _ in range(rng.randint(1, 20))]
            words += (passage * rng.randint(1, 9))[: rng.randint(1, 90)]
        texts.append(rng.choice([" ", "  ", "\n"]).join(words))
    texts += [" ".join(f"w{i % period}" for i in range(length)) + " end" for period, length in ((64, 300), (127, 508), (128, 511), (129, 2000))]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, texts[1], "clash"), (3, texts[3], "clash"), (3, texts[0], "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    found = sorted(((r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in repeated_passages(docs).collect()), key=repr)
    split = lambda t: [w.decode() for w in (t or "").encode().split()]
    assert found == sorted(((i, plain_runs(split(t)), plain_text(split(t))) for i, t, _ in rows), key=repr)
    assert repeated_passages(docs.limit(0)).count() == 0


def test_long_texts_of_few_different_words(spark):
    texts = ["same " * 300_000, "one two three " * 100_000 + "end", " ".join(map(str, range(200_000)))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    runs = {r["doc_id"]: [tuple(x) for x in r["runs"]] for r in repeated_passages(docs).collect()}
    assert runs == {0: [(0, 300_000, 1)], 1: [(0, 300_000, 3)], 2: []}
