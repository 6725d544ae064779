"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Every different fingerprint gets a table of its Hamming distances to fixed
reference fingerprints (pivots). By the triangle inequality, two fingerprints
within k bits differ by at most k in every entry, so a pair with a larger
difference anywhere is discarded before the fingerprints are compared.

Pairs are only looked at where they can match: the 64 bits are cut into k + 2
blocks, and k differing bits leave at least two blocks untouched, so candidates
share two blocks. This joins on a key and never compares all with all.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.common import stored
from tablecraft.llm.components import connected_components
from tablecraft.sources.tables import table_path

#: The bits of a byte, each in a byte of its own, so that one addition counts eight bits.
LANES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def fingerprint(text: str | None, words: int = 3, seed: int = 42) -> int:
    """64-bit SimHash of a whole text over its shingles of ``words`` words, repeats included.

    A-Z count as lower case and only ASCII white space parts words. A text with
    fewer words is one shingle; one without words has fingerprint 0.
    """
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    words = min(words, len(found))
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a:b], seed) for a, b in zip(starts[:len(found) - words + 1].tolist(), ends[words - 1:].tolist())],
        np.uint64,
    )
    lanes = LANES[hashes.view(np.uint8).reshape(-1, 8)]
    counts = np.add.reduceat(lanes, np.arange(0, len(lanes), 255), axis=0).view(np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def simhash(text: Column | str, words: int = 3) -> Column:
    """Fingerprint of a text column as a long that holds the 64 bits."""

    @F.arrow_udf("long")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = np.fromiter((fingerprint(t.as_py(), words) for t in texts), np.uint64, len(texts))
            yield pa.array(found.view(np.int64))

    return of(text)


def pivots(count: int, seed: int = 7) -> list[int]:
    """Random reference fingerprints, as signed 64-bit numbers."""
    return np.random.default_rng(seed).integers(-(1 << 63), (1 << 63) - 1, count).tolist()


def fingerprint_links(prints: DataFrame, most_bits: int = 2, pivot_count: int = 16) -> DataFrame:
    """Pairs (a, b) of nodes whose fingerprints differ in at most ``most_bits`` bits.

    ``prints`` has one row per different fingerprint: node, fingerprint. Each
    pair comes out once, for the first two blocks on which it agrees.
    """
    blocks = most_bits + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    pairs = [signed(masks[i] | masks[j]) for i, j in combinations(range(blocks), 2)]
    bits = F.col("fingerprint")
    table = {f"d{i}": F.bit_count(bits.bitwiseXOR(F.lit(p))).cast("byte") for i, p in enumerate(pivots(pivot_count))}
    keys = F.posexplode(F.array(*[bits.bitwiseAND(F.lit(m)) for m in pairs])).alias("pair", "key")
    rows = prints.withColumns(table).select("*", keys)
    a, b = rows.alias("a"), rows.alias("b")
    differing = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    first = F.lit(len(pairs))
    for i in reversed(range(len(pairs))):
        first = F.when(differing.bitwiseAND(F.lit(pairs[i])) == 0, i).otherwise(first)
    match = (F.col("a.pair") == F.col("b.pair")) & (F.col("a.key") == F.col("b.key")) & (F.col("a.node") < F.col("b.node"))
    for name in table:
        match &= F.abs(F.col(f"a.{name}") - F.col(f"b.{name}")) <= most_bits
    match &= (F.bit_count(differing) <= most_bits) & (first == F.col("a.pair"))
    return a.join(b, match).select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))


def near_duplicates(docs: DataFrame, words: int = 3, most_bits: int = 2) -> DataFrame:
    """Fingerprint of each document and the smallest doc_id it is linked to, directly or through others.

    Returns doc_id, fingerprint (long) and component_id for each row of
    ``docs`` (doc_id, text). Texts without words share fingerprint 0 and link
    like any others. Rows without a doc_id get the group of their fingerprint
    but lend it no id: component_id is null where no linked document has one.
    """
    prints = stored(docs.select("doc_id", simhash("text", words).alias("fingerprint")), "fingerprints")
    groups = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "fingerprint-groups")
    named = groups.where("node is not null")
    found = connected_components(fingerprint_links(named, most_bits))
    labels = groups.join(found, "node", "left").select(
        F.col("fingerprint").alias("of"), F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(labels, F.col("fingerprint") == F.col("of"), "left").drop("of")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, at most 2 differing bits."""
    docs = spark.read.parquet(table_path(root, "documents"))
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
