"""Repeated passages: stretches of words that repeat with a fixed period.

Periods are handled by octave: from a power of two up to the next. An octave
cuts the words into overlapping tiles, each around a boundary, so wide that a
stretch of three periods holds a boundary with a whole power of two of equal
words behind it. Each tile is solved on its own: two Z-functions give, for
every period of the octave, how far the words left and right of the boundary
equal those one period on.

The resulting fragments are shuffled by text and period and stitched together.
Only they travel, not the words: tiles are cut where a text is read. A text is
known by its digest, so that copies are stitched once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.llm.common import stored

RUNS = "array<struct<start:long,length:long,period:long>>"


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All words of a batch as numbers, with a number of its own after each text, and where each text starts."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = lists.flatten()
    filled = pc.greater(pc.binary_length(words), 0)
    counts = np.add.reduceat(np.append(filled.to_numpy(zero_copy_only=False), 0), lists.offsets.to_numpy()[:-1], dtype=np.int64)
    counts[np.asarray(lists.value_lengths()) == 0] = 0
    numbers = words.filter(filled).dictionary_encode().indices.to_numpy().astype(np.int64)
    ends = np.cumsum(counts)
    return np.insert(numbers, ends, -1 - np.arange(len(ends))), ends - counts + np.arange(len(ends))


def z_function(words: list[int]) -> list[int]:
    """For each place, how many words from there on equal those at the start."""
    size, left, right = len(words), 0, 0
    z = [size] + [0] * (size - 1)
    for i in range(1, size):
        n = min(right - i, z[i - left]) if i < right else 0
        while i + n < size and words[n] == words[i + n]:
            n += 1
        z[i] = n
        if i + n > right:
            left, right = i, i + n
    return z


def has_smaller_period(period: int, z: list[int]) -> bool:
    """Whether the first ``period`` words are themselves a shorter passage repeated."""
    rest, factor = period, 2
    while rest > 1:
        factor = rest if factor * factor > rest else factor
        if rest % factor:
            factor += 1
        elif z[period // factor] >= period - period // factor:
            return True
        else:
            rest //= factor
    return False


def solve_tile(words: np.ndarray, boundary: int, base: int) -> Iterator[tuple[int, int, int]]:
    """Period, start and end of the places around a boundary whose word is the same one period on.

    Periods run from ``base`` to twice that. The tile reaches to the boundary
    before and a little past the next one, so that neighbours' fragments meet.
    """
    step, reach = 2 * base, 3 * base
    start, end = max(0, boundary - step), min(boundary + step, len(words))
    right = z_function(words[boundary:boundary + reach + step].tolist())
    periods = [p for p in range(base, min(step, len(right))) if right[p] >= base and not has_smaller_period(p, right)]
    if not periods:
        return
    before = words[start:boundary][::-1].tolist()
    left = z_function([*before, None, *words[start:end][::-1].tolist(), None])
    for period in periods:
        back = left[len(before) + 1 + end - boundary - period]
        yield period, boundary - back, boundary + min(right[period], reach)


def fragments(words: np.ndarray, longest: int) -> Iterator[tuple[int, int, int]]:
    """Fragments of every octave, for words in which no text is longer than ``longest``.

    Tiles whose boundary has no equal stretch within the octave are passed over.
    """
    base, hashes = 1, words.astype(np.uint64)  # hashes: of the `base` words from each place on
    while 4 * base <= longest:
        tiles = np.pad(hashes, (0, -len(hashes) % (2 * base))).reshape(-1, 2 * base)
        for tile in np.flatnonzero((tiles[:, base:] == tiles[:, :1]).any(axis=1)).tolist():
            yield from solve_tile(words, tile * 2 * base, base)
        mixed = (hashes ^ hashes >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
        hashes, base = mixed[:-base] + hashes[base:], 2 * base


def batch_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fragments of each text of a batch (digest, text), by place in that text; about 4 MB of text at a time."""
    for batch in batches:
        parts = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)) >> 22
        for at in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(parts)) + 1):
            part = batch.take(pa.array(at))
            words, starts = words_of(part.column(1))
            found = np.array(list(fragments(words, int(np.diff(starts, append=len(words)).max(initial=0)))), np.int64).reshape(-1, 3)
            text = np.searchsorted(starts, found[:, 1], "right") - 1
            columns = [part.column(0).take(pa.array(text)), *(pa.array(x) for x in (found[:, 0], found[:, 1] - starts[text], found[:, 2] - starts[text]))]
            yield pa.RecordBatch.from_arrays(columns, names=["digest", "period", "from", "to"])


def runs_of(texts: DataFrame) -> DataFrame:
    """All runs of each different text (digest, text) that has any: digest and runs, by start, then period.

    A run is a longest stretch of words that has a smallest period, is at least
    four periods long and has at least six words.
    """
    found = texts.mapInArrow(batch_fragments, "digest binary, period long, from long, to long").distinct()
    stretch = Window.partitionBy("digest", "period").orderBy("from", "to")
    reached = F.max("to").over(stretch.rowsBetween(Window.unboundedPreceding, -1))
    parts = found.withColumn("_new", F.coalesce(F.col("from") > reached, F.lit(True)).cast("int"))
    parts = parts.withColumn("_stretch", F.sum("_new").over(stretch.rowsBetween(Window.unboundedPreceding, 0)))
    runs = parts.groupBy("digest", "period", "_stretch").agg(F.min("from").alias("start"), F.max("to").alias("_end"))
    runs = runs.withColumn("length", F.col("_end") - F.col("start") + F.col("period"))
    runs = runs.where(F.col("length") >= F.greatest(F.lit(6), 4 * F.col("period")))
    ordered = F.array_sort(F.collect_list(F.struct("start", "period", "length")))
    return runs.groupBy("digest").agg(F.transform(ordered, lambda r: F.struct(r["start"].alias("start"), r["length"].alias("length"), r["period"].alias("period"))).alias("runs"))


def collapse(text: Column | str, runs: Column | str) -> Column:
    """The words of a text joined by single spaces, each run cut down to its first period."""

    @F.arrow_udf("string")
    def of(texts: pa.Array, runs: pa.Array) -> pa.Array:
        kept = []
        for text, found in zip(texts.cast(pa.binary()), runs):
            words = (text.as_py() or b"").split()
            for run in found.as_py() or ():
                words[run["start"] + run["period"]:run["start"] + run["length"]] = [None] * (run["length"] - run["period"])
            kept.append(b" ".join(w for w in words if w is not None))
        return pa.array(kept, pa.binary()).cast(pa.string())

    return of(text, runs)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Runs of each text and the text without their repeats: doc_id, runs and collapsed.

    ``docs`` has doc_id and text; every row is returned, whatever its id, and
    only ASCII white space parts words. A text without runs, an empty and a
    null one have an empty array and their words joined by single spaces.
    """
    digest = F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("digest")
    found = stored(runs_of(docs.select(digest, "text")), "runs")
    # runs grow with the documents, so they are never broadcast
    rows = docs.select("doc_id", "text", digest).join(found.hint("merge"), "digest", "left")
    return rows.select("doc_id", F.coalesce("runs", F.array().cast(RUNS)).alias("runs"), collapse("text", "runs").alias("collapsed"))
