"""Pack tokenised documents into fixed windows with minimum bin slack.

Documents are cut into full windows and a remainder. Which remainders share a
window depends on their lengths alone, and there are fewer lengths than tokens
in a window. So the plan is made on the count of each length: a subset-sum
search over bitsets finds the lengths that fill a window closest to its
capacity, and that pattern is repeated as often as the counts allow. Spark then
ranks the pieces of each length and looks up their place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.common import running_total, stored
from tablecraft.llm.tokens import default_tokenizer, word_encoder
from tablecraft.sources.tables import table_path

WINDOW = 2048
PIECE_SCHEMA = "doc_id {id}, start long, length long, doc_tokens long, ids binary"
PLACE_SCHEMA = "of_length long, first_rank long, last_rank long, each long, first_sequence long, first_offset long"


def fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The multiset of lengths, within ``counts``, whose sum comes closest to ``capacity`` from below.

    Bit s of a bitset says whether some multiset sums to s. A length with n
    copies enters as blocks of 1, 2, 4, ... copies. Walking the bitsets back
    gives the copies used. Long lengths go first, and the search ends once the
    window can be filled exactly.
    """
    mask, reach, steps = (1 << capacity + 1) - 1, 1, []
    for length in sorted((n for n in counts if n <= capacity), reverse=True):
        left, block = min(counts[length], capacity // length), 1
        while left and not reach >> capacity:
            block = min(block, left)
            steps.append((reach, length, block))
            reach |= reach << length * block & mask
            left -= block
            block *= 2
        if reach >> capacity:
            break
    total, used = reach.bit_length() - 1, {}
    for earlier, length, block in reversed(steps):
        if not earlier >> total & 1:
            used[length] = used.get(length, 0) + block
            total -= length * block
    return used


def plan_windows(counts: dict[int, int], window: int = WINDOW) -> list[tuple[dict[int, int], int]]:
    """Patterns of lengths and how many windows each fills, until no length is left.

    A pattern always holds the longest length left, and is used until one of
    its lengths runs short, so the number of patterns depends on the window and
    not on the number of documents.
    """
    counts = {n: c for n, c in counts.items() if c}
    patterns = []
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        pattern = fill({n: c for n, c in counts.items() if c}, window - longest)
        counts[longest] += 1
        pattern[longest] = pattern.get(longest, 0) + 1
        times = min(counts[n] // each for n, each in pattern.items())
        for n, each in pattern.items():
            counts[n] -= each * times
            if not counts[n]:
                del counts[n]
        patterns.append((pattern, times))
    return patterns


def places(patterns: list[tuple[dict[int, int], int]]) -> list[tuple[int, int, int, int, int, int]]:
    """For runs of equally long pieces, by rank: pieces per window, first window and first offset."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for pattern, times in patterns:
        offset = 0
        for n, each in sorted(pattern.items(), reverse=True):
            first = used.get(n, 0)
            used[n] = first + each * times
            rows.append((n, first, used[n] - 1, each, sequence, offset))
            offset += n * each
        sequence += times
    return rows


def cut_pieces(docs: DataFrame, tokenizer: str, end_id: int = 1, window: int = WINDOW, **encoder: int) -> DataFrame:
    """Tokenise documents (doc_id, text), end each with ``end_id`` and cut it into full windows and a remainder.

    ``ids`` holds a piece's token ids as little-endian unsigned 32-bit numbers.
    A null text gives the end id alone. ``encoder`` may set the word encoder's
    cache_words and batch_bytes.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for ids, lengths in word_encoder(tokenizer, **encoder).encode(batch.column("text")):
                ends = np.cumsum(lengths)
                whole = np.insert(ids, ends, end_id).astype("<u4")
                lengths = lengths + 1
                pieces = -(-lengths // window)
                of = np.repeat(np.arange(len(lengths)), pieces)
                start = (np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
                length = np.minimum(window, lengths[of] - start)
                edges = np.concatenate([[0], np.cumsum(length)]) * 4
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").take(pa.array(done + of)),
                    pa.array(start),
                    pa.array(length),
                    pa.array(lengths[of]),
                    pa.Array.from_buffers(pa.binary(), len(of), [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(whole)]),
                ], names=["doc_id", "start", "length", "doc_tokens", "ids"])
                done += len(lengths)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, PIECE_SCHEMA.format(id=kind))


def place_pieces(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Give each piece its ``sequence_id`` and ``offset``, with as little unused room as the lengths allow.

    Needs a ``length`` from 1 to ``window``; other columns pass through.
    """
    numbered = stored(pieces.withColumn("_piece", F.monotonically_increasing_id()), "pieces")
    counts = {n: c for n, c in numbered.groupBy("length").count().collect()}  # at most one row per length
    slots, starts, start = [], {}, 0
    for n in sorted(counts):
        starts[n], start = start, start + counts[n]
    for n, first, last, *rest in places(plan_windows(counts, window)):
        slots.append((n, first + starts[n], last + starts[n], *rest))
    spark = pieces.sparkSession
    # only lengths are ranked; token ids move once, to meet their place
    ranked = running_total(numbered.select("_piece", "length"), ["length", "_piece"], F.lit(1), "_rank")
    turn = F.col("_rank") - F.col("first_rank")
    # the plan's size depends on the window, not on the data
    placed = (
        ranked.join(
            F.broadcast(spark.createDataFrame(slots, PLACE_SCHEMA)),
            (F.col("length") == F.col("of_length")) & F.col("_rank").between(F.col("first_rank"), F.col("last_rank")),
        )
        .withColumn("sequence_id", F.col("first_sequence") + F.floor(turn / F.col("each")))
        .withColumn("offset", F.col("first_offset") + turn % F.col("each") * F.col("length"))
        .select("_piece", "sequence_id", "offset")
    )
    return numbered.join(placed, "_piece").select(*pieces.columns, "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, window: int = WINDOW) -> DataFrame:
    """The pieces of all documents with their token ids and their place in the packed sequences.

    Rows that repeat a doc_id are packed as separate documents. An empty table
    gives an empty result.
    """
    return place_pieces(cut_pieces(docs, tokenizer, end_id, window), window)


def document_packing(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Pack every document into sequences of 2048 tokens; a checksum stands for each piece's ids."""
    docs = spark.read.parquet(table_path(root, "documents"))
    pieces = cut_pieces(docs, tokenizer or default_tokenizer(), cache_words=1_200_000, batch_bytes=16 << 20)
    return place_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
