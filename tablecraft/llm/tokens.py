"""Token counts and token ids of whole texts with a public tokenizer file.

Texts reach Python in Arrow batches. A batch is cut at single spaces, which a
byte-level BPE never merges across, and each different word is encoded once by
the tokenizer library. What is already encoded stays in a cache of the Python
worker, bounded in words and characters, so repeated words cost a lookup. Texts
with very long words, such as those in scripts without spaces, are cut at safe
places and encoded without the cache. Only token counts leave :func:`token_count`.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.sources.tables import table_path

#: Bytes of text that one library call or one round of word lookups takes.
BATCH_BYTES = 4 << 20
PIECE_CHARS = 1 << 16
#: Words, and characters in them, that a worker remembers before it drops all but the latest.
CACHE_WORDS, CACHE_CHARS = 700_000, 32 << 20
#: Bytes of the longest word worth remembering.
WORD_BYTES = 256
#: Stands between words that are encoded together.
MARK = "\x01"

#: A space with white space on both sides; its neighbours share one token, so such texts are not cut there.
INNER_SPACE = re.compile(r"\s (?:\s|\Z)")
#: White space after another character: a byte-level BPE starts a new token there.
SAFE_CUT = re.compile(r"(?<=\S)\s")
#: Punctuation that ends a run of letters or digits, where such a tokenizer starts a new token too.
STOPS = ",.;:!?،؛؟।、。，！？；："


def default_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def split_long(text: str, size: int = PIECE_CHARS, safe_cut: re.Pattern = SAFE_CUT) -> list[str]:
    """Cut a text into pieces of about ``size`` characters whose tokens add up to those of the whole text."""
    pieces, start = [], 0
    while len(text) - start > size:
        cut = safe_cut.search(text, start + size)
        if not cut:
            break
        pieces.append(text[start:cut.start()])
        start = cut.start()
    return [*pieces, text[start:]]


class WordEncoder:
    """Encodes batches of texts with a ``tokenizers`` file, each different word once.

    Special strings inside a text follow the library's default. Tokenizers
    other than plain byte-level BPE get each text whole.
    """

    def __init__(self, path: str, cache_words: int = CACHE_WORDS, batch_bytes: int = BATCH_BYTES):
        self.cache_words, self.batch_bytes = cache_words, batch_bytes
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        before = repr(self.tokenizer.pre_tokenizer)
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.by_word = (
            self.tokenizer.normalizer is None
            and before.startswith("ByteLevel(") and "add_prefix_space=False" in before and "use_regex=True" in before
            and not any(re.search(r"\s", t.content) or t.lstrip or t.rstrip for t in added)
        )
        # no cut may fall inside a special string
        stops = "".join(c for c in STOPS if not any(c in t.content for t in added))
        self.safe_cut = re.compile(rf"{SAFE_CUT.pattern}|(?<=[^\W_\U00010000-\U0010FFFF])[{re.escape(stops)}]") if stops else SAFE_CUT
        self.mark = self.tokenizer.encode(f" {MARK}", add_special_tokens=False).ids
        self.forget()

    def forget(self) -> None:
        self.known: tuple[dict[str, int], dict[str, int]] = ({}, {})
        self.recent: list[list[str]] = [[], []]
        self.ids = np.zeros(1 << 20, np.uint32)
        self.starts = np.zeros(1 << 16, np.int64)
        self.words = self.chars = 0

    def _store(self, ids: np.ndarray, lengths: np.ndarray) -> range:
        """Append the ids of some words and return their numbers."""
        at, n = self.starts[self.words], len(lengths)
        while at + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while self.words + n >= len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
        self.ids[at:at + len(ids)] = ids
        self.starts[self.words + 1:self.words + n + 1] = at + np.cumsum(lengths)
        self.words += n
        return range(self.words - n, self.words)

    def _look_up(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Joined ids and lengths of stored words."""
        begins, lengths = self.starts[numbers], self.starts[numbers + 1] - self.starts[numbers]
        ends = np.cumsum(lengths)
        return self.ids[np.repeat(begins - ends + lengths, lengths) + np.arange(lengths.sum())], lengths

    def _keep_recent(self) -> None:
        """Forget all words but those of the last texts, which hold the common ones."""
        recent = self.recent
        found = [self._look_up(self._numbers(words, spaced)) for spaced, words in zip((False, True), recent)]
        self.forget()
        for known, words, stored in zip(self.known, recent, found):
            known.update(zip(words, self._store(*stored)))
            self.chars += sum(map(len, words))

    def _whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and lengths of texts that are encoded as they are."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for ids in found for i in ids), np.uint32, int(lengths.sum())), lengths

    def _numbers(self, words: list[str], spaced: bool) -> np.ndarray:
        """The stored number of each word, after encoding those not seen before.

        Unseen words are encoded as one running text with a mark between them,
        which costs far less than a call for each.
        """
        known = self.known[spaced]
        numbers = np.fromiter(map(known.get, words, repeat(-1)), np.int64, len(words))
        unseen = np.flatnonzero(numbers < 0)
        new = [words[i] for i in unseen]
        self.chars += sum(map(len, new))
        joined = [w for w in new if MARK not in w] if spaced else []
        for i in range(0, len(joined), 4096):
            part = joined[i:i + 4096]
            ids = np.array(self.tokenizer.encode_batch_fast([" " + f" {MARK} ".join(part) + f" {MARK}"], add_special_tokens=False)[0].ids, np.uint32)
            ends = np.flatnonzero(ids == self.mark[-1]) + 1
            keep = np.ones(len(ids), bool)
            for back in range(1, len(self.mark) + 1):
                keep[ends - back] = False
            known.update(zip(part, self._store(ids[keep], np.diff(ends, prepend=0) - len(self.mark))))
        rest = [w for w in new if w not in known] if len(joined) < len(new) else []
        if rest:
            known.update(zip(rest, self._store(*self._whole([" " * spaced + w for w in rest]))))
        numbers[unseen] = [known[w] for w in new]
        return numbers

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self.words > self.cache_words or self.chars > CACHE_CHARS:
            self._keep_recent()
        parts = pc.split_pattern(texts, " ")
        edges = parts.offsets.to_numpy() - parts.offsets[0].as_py()
        words = parts.flatten().dictionary_encode()
        code = words.indices.to_numpy()
        first = np.zeros(len(code), bool)
        first[edges[:-1]] = True
        different = words.dictionary.to_pylist()
        number = np.zeros((2, len(different)), np.int64)
        for spaced in (False, True):
            used = np.unique(code[first != spaced])
            self.recent[spaced] = [different[i] for i in used]
            number[int(spaced), used] = self._numbers(self.recent[spaced], spaced)
        ids, lengths = self._look_up(np.where(first, number[0][code], number[1][code]))
        return ids, np.diff(np.concatenate([[0], np.cumsum(lengths)])[edges])

    def _in_pieces(self, text: str) -> np.ndarray:
        """Ids of one text, a few pieces at a time, as the library needs far more room for a token than its id."""
        pieces = split_long(text, safe_cut=self.safe_cut) if self.by_word else [text]
        step = max(1, BATCH_BYTES // PIECE_CHARS // 4)
        return np.concatenate([self._whole(pieces[i:i + step])[0] for i in range(0, len(pieces), step)])

    def _without_cache(self, texts: pa.Array) -> np.ndarray:
        """Which texts are not encoded word by word: those with inner spaces or with a word too long to remember."""
        if not self.by_word:
            return np.ones(len(texts), bool)
        parts = pc.split_pattern(texts, " ")
        starts = parts.offsets.to_numpy()[:-1] - parts.offsets[0].as_py()
        longest = np.maximum.reduceat(pc.binary_length(parts.flatten()).to_numpy(), starts)
        return (longest > WORD_BYTES) | np.fromiter((bool(INNER_SPACE.search(t)) for t in texts.to_pylist()), bool, len(texts))

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the joined ids and the number of ids per text, in order, for runs of texts of bounded bytes.

        A null text counts as empty.
        """
        texts = pc.fill_null(texts, "")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(texts):
            stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + self.batch_bytes)))
            run = texts.slice(start, stop - start)
            start = stop
            odd = self._without_cache(run)
            edges = [0, *(np.flatnonzero(odd[1:] | odd[:-1]) + 1), len(run)]
            for first, end in zip(edges, edges[1:]):
                if odd[first]:
                    ids = self._in_pieces(run[first].as_py())
                    yield ids, np.array([len(ids)])
                else:
                    yield self._by_word(run.slice(first, end - first))


@lru_cache(maxsize=2)
def word_encoder(path: str, cache_words: int = CACHE_WORDS, batch_bytes: int = BATCH_BYTES) -> WordEncoder:
    """One encoder per Python worker and file. A larger cache and batch take more memory and less time."""
    return WordEncoder(path, cache_words, batch_bytes)


@lru_cache(maxsize=2)
def sentence_encoder(path: str):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=path)


def count_batch(texts: pa.Array, path: str) -> pa.Array:
    """Token counts of an Arrow array of texts."""
    if path.endswith(".model"):
        encoder = sentence_encoder(path)
        return pa.array([len(encoder.encode(t or "")) for t in texts.to_pylist()], pa.int64())
    return pa.array(np.concatenate([np.zeros(0, np.int64), *(n for _, n in word_encoder(path).encode(texts))]), pa.int64())


def token_count(text: Column | str, tokenizer: str) -> Column:
    """Number of tokens of each whole text, without begin, end or padding tokens.

    ``tokenizer`` is a file readable on every machine: ``.json`` for the
    tokenizers library, ``.model`` for sentencepiece. A null or empty text has
    0 tokens.
    """

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield count_batch(texts, tokenizer)

    return count(text)


def document_token_counts(
    spark: SparkSession, root: str, tokenizer: str | None = None, limit: int = 1024
) -> DataFrame:
    """UTF-8 bytes and tokens of every document, and whether it has over ``limit`` tokens."""
    docs = spark.read.parquet(table_path(root, "documents"))
    counted = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        token_count("text", tokenizer or default_tokenizer()).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
