"""Language identification by nearest centroid.

A text becomes a normalised TF-IDF vector of its letter n-grams. Each language
has several centroids, found by clustering some of its labelled texts, and a
text takes the language of the centroid with the largest cosine. A text that is
far from every centroid is rejected. How far is judged by labelled texts of
about the same length, as cosines grow with length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.common import bounded_sample, held_out, stored
from tablecraft.sources.tables import table_path

DIMENSIONS = 4096
#: Characters handled at a time; n-grams across such a cut are not counted.
CHUNK = 1 << 20
UNKNOWN = "und"
#: Lengths in characters at which labelled texts are compared with their language.
CUTS = (10, 30, 100, 300, 1000, 3000, 10_000, 30_000)


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Hashed counts of the 1- to 3-grams of a whole text, or None if it has no letter.

    Case is ignored, and a run of other characters counts as one space.
    """
    text, counts = text or "", np.zeros(DIMENSIONS)
    any_letter = False
    for at in range(0, len(text), CHUNK):
        codes = np.frombuffer(text[at:at + CHUNK].lower().encode("utf-32-le", "replace"), np.uint32)
        letters = letter_table()[codes]
        any_letter |= bool(letters.any())
        codes = np.where(letters, codes, np.uint32(32))[letters | np.insert(letters[:-1], 0, True)]
        codes = np.concatenate([[32], codes, [32]]).astype(np.uint32)
        mixed = codes * np.uint32(2654435761)
        for n in (1, 2, 3):
            if n > 1:
                mixed = (mixed[:-1] ^ (mixed[:-1] >> np.uint32(15))) * np.uint32(2246822519) + codes[n - 1:]
            slots = (mixed * np.uint32(3266489917)) >> np.uint32(20)
            counts += np.bincount(slots, minlength=DIMENSIONS)
    return counts if any_letter else None


def vectors(texts: list[str | None], weights: np.ndarray) -> np.ndarray:
    """One normalised TF-IDF row per text; all zero for texts without letters."""
    rows = np.zeros((len(texts), DIMENSIONS), np.float32)
    for row, text in zip(rows, texts):
        counts = ngram_counts(text)
        if counts is not None:
            row[:] = np.log1p(counts) * weights
            row /= max(float(np.linalg.norm(row)), 1e-12)
    return rows


def cluster(rows: np.ndarray, clusters: int, steps: int = 10) -> np.ndarray:
    """Centroids of normalised rows by k-means on the cosine, started from rows far apart."""
    centroids = rows[:1]
    while len(centroids) < min(clusters, len(rows)):
        centroids = np.vstack([centroids, rows[np.argmin((rows @ centroids.T).max(axis=1))]])
    for _ in range(steps):
        nearest = np.argmax(rows @ centroids.T, axis=1)
        sums = np.stack([rows[nearest == k].sum(axis=0) if (nearest == k).any() else c for k, c in enumerate(centroids)])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centroids


def usual_cosines(texts: list[str], weights: np.ndarray, clusters: int) -> tuple[list[float], list[float]]:
    """Filled slots and low cosine (first tenth) of texts cut to each length, NaN where no text is that long.

    The centroids come from every other text, and the rest are compared with them.
    """
    slots, cosines = [np.nan] * len(CUTS), [np.nan] * len(CUTS)
    fitted = vectors(texts[::2], weights)
    fitted = fitted[fitted.any(axis=1)]
    for i, cut in enumerate(CUTS if len(fitted) else ()):
        if not i:
            centroids = cluster(fitted, clusters)
        rows = vectors([t[:cut] for t in texts[1::2] if len(t) >= cut], weights)
        rows = rows[rows.any(axis=1)]
        if len(rows):
            slots[i] = float(np.median((rows > 0).sum(axis=1)))
            cosines[i] = float(np.quantile((rows @ centroids.T).max(axis=1), 0.1))
    return slots, cosines


class LanguageModel:
    """Centroids with their languages, n-gram weights and the least cosine that is accepted.

    ``usual`` holds pairs of filled slots and usual cosine. A text is accepted
    from half the usual cosine of its number of slots on, but never below ``least``.
    """

    def __init__(
        self, languages: list[str], centroids: np.ndarray, weights: np.ndarray, least: float,
        usual: list[tuple[float, float]] = (),
    ):
        self.languages, self.centroids, self.weights, self.least = languages, centroids, weights, least
        self.usual = np.array(sorted(usual) or [(1.0, 0.0)])

    def limits(self, rows: np.ndarray) -> np.ndarray:
        filled = np.log(np.maximum((rows > 0).sum(axis=1), 1))
        return np.maximum(self.least, np.interp(filled, np.log(self.usual[:, 0]), self.usual[:, 1]) / 2)

    def predict(self, texts: list[str | None]) -> pa.StructArray:
        rows = vectors(texts, self.weights)
        cosines = rows @ self.centroids.T if len(self.centroids) else np.zeros((len(rows), 1))
        best, score = cosines.argmax(axis=1), np.clip(cosines.max(axis=1), 0, 1).astype(float)
        known = rows.any(axis=1) & (len(self.languages) > 0)
        names = [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(score), pa.array(known & (score >= self.limits(rows)))],
            ["lang", "score", "accepted"],
        )


def learn_languages(
    docs: DataFrame, sample: int = 500, clusters: int = 4, least: float = 0.1
) -> LanguageModel:
    """Fit on labelled rows (text, lang).

    N-gram weights come from the document counts over all rows. Centroids come
    from at most ``sample`` different texts of each language, clustered by language on
    the executors; only the centroids and usual cosines reach the session. Rows with a null text
    or lang are left out.
    """
    docs = docs.where("text is not null and lang is not null").select("text", "lang", F.xxhash64("text").alias("_key"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, found = 0, np.zeros(DIMENSIONS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                counts = ngram_counts(text.as_py())
                if counts is not None:
                    total, found = total + 1, found + (counts > 0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, DIMENSIONS)), pa.array(np.insert(found, 0, total))], names=["slot", "docs"])

    seen = docs.select("text").mapInArrow(count, "slot long, docs long").groupBy("slot").agg(F.sum("docs")).toPandas()
    by_slot = np.zeros(DIMENSIONS + 1)
    by_slot[seen.iloc[:, 0].to_numpy(int) + 1] = seen.iloc[:, 1].to_numpy(float)
    weights = np.log((1 + by_slot[0]) / (1 + by_slot[1:])) + 1

    def centroids(group: pd.DataFrame) -> pd.DataFrame:
        rows = vectors(group["text"].tolist(), weights)
        rows = rows[rows.any(axis=1)]
        found = cluster(rows, clusters) if len(rows) else rows
        slots, cosines = usual_cosines(group["text"].tolist(), weights, clusters)
        return pd.DataFrame([(group["lang"].iloc[0], c.tolist(), slots, cosines) for c in found], columns=["lang", "centroid", "slots", "cosines"])

    different = stored(docs.select("_key", "lang").distinct(), "labelled-texts")
    chosen = bounded_sample(different, "_key", sample, "lang").select("_key", "lang")
    # at most `sample` texts for each language
    learned = (
        docs.join(F.broadcast(chosen), ["_key", "lang"], "left_semi").dropDuplicates(["_key", "lang"])
        .groupBy("lang").applyInPandas(centroids, "lang string, centroid array<float>, slots array<double>, cosines array<double>")
        .toPandas().sort_values("lang", kind="stable")
    )
    rows = np.array(learned["centroid"].tolist(), np.float32).reshape(-1, DIMENSIONS)
    each = learned.drop_duplicates("lang")
    slots, cosines = (np.array(each[c].tolist(), float).reshape(-1, len(CUTS)) for c in ("slots", "cosines"))
    usual = [
        (float(np.median(s[~np.isnan(s)])), float(c[~np.isnan(c)].min())) for s, c in zip(slots.T, cosines.T) if not np.isnan(s).all()
    ]
    return LanguageModel(learned["lang"].tolist(), rows, weights, least, usual)


def language(text: Column | str, model: LanguageModel) -> Column:
    """Struct of lang, score (cosine, 0 to 1) and accepted for a text column.

    A null text or one without a letter has lang ``und`` and score 0, and is
    not accepted. Other texts always name a language, accepted or not.
    """

    @F.arrow_udf("lang string, score double, accepted boolean")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [model.predict(texts.slice(i, 256).to_pylist()) for i in range(0, len(texts), 256)]
            yield pa.concat_arrays(parts or [model.predict([])])

    return predict(text)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled ones outside the held-out fifth."""
    docs = spark.read.parquet(table_path(root, "documents"))
    model = learn_languages(docs.where(~held_out("doc_id")))
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), language("text", model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted"
    )
