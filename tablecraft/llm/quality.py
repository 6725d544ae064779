"""Text quality by a generalised additive model with pairwise interactions.

The score is a sum of lookup tables over binned text features, one table per
feature and one per chosen pair of features, put through the logistic function.
The tables are learned by boosting shallow trees on one feature after another,
round by round, then on the pairs that explain most of what is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.common import bounded_sample, held_out
from tablecraft.sources.tables import table_path

FEATURES = [
    "log_bytes", "letters", "capitals", "digits", "spaces", "stops", "symbols", "exclamations", "pipes", "other_bytes",
    "entropy", "word_length", "different_words", "line_length", "different_lines", "most_common_byte",
]


def text_features(text: str | None) -> np.ndarray:
    """Shares and lengths that describe a whole text; an empty or null one gives zeros."""
    raw = (text or "").encode("utf-8", "replace")
    out = np.zeros(len(FEATURES))
    if not raw:
        return out
    n = len(raw)
    share = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) / n
    capitals, other, digits = share[65:91].sum(), share[128:].sum(), share[48:58].sum()
    letters = capitals + share[97:123].sum() + other
    spaces = share[32] + share[9:14].sum()
    stops = share[[44, 46, 59, 58, 63, 39, 34, 45]].sum()
    some = share[share > 0]
    words, lines = raw.split(), raw.split(b"\n")
    return np.array([
        np.log1p(n), letters, capitals, digits, spaces, stops, 1 - letters - digits - spaces - stops, share[33], share[124],
        other, -(some * np.log(some)).sum(), n / (len(words) + 1), len(set(words)) / max(1, len(words)),
        np.log1p(n / len(lines)), len(set(lines)) / len(lines), some.max(),
    ])


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + 1)


def _tree(g: np.ndarray, h: np.ndarray, depth: int) -> np.ndarray:
    """Leaf values per bin of a tree that cuts a row of bins at most ``depth`` times on each way down."""
    if depth and len(g) > 1:
        left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        gains = _gain(left_g, left_h) + _gain(g.sum() - left_g, h.sum() - left_h)
        cut = int(gains.argmax()) + 1
        if gains[cut - 1] > _gain(g.sum(), h.sum()) + 1e-9:
            return np.concatenate([_tree(g[:cut], h[:cut], depth - 1), _tree(g[cut:], h[cut:], depth - 1)])
    return np.full(len(g), g.sum() / (h.sum() + 1))


def _best_cross(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """The two cuts, one on each feature, whose four quarters gain most, and their values per cell."""
    def quarters(x: np.ndarray) -> np.ndarray:
        low = x.cumsum(0).cumsum(1)
        a, row, column = low[:-1, :-1], low[:-1, -1:], low[-1:, :-1]
        return np.stack([a, row - a, column - a, low[-1, -1] - row - column + a])

    qg, qh = quarters(g), quarters(h)
    gains = _gain(qg, qh).sum(axis=0)
    i, j = np.unravel_index(gains.argmax(), gains.shape)
    values, cells = qg[:, i, j] / (qh[:, i, j] + 1), np.empty(g.shape)
    cells[:i + 1, :j + 1], cells[:i + 1, j + 1:], cells[i + 1:, :j + 1], cells[i + 1:, j + 1:] = values
    return float(gains[i, j] - _gain(g.sum(), h.sum())), cells


class AdditiveModel:
    """Bin edges and tables; each score is a sum of table entries."""

    def __init__(self, edges: list[np.ndarray], pair_edges: list[np.ndarray], start: float):
        self.edges, self.pair_edges, self.start = edges, pair_edges, start
        self.tables = [np.zeros(len(e) + 1) for e in edges]
        self.pairs: dict[tuple[int, int], np.ndarray] = {}

    @staticmethod
    def bins(x: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
        return [np.searchsorted(e, x[:, f], side="right") for f, e in enumerate(edges)]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for rows of features."""
        one, two = self.bins(x, self.edges), self.bins(x, self.pair_edges)
        total = self.start + sum(t[b] for t, b in zip(self.tables, one))
        for (i, j), table in self.pairs.items():
            total = total + table[two[i], two[j]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_additive(
    x: np.ndarray, y: np.ndarray, rounds: int = 150, rate: float = 0.1, bins: int = 64, pairs: int = 6, pair_bins: int = 12
) -> AdditiveModel:
    """Learn the tables from feature rows and 0/1 labels. Without rows, every score is 0.5."""
    if not len(y):
        return AdditiveModel([np.zeros(0)] * len(FEATURES), [np.zeros(0)] * len(FEATURES), 0.0)
    cuts = lambda n: [np.unique(np.quantile(c, np.linspace(0, 1, n + 1)[1:-1])) for c in x.T]
    mean = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    model = AdditiveModel(cuts(bins), cuts(pair_bins), float(np.log(mean / (1 - mean))))
    one, two = model.bins(x, model.edges), model.bins(x, model.pair_edges)
    total = np.full(len(y), model.start)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for b, table in zip(one, model.tables):
            g, h = slopes()
            step = rate * _tree(np.bincount(b, g, len(table)), np.bincount(b, h, len(table)), 2)
            table += step
            total += step[b]

    sizes = [len(e) + 1 for e in model.pair_edges]

    def cross(i: int, j: int) -> tuple[float, np.ndarray]:
        cell, n = two[i] * sizes[j] + two[j], sizes[i] * sizes[j]
        g, h = slopes()
        return _best_cross(np.bincount(cell, g, n).reshape(sizes[i], -1), np.bincount(cell, h, n).reshape(sizes[i], -1))

    able = [f for f, n in enumerate(sizes) if n > 1]
    chosen = sorted(combinations(able, 2), key=lambda p: -cross(*p)[0])[:pairs]
    for _ in range(rounds // 3):
        for i, j in chosen:
            step = rate * cross(i, j)[1]
            model.pairs[i, j] = model.pairs.get((i, j), 0) + step
            total += step[two[i], two[j]]
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = 10_000) -> AdditiveModel:
    """Fit on documents (doc_id, text) with a label (doc_id, quality).

    At most ``sample`` labels of each class are used, chosen by a hash of the
    id and weighted back by the model's start value, so scores keep the
    classes' true shares. Null labels and ids are left out.
    """
    known = labels.where("quality is not null and doc_id is not null").select("doc_id", F.col("quality").cast("int").alias("quality"))
    counts = {int(q > 0): n for q, n in known.groupBy("quality").count().collect()}
    chosen = bounded_sample(known, "doc_id", sample, "quality")

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([text_features(t.as_py()) for t in texts], pa.list_(pa.float64()))

    # at most `sample` ids of each class
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", features("text").alias("x")).toPandas()
    x, y = np.array(rows["x"].tolist()).reshape(-1, len(FEATURES)), (rows["quality"].to_numpy() > 0).astype(float)
    model = fit_additive(x, y)
    taken = {k: float((y == k).sum()) for k in (0, 1)}
    if all(taken.values()) and len(counts) == 2:
        model.start += float(np.log(counts[1] / taken[1]) - np.log(counts[0] / taken[0]))
    return model


def quality_score(text: Column | str, model: AdditiveModel) -> Column:
    """Probability from 0 to 1 that a whole text is of good quality; null counts as empty."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = np.array([text_features(t.as_py()) for t in texts]).reshape(-1, len(FEATURES))
            yield pa.array(model.score(rows))

    return score(text)


def document_quality(spark: SparkSession, root: str, least: float = 0.3) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out fifth."""
    docs = spark.read.parquet(table_path(root, "documents"))
    labels = spark.read.parquet(table_path(root, "labels"))
    model = learn_quality(docs, labels.where(~held_out("doc_id")))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= least).cast("int"))
