"""The corpus pipeline, stage by stage, on stored documents and on made-up rows with missing ids."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from pyspark.sql import functions as F

from tablecraft.sources.tables import table_path


def test_mixing_meets_targets_without_ids(spark):
    """Half of the made-up documents have no id, and some rows repeat."""
    rows = [(i if i % 2 else None, f"w{i // 3} x y z", f"s{i % 3}", "clash") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, file_path string")
    mixed = corpus_pipeline.mix_to_weights(spark, docs, "")
    assert mixed.columns == docs.columns
    # 1.5 times all words by weights 5, 2 and 1; the first source stops at twice its size
    words = dict(mixed.groupBy("source").agg(F.sum(F.size(F.split("text", " ")))).collect())
    assert all(abs(words[s] - target) <= 4 for s, target in {"s0": 8000, "s1": 6666.7, "s2": 3333.3}.items())
    had, has = Counter(rows), Counter(map(tuple, mixed.collect()))
    assert all(n <= 2 * had[row] for row, n in has.items())


def test_whole_pipeline_packs_what_its_stages_keep(spark, sf0001):
    docs = spark.read.parquet(table_path(sf0001, "documents"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, docs, sf0001), f"test-{name}")
        assert kept.columns == docs.columns and kept.count() > 0
        if name != "mixing":
            assert kept.exceptAll(docs).count() == 0
        docs = kept
    packed = corpus_pipeline.run(spark, sf0001)
    ends = packed.where("start + length = doc_tokens").groupBy("doc_id").count()
    assert sorted(ends.collect()) == sorted(docs.groupBy("doc_id").count().collect())
    fill = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert fill.where("n <> end or n > 2048").count() == 0
