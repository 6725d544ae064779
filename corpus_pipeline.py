"""Corpus pipeline: from raw documents to packed training sequences.

Good documents in a known language, without near-duplicates, are mixed to the
target weights of their sources and packed. Each stage reads what the one
before has written.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.common import held_out, stored
from tablecraft.llm.language import language, learn_languages
from tablecraft.llm.mixing import mix_sources
from tablecraft.llm.packing import pack_documents
from tablecraft.llm.quality import learn_quality, quality_score
from tablecraft.llm.simhash import near_duplicates
from tablecraft.llm.tokens import default_tokenizer
from tablecraft.sources.tables import table_path

#: Column that tells rows apart while a stage works on them.
PLACE = "_place_of_row"


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose quality score is below 0.3. Null and empty texts are scored like others."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    model = learn_quality(docs, labels.where(~held_out("doc_id")))
    return docs.where(quality_score("text", model) >= 0.3)


def keep_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those far from every known language."""
    return docs.where(language("text", learn_languages(docs.where(~held_out("doc_id"))))["accepted"])


def with_place(docs: DataFrame) -> DataFrame:
    """Add the stored file and row of each document, which tell rows apart also where ids are missing or repeated."""
    place = F.struct("_metadata.file_path", "_metadata.row_index").alias(PLACE)
    try:
        return docs.select("*", place)
    except AnalysisException:  # not read from files
        return stored(docs, "documents").select("*", place)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: that with the smallest id, and of several the first stored."""
    placed = with_place(docs)
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.col(PLACE).alias("place"))
    rows = near_duplicates(placed.select(order.alias("doc_id"), "text"))
    copies = rows.where("doc_id <> component_id").select(F.col("doc_id.place").alias(PLACE))
    return placed.join(copies, PLACE, "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out rows so that sources reach their target weights. Empty texts stay or go like any other."""
    placed = with_place(docs)
    mixed = mix_sources(placed, weights=[5.0, 2.0, 1.0], row=F.col(PLACE)).where("copies > 0")
    copies = mixed.select(F.col("row").alias(PLACE), F.explode(F.sequence(F.lit(1), "copies")).alias("_copy"))
    return placed.join(copies, PLACE).select(*docs.columns)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every piece and its place in sequences of 2048 tokens. A null or empty text gives its end token."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality", keep_good_text),
    ("language", keep_known_language),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("mixing", mix_to_weights),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``. An empty table gives an empty result."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
