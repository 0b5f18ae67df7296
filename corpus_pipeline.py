"""The corpus pipeline: from raw documents to packed training sequences.

``STAGES`` lists its steps in order. Each is a function of (spark, docs,
data_dir) that returns what it keeps, in the columns of ``docs``; the last
returns the packed pieces. ``run`` writes every step's result to the shared
folder and reads it back, so a lost executor costs at most one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthstat.llm import contamination, documents, fingerprints, language, packing, personal_data, tokenizers
from hearthstat.session import materialize


def _drop(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Rows of ``docs`` that are not in ``found`` (doc_id, mark); the mark tells texts under a repeated id apart.

    The list is written first: its size is then known, so Spark broadcasts a
    short list and leaves the texts where they are, and shuffles both otherwise.
    """
    dropped = materialize(docs.sparkSession, found.select(F.col("doc_id").alias("_id"), F.col("mark").alias("_mark")).distinct(),
                          "dropped")
    same = docs["doc_id"].eqNullSafe(dropped["_id"]) & (documents.text_mark(docs["text"]) == dropped["_mark"])
    return docs.join(dropped, same, "left_anti")


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language the model accepts; texts without letters and unknown languages go."""
    return docs.where(language.language_of(spark, language.fit(docs))(F.col("text"))["accepted"])


def one_per_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id; a row repeated whole stays once."""
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", documents.text_mark(F.col("text")).alias("mark"))
    found = materialize(spark, fingerprints.near_duplicates(docs.select(key.alias("doc_id"), "text"), shingle=3, bits=2), "groups")
    first = F.col("doc_id") == F.col("component_id")
    kept = _drop(docs, found.where(~first).select("doc_id.*"))
    # Bringing repeated rows together moves all texts, so it is done only for tables that have some.
    unique = found.where(first).groupBy("doc_id").count().where("count > 1").isEmpty()
    return kept if unique else kept.dropDuplicates(["doc_id", "text"])


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in a benchmark."""
    found = contamination.contamination(docs, documents.read(spark, data_dir, "benchmark"))
    return _drop(docs, found.where(contamination.is_contaminated()))


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    clean = docs.withColumn("text", personal_data.redacted(F.col("text")))
    return clean.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else clean


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place of every document in training sequences of 1024 tokens."""
    return packing.pack(docs, tokenizers.default_path())


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_per_group),
    ("contamination", free_of_benchmarks),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = documents.read(spark, data_dir)
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
