"""How the operators read a table of documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_mark(text: Column) -> Column:
    """64-bit hash of the text, which tells apart rows that repeat an id with another text."""
    return F.xxhash64(text)


def keyed(docs: DataFrame, *more: str) -> DataFrame:
    """``doc_id`` and ``text`` with a key (``_id``, ``_copy``) that no two different documents share.

    ``_id`` is the doc_id (null: the largest long) and ``_copy`` the
    ``text_mark``, so rows repeated whole count as one document.
    """
    return docs.select(
        "doc_id", "text", *more, F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("_id"),
        text_mark(F.col("text")).alias("_copy"))


def remainder(doc_id: Column, by: int) -> Column:
    """crc32 of the id as text, modulo ``by``: splits documents the same way on every run."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % by


def bounded_sample(ids: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` distinct ids of ``ids`` (one column), those with the smallest hashes."""
    name = ids.columns[0]
    return ids.where(F.col(name).isNotNull()).distinct().orderBy(F.xxhash64(name), name).limit(rows)
