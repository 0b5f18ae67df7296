"""Token counts with a cache keyed by content and tokenizer.

Texts are known by the SHA-256 of their bytes, tokenizers by that of their file.
Counts already in the cache are joined; only distinct texts that are missing
are encoded, once each, and appended to it. A changed tokenizer file has a new
digest, so it never meets old counts.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthstat.llm import documents, tokenizers
from hearthstat.session import materialize, read_if_exists, run_scoped_path, ship_package

CACHE = "digest string, n_tokens long, tokenizer string"


def count_tokens(docs: DataFrame, tokenizer: str, cache: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every document, encoding only texts that ``cache`` lacks.

    ``tokenizer`` is a file that every executor can read, ``cache`` a shared
    folder. Null texts count as empty: no bytes and whatever the tokenizer
    gives for an empty text. Repeated rows get repeated results.
    """
    spark = docs.sparkSession
    ship_package(spark)
    version = tokenizers.version(tokenizer)
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", text.alias("text"), F.sha2(text.cast("binary"), 256).alias("digest"))
    sizes = materialize(spark, texts.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes")),
                        "text-digests")

    def known() -> DataFrame:
        stored = read_if_exists(spark, cache, CACHE)
        stored = spark.createDataFrame([], CACHE) if stored is None else stored
        # Two jobs may have stored the same text at the same time.
        return stored.where(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    def encode(batches):
        ids = tokenizers.encoder(tokenizer)
        for batch in batches:
            counts = [len(ids(t)) for t in batch["text"].to_pylist()]
            yield pa.record_batch([batch["digest"], pa.array(counts, pa.int64())], ["digest", "n_tokens"])

    # One document stands for each missing text. Their list is written first: if it is short, Spark broadcasts it.
    missing = materialize(spark, sizes.groupBy("digest").agg(F.min("doc_id").alias("one")).join(known(), "digest", "left_anti"),
                          "missing-texts")
    chosen = (texts["digest"] == missing["digest"]) & texts["doc_id"].eqNullSafe(missing["one"])
    (texts.join(missing, chosen, "left_semi").select("digest", "text").mapInArrow(encode, "digest string, n_tokens long")
     .dropDuplicates(["digest"]).withColumn("tokenizer", F.lit(version))
     .write.mode("append").partitionBy("tokenizer").parquet(cache))
    # Written first, so that both sides of the last join are plain shuffles and Spark can split a text with many copies.
    return sizes.join(materialize(spark, known(), "known-counts"), "digest").select("doc_id", "n_bytes", "n_tokens")


def token_counts(spark: SparkSession, data_dir: str, tokenizer: str | None = None, cache: str | None = None,
                 limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than ``limit`` tokens.

    ``cache`` is a shared folder that keeps counts from run to run; without one,
    the run starts an empty cache of its own.
    """
    counted = count_tokens(documents.read(spark, data_dir), tokenizer or tokenizers.default_path(),
                           cache or run_scoped_path(spark, "token-counts"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
