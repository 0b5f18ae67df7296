"""Streaming news ingestion: each title is accepted once, at its first relevant occurrence.

Fetches land in fetch order. Each micro-batch parses and cleans its items,
keeps those published no more than 14 days before their own fetch and
relevant to their source, picks the first occurrence of each title within the
batch, and drops titles accepted by any earlier batch. Accepted articles are
appended as the batch's output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearthstat.plans.news import ARTICLE_COLUMNS, LOOKBACK_DAYS, cleaned_items, first_per_title
from hearthstat.sources import feeds
from hearthstat.sources.tables import SCHEMAS
from hearthstat.streaming.common import compact, read_batches, run_available, write_batch

ARTICLE_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("title", T.StringType()), T.StructField("summary", T.StringType()),
    T.StructField("url", T.StringType()), T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("fetch_id", T.LongType()), T.StructField("pos", T.IntegerType()),
])


def accepted_in_batch(fetches: DataFrame, rules: DataFrame) -> DataFrame:
    """Relevant items of one batch of fetches, first occurrence per title, with their order keys."""
    items = cleaned_items(fetches, F.col("fetched_at"))
    cutoff = F.col("fetched_at") - F.expr(f"INTERVAL {LOOKBACK_DAYS} DAYS")
    recent = items.where(F.col("pub_ts") >= cutoff)
    first = first_per_title(feeds.keep_relevant(recent, rules))
    return first.select("source", F.to_date("pub_ts").alias("date"), "title", "summary",
                        F.col("link").alias("url"), "fetched_at", "fetch_id", "pos")


def ingest_news_stream(spark: SparkSession, landing_dir: str, rules: DataFrame, table_dir: str,
                       checkpoint: str, max_files_per_batch: int = 1) -> None:
    """Process every landed file of fetches not yet seen, appending newly accepted articles."""
    stream = (spark.readStream.schema(SCHEMAS["feed_payloads"])
              .option("maxFilesPerTrigger", max_files_per_batch)
              .option("recursiveFileLookup", "true").parquet(landing_dir))
    articles_dir = f"{table_dir}/articles"

    def process(batch: DataFrame, batch_id: int) -> None:
        earlier = read_batches(spark, articles_dir, ARTICLE_SCHEMA).where(F.col("batch_id") < batch_id)
        fresh = accepted_in_batch(batch, rules).join(earlier.select("title"), "title", "left_anti")
        write_batch(fresh.select(*[f.name for f in ARTICLE_SCHEMA.fields]), articles_dir, batch_id)

    run_available(stream.writeStream.foreachBatch(process), checkpoint)
    compact(spark, articles_dir, ARTICLE_SCHEMA)


def accepted_articles(spark: SparkSession, table_dir: str) -> DataFrame:
    """All accepted articles so far, newest first."""
    rows = read_batches(spark, f"{table_dir}/articles", ARTICLE_SCHEMA)
    return rows.select(*ARTICLE_COLUMNS).orderBy(F.col("date").desc(), "title")
