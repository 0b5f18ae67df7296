"""Maintained ticker closes from a stream of fetched closes.

The stream is aggregated by (ticker, trade_date) with the same rule as the
batch cleaner -- the non-null close of the latest fetch, ties to the greater
close -- so restatements and rows fetched months late replace earlier values
whatever order they arrive in. Streaming state holds one entry per key, and
update mode emits only the keys a batch touched; those are written as that
batch's changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearthstat.operators.series import latest_by
from hearthstat.sources.tables import SCHEMAS
from hearthstat.streaming.common import compact, latest_per_key, read_batches, run_available, write_batch

CLOSE_SCHEMA = T.StructType([T.StructField("ticker", T.StringType()), T.StructField("trade_date", T.DateType()),
                             T.StructField("close", T.DoubleType())])


def maintain_closes(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint: str,
                    max_files_per_batch: int = 1) -> None:
    """Process every landed file of fetched closes not yet seen, upserting the closes table."""
    stream = (spark.readStream.schema(SCHEMAS["ticker_closes"])
              .option("maxFilesPerTrigger", max_files_per_batch)
              .option("recursiveFileLookup", "true").parquet(landing_dir))
    latest = stream.groupBy("ticker", "trade_date").agg(
        latest_by(F.col("close"), F.col("fetched_at")).alias("close"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("ticker", "trade_date", "close"), f"{table_dir}/changes", batch_id)

    run_available(latest.writeStream.outputMode("update").foreachBatch(upsert), checkpoint)
    compact(spark, f"{table_dir}/changes", CLOSE_SCHEMA)


def current_closes(spark: SparkSession, table_dir: str) -> DataFrame:
    """The closes table: one row per (ticker, trade_date) as of the last processed batch."""
    return latest_per_key(read_batches(spark, f"{table_dir}/changes", CLOSE_SCHEMA), ["ticker", "trade_date"])
