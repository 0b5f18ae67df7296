"""Incremental extraction of statistics documents as their pages land.

Pages of one document may land in different files. Each micro-batch takes the
pages not seen before (a page that lands again is never processed twice),
records what they say about their documents and appends the rows found on
them, with the mark of the layout they came from. Reading the housing table
reduces all rows per document exactly as the batch job does, so the result is
the same however the pages were spread over files and runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearthstat.plans.housing import build_history_merge, page_rows, page_sources, reduce_page_rows
from hearthstat.sources.tables import HOUSING_MEASURES, SCHEMAS
from hearthstat.streaming.common import compact, read_batches, run_available, write_batch

PAGE_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("page_no", T.IntegerType()),
    T.StructField("market", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("ok", T.BooleanType())])
ROW_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("page_no", T.IntegerType()),
    T.StructField("from_table", T.BooleanType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("property_type", T.StringType()), T.StructField("district", T.StringType()),
    *[T.StructField(m, T.DoubleType()) for m in HOUSING_MEASURES]])


def extract_new_pages(spark: SparkSession, landing_dir: str, state_dir: str, checkpoint: str,
                      max_files_per_batch: int = 1) -> None:
    """Process every landed page not processed before."""
    stream = (spark.readStream.schema(SCHEMAS["stats_pages"])
              .option("maxFilesPerTrigger", max_files_per_batch)
              .option("recursiveFileLookup", "true").parquet(landing_dir))

    def process(batch: DataFrame, batch_id: int) -> None:
        done = read_batches(spark, f"{state_dir}/pages", PAGE_SCHEMA).where(F.col("batch_id") < batch_id)
        fresh = (batch.join(done.select("doc_id", "page_no"), ["doc_id", "page_no"], "left_anti")
                 .dropDuplicates(["doc_id", "page_no"]).persist())
        try:
            # Rows first: a page counts as processed once its rows are written.
            write_batch(page_rows(fresh), f"{state_dir}/rows", batch_id)
            write_batch(page_sources(fresh), f"{state_dir}/pages", batch_id)
        finally:
            fresh.unpersist()

    run_available(stream.writeStream.foreachBatch(process), checkpoint)
    compact(spark, f"{state_dir}/rows", ROW_SCHEMA)
    compact(spark, f"{state_dir}/pages", PAGE_SCHEMA)


def processed_documents(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every document seen so far, once, and whether it is usable."""
    return read_batches(spark, f"{state_dir}/pages", PAGE_SCHEMA).groupBy("doc_id").agg(F.bool_and("ok").alias("valid"))


def merged_housing(spark: SparkSession, history: DataFrame, state_dir: str) -> DataFrame:
    """Landed history merged with the rows of every page processed so far."""
    rows = read_batches(spark, f"{state_dir}/rows", ROW_SCHEMA).drop("batch_id")
    sources = read_batches(spark, f"{state_dir}/pages", PAGE_SCHEMA).drop("batch_id")
    return build_history_merge(history, reduce_page_rows(rows, sources))
