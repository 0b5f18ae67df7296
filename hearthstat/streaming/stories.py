"""How long news stories run, followed in a stream of feeds that never ends.

A story is an exact title. Its items form a run while each was published at most
14 days after the one before. A batch's items and the runs still open are laid
out in time together, and stretches that touch become one run.

An item is accepted only if it was published in the 14 days before its fetch, or
later. So once fetches have reached a time t, nothing published more than 14 days
before t can still come, and a run that ended more than 28 days before t can't
grow. It is written to the finished runs and forgotten. What a batch has to read
is the open runs alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearthstat.plans.news import LOOKBACK_DAYS, cleaned_items
from hearthstat.sources import feeds
from hearthstat.sources.tables import SCHEMAS
from hearthstat.streaming.common import compact, last_batch, read_batches, run_available, write_batch

GAP_DAYS = 14
TEXTS = T.ArrayType(T.StringType())
RUN_SCHEMA = T.StructType([
    T.StructField("title", T.StringType()), T.StructField("first_pub", T.TimestampNTZType()), T.StructField("last_pub", T.TimestampNTZType()),
    T.StructField("links", TEXTS), T.StructField("carriers", TEXTS)])


def accepted_items(fetches: DataFrame, rules: DataFrame) -> DataFrame:
    """Every recent and relevant item, as a run of its own."""
    items = cleaned_items(fetches, F.col("fetched_at"))
    recent = items.where(F.col("pub_ts") >= F.col("fetched_at") - F.expr(f"INTERVAL {LOOKBACK_DAYS} DAYS"))
    return feeds.keep_relevant(recent, rules).select(
        "title", F.col("pub_ts").alias("first_pub"), F.col("pub_ts").alias("last_pub"), F.array("link").alias("links"),
        F.array("source").alias("carriers"))


def joined_runs(runs: DataFrame) -> DataFrame:
    """Runs of one title that lie at most ``GAP_DAYS`` apart, made into one."""
    in_time = Window.partitionBy("title").orderBy("first_pub", "last_pub")
    reached = F.max("last_pub").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first_pub") > reached + F.expr(f"INTERVAL {GAP_DAYS} DAYS"), F.lit(True)).cast("int")
    numbered = runs.withColumn("begins", begins).withColumn("run", F.sum("begins").over(in_time))
    together = lambda c: F.array_compact(F.array_distinct(F.flatten(F.collect_set(c)))).alias(c)
    return numbered.groupBy("title", "run").agg(F.min("first_pub").alias("first_pub"), F.max("last_pub").alias("last_pub"),
                                                together("links"), together("carriers")).drop("run")


def follow_stories(spark: SparkSession, landing_dir: str, rules: DataFrame, table_dir: str, checkpoint: str,
                   max_files_per_batch: int = 1) -> None:
    """Process every landed file of fetches not yet seen. Files must land in the order of their fetches."""
    stream = (spark.readStream.schema(SCHEMAS["feed_payloads"]).option("maxFilesPerTrigger", max_files_per_batch)
              .option("recursiveFileLookup", "true").parquet(landing_dir))

    def process(batch: DataFrame, batch_id: int) -> None:
        now = batch.agg(F.max("fetched_at")).first()[0]
        runs = joined_runs(open_runs(spark, table_dir, batch_id).unionByName(accepted_items(batch, rules))).persist()
        may_grow = F.lit(now is None)
        if now is not None:
            may_grow = F.col("last_pub") >= F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz") - F.expr(f"INTERVAL {LOOKBACK_DAYS + GAP_DAYS} DAYS")
        write_batch(runs.where(~may_grow), f"{table_dir}/finished", batch_id)
        write_batch(runs.where(may_grow), f"{table_dir}/open", batch_id)
        runs.unpersist()

    run_available(stream.writeStream.foreachBatch(process), checkpoint)
    compact(spark, f"{table_dir}/finished", RUN_SCHEMA)


def open_runs(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame:
    """Runs that could still grow after the last batch, or after the last one before batch ``before``."""
    folder = f"{table_dir}/open"
    last = last_batch(spark, folder) if before is None else before - 1
    if last is None or last < 0:
        return spark.createDataFrame([], RUN_SCHEMA)
    return spark.read.schema(RUN_SCHEMA).parquet(f"{folder}/batch_id={last}")


def story_runs(spark: SparkSession, table_dir: str) -> DataFrame:
    """All runs so far, those still open included."""
    runs = read_batches(spark, f"{table_dir}/finished", RUN_SCHEMA).drop("batch_id").unionByName(open_runs(spark, table_dir))
    return runs.select("title", "first_pub", "last_pub", F.size("links").cast("long").alias("articles"),
                       F.size("carriers").cast("long").alias("sources"))
