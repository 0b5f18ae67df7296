"""Shared pieces of the incremental jobs.

Every stream writes each micro-batch into its own ``batch_id=N`` folder with
overwrite mode: when a query restarts from its checkpoint and replays a batch,
the replay replaces that batch's output instead of adding to it, so the sink
is exactly-once. The current state of a maintained table is read by keeping,
per key, the row of the highest batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_batch(df: DataFrame, folder: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch's output idempotently; readers can skip folders of ``partition_by`` values they don't need."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{folder}/batch_id={batch_id}")


def _finished(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Numbers of the completely written folders ``<folder>/<prefix><number>``."""
    sc = spark.sparkContext
    pattern = sc._jvm.org.apache.hadoop.fs.Path(f"{folder}/{prefix}*/_SUCCESS")
    found = pattern.getFileSystem(sc._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return [int(f.getPath().getParent().getName()[len(prefix):]) for f in found]


def last_batch(spark: SparkSession, folder: str) -> int | None:
    """The latest batch written to ``folder``, whether or not it holds rows."""
    return max(_finished(spark, folder, "batch_id="), default=None)


def _compacted(spark: SparkSession, folder: str) -> tuple[str, int] | None:
    """The newest compacted copy of a folder of batches and the last batch it holds."""
    last = max(_finished(spark, f"{folder}-compacted", "upto-"), default=None)
    return None if last is None else (f"{folder}-compacted/upto-{last}", last)


def read_batches(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """All batches written so far (with their ``batch_id``), or an empty frame before the first.

    Batches up to the last compaction are read from its few files, only later
    ones from their own folders.
    """
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType(), True)])
    try:
        rows = spark.read.schema(full).parquet(folder)
    except Exception as err:  # nothing written yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], full)
        raise
    done = _compacted(spark, folder)
    if done is None:
        return rows
    return spark.read.schema(full).parquet(done[0]).unionByName(rows.where(F.col("batch_id") > done[1]))


def compact(spark: SparkSession, folder: str, schema: T.StructType, least: int = 20, partition_by: Sequence[str] = ()) -> None:
    """Copy all batches into few files once ``least`` have been added since the last time.

    Call it between runs: finished batches are never replayed, so the copy stays
    true. Batch folders are left where they are.
    """
    rows = read_batches(spark, folder, schema)
    last = rows.agg(F.max("batch_id")).first()[0]
    done = _compacted(spark, folder)
    if last is not None and last - (done[1] if done else -1) >= least:
        spread = rows.repartition(*partition_by) if partition_by else rows.repartition(F.col("batch_id") % 8)
        spread.write.partitionBy(*partition_by).parquet(f"{folder}-compacted/upto-{last}")


def latest_per_key(changes: DataFrame, key: list[str]) -> DataFrame:
    """The row of the highest batch per key (a maintained table from its change batches)."""
    payload = [c for c in changes.columns if c not in key and c != "batch_id"]
    picked = changes.groupBy(*key).agg(F.max_by(F.struct(*payload), F.col("batch_id")).alias("_r"))
    return picked.select(*key, *[F.col(f"_r.{c}").alias(c) for c in payload])


def run_available(stream_writer, checkpoint: str):
    """Start a query that processes everything landed so far, then stops; wait for it."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
