"""Average assessed values kept current while parcel rows keep arriving.

For every parcel and roll year, the row loaded last counts. Each batch finds, for
its own parcels only, what they counted for until now, takes that out of its
group and puts the new value in. Groups keep sums and counts, so a load of one
year rescans neither the other years nor the parcels that it doesn't name:
stored parcel rows lie in a folder per roll year, and only the years of the batch
are read.

Sums are kept as decimals, so adding and taking out in any order ends in the same total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearthstat.plans.assessments import MIN_ASSESSED_VALUE, RESIDENTIAL_CLASS
from hearthstat.sources.tables import SCHEMAS
from hearthstat.streaming.common import compact, latest_per_key, read_batches, run_available, write_batch

COMMUNITY = ["market", "roll_year", "comm_code", "comm_name"]
MARKET = ["market", "roll_year"]

PLACE = [T.StructField("market", T.StringType()), T.StructField("roll_year", T.IntegerType()),
         T.StructField("comm_code", T.StringType()), T.StructField("comm_name", T.StringType())]
VALUE = T.StructField("value", T.DecimalType(38, 6))
# ``value`` is null where the row counts for nothing.
PARCEL_SCHEMA = T.StructType([T.StructField("parcel_id", T.LongType()), T.StructField("loaded_at", T.TimestampNTZType()), *PLACE, VALUE])
TOTALS = [T.StructField("total", T.DecimalType(38, 6)), T.StructField("parcels", T.LongType())]
GROUP_SCHEMAS = {"communities": T.StructType([*PLACE, *TOTALS]), "markets": T.StructType([*PLACE[:2], *TOTALS])}
GROUP_KEYS = {"communities": COMMUNITY, "markets": MARKET}


def latest_rows_of(parcels: DataFrame) -> DataFrame:
    """The row loaded last for every parcel and roll year, with its value if it qualifies."""
    counts = (F.col("assessment_class") == RESIDENTIAL_CLASS) & (F.col("re_assessed_value") > MIN_ASSESSED_VALUE)
    rows = parcels.withColumn("value", F.when(counts, F.col("re_assessed_value")).cast(VALUE.dataType))
    return _latest(rows)


def _latest(rows: DataFrame) -> DataFrame:
    payload = F.struct("loaded_at", "market", "comm_code", "comm_name", "value")
    return rows.groupBy("parcel_id", "roll_year").agg(F.max_by(payload, F.col("loaded_at")).alias("r")).select(
        "parcel_id", "roll_year", "r.*")


def changes(arrived: DataFrame, known: DataFrame) -> DataFrame:
    """What newly loaded rows put into groups, and what the rows that they replace take out: (place, total, parcels)."""
    key = ["parcel_id", "roll_year"]
    before = known.select(*key, F.struct("loaded_at", "market", "comm_code", "comm_name", "value").alias("old"))
    newer = arrived.join(before, key, "left").where(F.col("old").isNull() | (F.col("loaded_at") > F.col("old.loaded_at")))
    sides = F.array(F.struct("market", "comm_code", "comm_name", F.col("value").alias("total"), F.lit(1).alias("parcels")),
                    F.struct("old.market", "old.comm_code", "old.comm_name", (-F.col("old.value")).alias("total"), F.lit(-1).alias("parcels")))
    return newer.select("roll_year", F.inline(sides)).where(F.col("total").isNotNull())


def maintain_parcel_summaries(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint: str,
                              max_files_per_batch: int = 1) -> None:
    """Process every landed file of parcel rows not yet seen, updating only the groups that they touch."""
    stream = (spark.readStream.schema(SCHEMAS["parcel_assessments"]).option("maxFilesPerTrigger", max_files_per_batch)
              .option("recursiveFileLookup", "true").parquet(landing_dir))
    parcels_dir = f"{table_dir}/parcels"

    def process(batch: DataFrame, batch_id: int) -> None:
        # The batch's own latest rows are written first; a replayed batch replaces them and ignores itself below.
        write_batch(latest_rows_of(batch).select(*PARCEL_SCHEMA.names), parcels_dir, batch_id, ["roll_year"])
        stored = read_batches(spark, parcels_dir, PARCEL_SCHEMA)
        arrived = stored.where(F.col("batch_id") == batch_id)
        years = [r[0] for r in arrived.select("roll_year").distinct().collect()]
        earlier = stored.where((F.col("batch_id") < batch_id) & F.col("roll_year").isin(years))
        known = _latest(earlier.join(arrived.select("parcel_id", "roll_year"), ["parcel_id", "roll_year"], "left_semi"))
        changed = changes(arrived.drop("batch_id"), known).persist()
        for name, keys in GROUP_KEYS.items():
            folder, schema = f"{table_dir}/{name}", GROUP_SCHEMAS[name]
            kept = latest_per_key(read_batches(spark, folder, schema).where(F.col("batch_id") < batch_id), keys)
            moved = changed.groupBy(*keys).agg(F.sum("total").alias("total"), F.sum("parcels").alias("parcels"), F.lit(True).alias("touched"))
            both = kept.withColumn("touched", F.lit(False)).unionByName(moved)
            updated = both.groupBy(*keys).agg(F.sum("total").cast(VALUE.dataType).alias("total"), F.sum("parcels").alias("parcels"),
                                              F.max("touched").alias("touched")).where("touched")
            write_batch(updated.select(*schema.names), folder, batch_id)
        changed.unpersist()

    run_available(stream.writeStream.foreachBatch(process), checkpoint)
    compact(spark, parcels_dir, PARCEL_SCHEMA, partition_by=["roll_year"])
    for name, schema in GROUP_SCHEMAS.items():
        compact(spark, f"{table_dir}/{name}", schema)


def current_summary(spark: SparkSession, table_dir: str, name: str = "communities") -> DataFrame:
    """Sum, count and mean of every group with a qualifying parcel; ``name`` is 'communities' or 'markets'."""
    groups = latest_per_key(read_batches(spark, f"{table_dir}/{name}", GROUP_SCHEMAS[name]), GROUP_KEYS[name])
    total = F.col("total").cast("double")
    return groups.where("parcels > 0").select(
        *GROUP_KEYS[name], total.alias("total_value"), F.col("parcels").alias("parcel_count"),
        F.bround(total / F.col("parcels"), 0).alias("avg_value"))
