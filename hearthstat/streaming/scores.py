"""Pressure scores of trading days as indicator rows arrive.

Indicator rows (market, date, six measures) land roughly in date order; the
measures of one day may come in different files. A measure that arrives fills
or replaces that measure only. Features look back at most 90 rows, so a day that
arrives can change its own score and those of the next 89 rows. Only these are
scored again, from the rows of the batch's own markets that their windows need. The score table keeps,
per (market, date), the row of the latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearthstat.plans.features import DAILY_FEATURES, build_daily_indicator_features, complete_rows
from hearthstat.plans.indicators import MEASURES
from hearthstat.plans.models import score_with_models
from hearthstat.streaming.common import compact, latest_per_key, read_batches, run_available, write_batch

LOOK_BACK = 90  # rows in the longest feature window

PANEL_SCHEMA = T.StructType([T.StructField("market", T.StringType()), T.StructField("date", T.DateType()),
                             *[T.StructField(m, T.DoubleType()) for m in MEASURES]])
SCORE_SCHEMA = T.StructType([T.StructField("market", T.StringType()), T.StructField("date", T.DateType()),
                             T.StructField("oil_price_usd", T.DoubleType()),
                             T.StructField("housing_pressure_score", T.DoubleType())])


def score_arriving_days(spark: SparkSession, landing_dir: str, models: DataFrame, state_dir: str,
                        checkpoint: str, max_files_per_batch: int = 1) -> None:
    """Score every landed indicator file not yet seen with the fixed ``models``."""
    stream = (spark.readStream.schema(PANEL_SCHEMA)
              .option("maxFilesPerTrigger", max_files_per_batch)
              .option("recursiveFileLookup", "true").parquet(landing_dir))
    panel_dir, scores_dir = f"{state_dir}/panel", f"{state_dir}/scores"

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, panel_dir, batch_id)
        landed = read_batches(spark, panel_dir, PANEL_SCHEMA).where(F.col("batch_id") <= batch_id)
        panel = landed.join(batch.select("market").distinct(), "market", "left_semi").groupBy("market", "date").agg(
            *[F.max_by(m, F.when(F.col(m).isNotNull(), F.col("batch_id"))).alias(m) for m in MEASURES],
            F.max((F.col("batch_id") == batch_id).cast("int")).alias("_arrived"))
        by_day = Window.partitionBy("market").orderBy("date")
        marked = (panel.withColumn("_again", F.max("_arrived").over(by_day.rowsBetween(1 - LOOK_BACK, 0)))
                  .withColumn("_needed", F.max("_again").over(by_day.rowsBetween(0, LOOK_BACK - 1)))
                  .where("_needed = 1"))
        again = marked.where("_again = 1").select("market", "date", "oil_price_usd")
        fresh = complete_rows(build_daily_indicator_features(marked).join(again, ["market", "date"]), DAILY_FEATURES, None)
        out = score_with_models(fresh.select("market", "date", "oil_price_usd", *DAILY_FEATURES), models, DAILY_FEATURES,
                                ["market", "date", "oil_price_usd"], "housing_pressure_score")
        write_batch(out.select(*[f.name for f in SCORE_SCHEMA.fields]), scores_dir, batch_id)

    run_available(stream.writeStream.foreachBatch(process), checkpoint)
    compact(spark, panel_dir, PANEL_SCHEMA)
    compact(spark, scores_dir, SCORE_SCHEMA)


def current_scores(spark: SparkSession, state_dir: str) -> DataFrame:
    return latest_per_key(read_batches(spark, f"{state_dir}/scores", SCORE_SCHEMA), ["market", "date"])
