"""Indicators as they were known when each month ended, so that models can be tested without hindsight.

A value has two times: the day it is for and the moment it was fetched. It can
first be known at the end of the month in which both have passed. What was known
at a month's end is then the greatest (day, fetch time) among all values that
had become knowable by then: a running maximum over months, which needs no
comparison of every month with every value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthstat.functions.dates import month_start
from hearthstat.plans.indicators import MEASURES, MONTHLY_INDICATOR_PANEL_SQL, build_daily_panel, build_monthly_panel
from hearthstat.plans.landed import Landed
from hearthstat.sources.observations import observation_rows, parse_rate_payloads
from hearthstat.sources.tickers import clean_closes


def build_known_indicators(market_series: DataFrame, closes: DataFrame, observations: DataFrame, monthly: DataFrame) -> DataFrame:
    """Known and final value of every measure and month of the ``monthly`` panel.

    ``closes`` and ``observations`` are rows as fetched, restatements included.
    Of values for one day, that of the latest fetch counts; equal fetch times keep
    the greater value.
    """
    values = (closes.select(F.col("ticker").alias("series_code"), F.lit("ticker").alias("source"), F.col("trade_date").alias("date"),
                            F.col("close").alias("value"), "fetched_at")
              .unionByName(observations.select("series_code", F.lit("observations").alias("source"), F.col("obs_date").alias("date"),
                                               "value", "fetched_at")).where(F.col("value").isNotNull()))
    knowable = month_start(F.greatest("date", F.to_date("fetched_at"))).alias("month")
    # One row per series and month before anything meets a market.
    news = values.groupBy("series_code", "source", knowable).agg(F.max(F.struct("date", "fetched_at", "value")).alias("found"))
    key = ["market", "measure", "month"]
    learned = news.join(market_series, ["series_code", "source"]).select(*key, "found", F.lit(None).cast("double").alias("final_value"),
                                                                         F.lit(False).alias("wanted"))
    final = monthly.unpivot(["market", "month"], MEASURES, "measure", "final_value").select(
        *key, F.lit(None).cast(learned.schema["found"].dataType).alias("found"), "final_value", F.lit(True).alias("wanted"))
    so_far = Window.partitionBy("market", "measure").orderBy("month").rangeBetween(Window.unboundedPreceding, 0)
    return learned.union(final).withColumn("known", F.max("found").over(so_far)).where("wanted").select(
        "market", "month", "measure", F.col("known.date").alias("known_date"), F.col("known.value").alias("known_value"), "final_value")


def indicators_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each market's monthly indicators as known at the month's end, beside today's figures."""
    src = Landed(spark, data_dir)
    closes, payloads = src.table("ticker_closes"), src.table("rate_observations")
    monthly = build_monthly_panel(build_daily_panel(src.market_series, clean_closes(closes), parse_rate_payloads(payloads)))
    return build_known_indicators(src.market_series, closes, observation_rows(payloads), monthly)


# ---------------------------------------------------------------- reference SQL (DuckDB)

INDICATORS_AS_KNOWN_SQL = rf"""
WITH panel AS (
    UNPIVOT ({MONTHLY_INDICATOR_PANEL_SQL}) ON {', '.join(MEASURES)} INTO NAME measure VALUE final_value
), grid AS (
    SELECT DISTINCT p.market, p.month, m.measure FROM ({MONTHLY_INDICATOR_PANEL_SQL}) p JOIN market_series m ON m.market = p.market
), docs AS (
    SELECT series_code, fetched_at, json_extract(payload, '$.observations') AS obs FROM rate_observations
    WHERE http_status = 200 AND json_valid(payload)
), items AS (
    SELECT series_code, fetched_at, unnest(CAST(obs AS JSON[])) AS o FROM docs WHERE json_type(obs) = 'ARRAY'
), vals AS (
    SELECT ticker AS series_code, 'ticker' AS source, trade_date AS date, close AS value, fetched_at FROM ticker_closes
    UNION ALL
    SELECT series_code, 'observations', TRY_CAST(json_extract_string(o, '$.d') AS DATE),
           TRY_CAST(json_extract_string(json_extract(o, '$."' || series_code || '"'), '$.v') AS DOUBLE), fetched_at FROM items
), known AS (
    SELECT g.market, g.month, g.measure, v.date, v.value FROM grid g
    JOIN market_series m ON m.market = g.market AND m.measure = g.measure
    JOIN vals v ON v.series_code = m.series_code AND v.source = m.source AND v.value IS NOT NULL
         AND v.fetched_at < g.month + INTERVAL 1 MONTH AND v.date < g.month + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY g.market, g.month, g.measure ORDER BY v.date DESC, v.fetched_at DESC, v.value DESC) = 1
)
SELECT g.market, g.month, g.measure, k.date AS known_date, k.value AS known_value, p.final_value
FROM grid g LEFT JOIN known k USING (market, month, measure) LEFT JOIN panel p USING (market, month, measure)
"""
