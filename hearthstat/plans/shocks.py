"""Phases and shocks of the indicators, and how house values moved with them."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthstat.functions.numeric import pct_change
from hearthstat.operators.segments import best_phases
from hearthstat.plans import assessments, housing, indicators
from hearthstat.session import materialize, ship_package

PHASE_MEASURES = ["oil_price_usd", "overnight_rate"]
PHASE_SCHEMA = ("market string, measure string, phase int, first_month date, last_month date, mean_value double, "
                "squared_deviation double")


def build_phases(monthly: DataFrame, annual: DataFrame, phases: int = 5, min_months: int = 12) -> DataFrame:
    """Phases of steady level of each market's oil price and interest rate, with the assessed growth of their years.

    A series has a row per month, so each fits one task however much data the
    market has. Markets and measures are divided in parallel.
    """
    def divide(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("month")
        found = best_phases(rows["value"].to_numpy(), phases, min_months)
        if found is None:
            return pd.DataFrame(columns=[c.split()[0] for c in PHASE_SCHEMA.split(", ")])
        starts, deviation = found
        parts = [rows.iloc[a:b] for a, b in zip(starts, [*starts[1:], len(rows)])]
        return pd.DataFrame([(rows["market"].iloc[0], rows["measure"].iloc[0], i, p["month"].iloc[0], p["month"].iloc[-1],
                              p["value"].mean(), deviation) for i, p in enumerate(parts, 1)],
                            columns=[c.split()[0] for c in PHASE_SCHEMA.split(", ")])

    ship_package(monthly.sparkSession)
    series = monthly.unpivot(["market", "month"], PHASE_MEASURES, "measure", "value").where(F.col("value").isNotNull())
    found = series.groupBy("market", "measure").applyInPandas(divide, PHASE_SCHEMA)
    valued = annual.where(F.col("price_yoy_pct").isNotNull()).select(
        F.col("market").alias("_market"), F.make_date("reference_year", F.lit(7), F.lit(1)).alias("_july"), "price_yoy_pct")
    inside = (F.col("market") == F.col("_market")) & F.col("_july").between(F.col("first_month"), F.col("last_month"))
    return found.join(valued, inside, "left").groupBy(*found.columns).agg(F.avg("price_yoy_pct").alias("assessed_yoy_pct"))


def find_shocks(daily: DataFrame, days: int = 90, least_pct: float = 30.0) -> DataFrame:
    """Every stretch in which the oil price stood ``least_pct`` percent or more above or below that of ``days`` days before.

    Returns market, direction ('up' or 'down'), start_date, end_date and
    peak_change_pct, the change furthest from 0. Days at most ``days`` apart belong
    to one shock.
    """
    day = F.unix_date("date")
    prices = daily.where(F.col("oil_price_usd").isNotNull()).select("market", "date", "oil_price_usd")
    before = F.last("oil_price_usd").over(Window.partitionBy("market").orderBy(day).rangeBetween(Window.unboundedPreceding, -days))
    changed = prices.withColumn("before", before).where("before > 0").withColumn("change", pct_change(F.col("oil_price_usd"), F.col("before")))
    shaken = changed.where(F.abs("change") >= least_pct).withColumn("direction", F.when(F.col("change") > 0, "up").otherwise("down"))
    in_order = Window.partitionBy("market", "direction").orderBy("date")
    begins = F.coalesce(F.date_diff("date", F.lag("date").over(in_order)) > days, F.lit(True)).cast("int")
    numbered = shaken.withColumn("begins", begins).withColumn("shock", F.sum("begins").over(in_order))
    return numbered.groupBy("market", "direction", "shock").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"),
        F.max_by("change", F.abs("change")).alias("peak_change_pct")).drop("shock")


def build_shock_response(daily: DataFrame, merged: DataFrame, annual: DataFrame) -> DataFrame:
    """Every oil price shock with the change of house prices in the 6 and 12 months after its start and the next assessment."""
    shocks = find_shocks(daily).withColumn("_year", F.year("start_date"))
    prices = merged.where((F.col("district") == housing.CITY) & (F.col("property_type") == housing.TOTAL_RESIDENTIAL)).select(
        "market", F.col("date").alias("_month"), "benchmark_price")
    for months in (0, 6, 12):
        shocks = shocks.withColumn("_month", F.add_months(F.trunc("start_date", "month"), months)).join(
            prices.withColumnRenamed("benchmark_price", f"_after_{months}"), ["market", "_month"], "left").drop("_month")
    growth = annual.select("market", F.col("reference_year").alias("_year"), F.col("price_yoy_pct").alias("next_assessed_yoy_pct"))
    return shocks.join(growth, ["market", "_year"], "left").select(
        "market", "direction", "start_date", "end_date", "peak_change_pct",
        pct_change(F.col("_after_6"), F.col("_after_0")).alias("benchmark_6m_pct"),
        pct_change(F.col("_after_12"), F.col("_after_0")).alias("benchmark_12m_pct"), "next_assessed_yoy_pct")


# ---------------------------------------------------------------- jobs

def _panels(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Daily, monthly and annual panel, the daily one computed once."""
    daily = materialize(spark, indicators.daily_panel(spark, data_dir), "daily-panel")
    monthly = indicators.build_monthly_panel(daily)
    yearly = assessments.assessment_yearly_summary(spark, data_dir)
    return daily, monthly, assessments.build_annual_panel(yearly, indicators.build_annual_rollup(monthly))


def indicator_phases(spark: SparkSession, data_dir: str, phases: int = 5, min_months: int = 12) -> DataFrame:
    """When each market's oil price and interest rate moved to another level, and how assessed values grew in each phase."""
    _, monthly, annual = _panels(spark, data_dir)
    return build_phases(monthly, annual, phases, min_months)


def oil_shock_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every oil price shock of each market and what its house prices did afterwards."""
    daily, _, annual = _panels(spark, data_dir)
    return build_shock_response(daily, housing.merged_history(spark, data_dir), annual)
