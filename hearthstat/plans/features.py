"""Model features: monthly lags of the city-wide benchmark, daily rolling indicators with next-month labels.

All windows of one builder share one partitioning (market) and one ordering
(date), so Spark evaluates them in a single sort per builder. Per-market
series are calendar-bounded (months or trading days), never data-bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthstat.functions.dates import month_start, weekday_monday0
from hearthstat.functions.numeric import pct_change
from hearthstat.operators.series import lag_of, momentum, prior_mean, rolling_mean
from hearthstat.plans import housing, indicators
from hearthstat.session import materialize

# Short names of the six indicators used in feature names.
ALIASES = {
    "oil": "oil_price_usd", "rate": "overnight_rate", "bond": "ca_5yr_bond_yield",
    "cadusd": "cadusd_rate", "natgas": "natgas_price", "etf": "alberta_etf",
}
DAILY_ALIAS_ORDER = ["oil", "cadusd", "natgas", "etf", "bond", "rate"]

MONTHLY_FEATURES = [
    "oil_lag1", "oil_lag2", "oil_lag3", "oil_roll3", "oil_roll6", "oil_momentum",
    "rate_lag1", "rate_lag2", "bond_lag1", "bond_lag2", "cadusd_lag1", "cadusd_lag2",
    "natgas_lag1", "etf_lag1", "price_lag1", "price_mom_lag1", "price_mom_lag2", "month",
]
MONTHLY_TARGET = "benchmark_mom_pct"

DAILY_FEATURES = [
    "oil_7d", "oil_30d", "oil_90d", "oil_mom", "cadusd_7d", "cadusd_30d", "cadusd_mom",
    "natgas_7d", "natgas_30d", "etf_7d", "etf_30d", "etf_mom", "bond_30d", "bond_mom", "rate_30d",
    "month", "dow",
]
DAILY_TARGET = "target_next_month_mom"

MONTHLY_COLUMNS = [
    "market", "date", "benchmark_price", "benchmark_mom_pct",
    *[f"{a}_lag{k}" for a in ["oil", "rate", "bond", "cadusd", "natgas", "etf"] for k in (1, 2, 3)],
    "oil_roll3", "oil_roll6", "oil_momentum", "price_lag1", "price_mom_lag1", "price_mom_lag2", "month",
]
DAILY_COLUMNS = [
    "market", "date",
    *[f"{a}_{s}" for a in DAILY_ALIAS_ORDER for s in ("7d", "30d", "90d", "mom")],
    "dow", "month", DAILY_TARGET,
]

KEY, TIME = ["market"], "date"


def total_residential_series(monthly_panel: DataFrame) -> DataFrame:
    """The city-wide Total Residential rows of the monthly housing panel."""
    return monthly_panel.where(F.col("property_type") == housing.TOTAL_RESIDENTIAL)


def build_monthly_features(series: DataFrame) -> DataFrame:
    """Lag, prior-mean and momentum features of a (market, date) benchmark and indicator series."""
    mom = pct_change(F.col("benchmark_price"), lag_of("benchmark_price", 1, KEY, TIME))
    base = series.withColumn("benchmark_mom_pct", mom)
    cols = [F.col("market"), F.col("date"), F.col("benchmark_price"), F.col("benchmark_mom_pct")]
    for alias in ["oil", "rate", "bond", "cadusd", "natgas", "etf"]:
        for k in (1, 2, 3):
            cols.append(lag_of(ALIASES[alias], k, KEY, TIME).alias(f"{alias}_lag{k}"))
    cols += [
        prior_mean("oil_price_usd", 3, KEY, TIME).alias("oil_roll3"),
        prior_mean("oil_price_usd", 6, KEY, TIME).alias("oil_roll6"),
        lag_of("benchmark_price", 1, KEY, TIME).alias("price_lag1"),
        lag_of("benchmark_mom_pct", 1, KEY, TIME).alias("price_mom_lag1"),
        lag_of("benchmark_mom_pct", 2, KEY, TIME).alias("price_mom_lag2"),
        F.month("date").alias("month"),
    ]
    out = base.select(*cols).withColumn("oil_momentum", F.col("oil_lag1") - F.col("oil_lag3"))
    return out.select(*MONTHLY_COLUMNS)


def build_daily_indicator_features(daily: DataFrame) -> DataFrame:
    """Rolling means and 30-row momentum per indicator and calendar fields, per market and day."""
    cols = [F.col("market"), F.col("date")]
    for alias in DAILY_ALIAS_ORDER:
        src = ALIASES[alias]
        cols += [rolling_mean(src, 7, KEY, TIME).alias(f"{alias}_7d"),
                 rolling_mean(src, 30, KEY, TIME).alias(f"{alias}_30d"),
                 rolling_mean(src, 90, KEY, TIME).alias(f"{alias}_90d"),
                 momentum(src, 30, KEY, TIME).alias(f"{alias}_mom")]
    cols += [weekday_monday0(F.col("date")).alias("dow"), F.month("date").alias("month")]
    return daily.select(*cols)


def build_daily_features(daily: DataFrame, monthly_features: DataFrame) -> DataFrame:
    """Daily indicator features labelled with the next calendar month's benchmark change.

    The label joins each day to the monthly change of the month after its own
    month; the monthly side has one row per market and month, small enough for
    AQE to broadcast once it has measured it.
    """
    feats = build_daily_indicator_features(daily).withColumn(
        "_next", F.add_months(month_start(F.col("date")), 1))
    labels = monthly_features.select("market", F.col("date").alias("_next"),
                                     F.col("benchmark_mom_pct").alias(DAILY_TARGET))
    return feats.join(labels, ["market", "_next"], "left").select(*DAILY_COLUMNS)


def complete_rows(df: DataFrame, features: list[str], target: str | None) -> DataFrame:
    """Rows where every feature (and the target, when given) is non-null."""
    cond = F.lit(True)
    for c in features + ([target] if target else []):
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


# ---------------------------------------------------------------- jobs

def monthly_feature_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_monthly_features(total_residential_series(housing.monthly_housing_panel(spark, data_dir)))


def daily_feature_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily features and labels; the daily panel is built once, for both the days and the months."""
    daily = materialize(spark, indicators.daily_panel(spark, data_dir), "daily_panel")
    monthly = housing.build_monthly_housing_panel(housing.merged_history(spark, data_dir), indicators.build_monthly_panel(daily))
    return build_daily_features(daily, build_monthly_features(total_residential_series(monthly)))
