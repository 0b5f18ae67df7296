"""Per-market boosted-tree forecasters: annual growth, monthly benchmark change, daily pressure.

Fits run inside Spark tasks: ``applyInPandas`` over (market) for full-data
and leave-one-out fits, over (market, fold) for expanding-window folds, so
markets and folds are spread over the cluster. Each group holds one market's
calendar-bounded rows (years, months or trading days), never a data-bounded
set. Fitted models are written as rows of a models table (one JSON spec per
model and market) and scoring cogroups feature rows with that table by
market, so a model is shipped only to the task that scores its market.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthstat.functions.dates import wall_time
from hearthstat.functions.numeric import apply_growth, negative_part, positive_part, score_band
from hearthstat.operators import boosting
from hearthstat.operators.boosting import BoosterParams
from hearthstat.operators.folds import expanding_folds, month_aligned_folds
from hearthstat.plans import assessments, features, housing, indicators
from hearthstat.plans.features import (DAILY_FEATURES, DAILY_TARGET, MONTHLY_FEATURES, MONTHLY_TARGET,
                                       complete_rows)
from hearthstat.plans.landed import Landed
from hearthstat.session import materialize, read_saved, save_and_reload, saved_or_built, ship_package, table_path

ANNUAL_FEATURES = [
    "oil_price_avg", "oil_price_dec", "overnight_rate_avg", "overnight_rate_dec", "bond_yield_avg",
    "cadusd_avg", "natgas_avg", "alberta_etf_avg", "avg_assessed_value", "price_yoy_pct",
]
ANNUAL_TARGET = "next_year_yoy_pct"

ANNUAL_PARAMS = BoosterParams(n_trees=200, max_depth=3, learning_rate=0.05, subsample=0.8, colsample=0.8)
MONTHLY_PARAMS = BoosterParams(n_trees=100, max_depth=2, learning_rate=0.1)
DAILY_PARAMS = BoosterParams(n_trees=200, max_depth=3, learning_rate=0.05, subsample=0.8)

MODEL_SCHEMA = "model STRING, market STRING, n_rows BIGINT, features ARRAY<STRING>, importance ARRAY<DOUBLE>, spec STRING"
CI_Z = 1.96


# ---------------------------------------------------------------- fitting

def fit_full_models(rows: DataFrame, model: str, feats: list[str], target: str,
                    params: BoosterParams) -> DataFrame:
    """One model per market fitted on all of the market's rows."""

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_t")
        m = boosting.fit(pdf[feats].to_numpy(np.float64), pdf[target].to_numpy(np.float64), params)
        return pd.DataFrame({"model": [model], "market": [pdf["market"].iloc[0]], "n_rows": [len(pdf)],
                             "features": [feats], "importance": [m["importance"]],
                             "spec": [boosting.dumps(m)]})

    ship_package(rows.sparkSession)
    return rows.select("market", F.col(_time_col(rows)).alias("_t"), *feats, target) \
        .groupBy("market").applyInPandas(fit_group, MODEL_SCHEMA)


def _time_col(rows: DataFrame) -> str:
    return "roll_year" if "roll_year" in rows.columns else "date"


def leave_one_out(rows: DataFrame, feats: list[str], target: str, params: BoosterParams) -> DataFrame:
    """Held-out prediction of every row from a model fitted on the market's other rows.

    Each market's years are repeated once per held-out year (a few hundred rows),
    so every fit is a task of its own. A market with one row has no prediction.
    """

    def fit_without(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("roll_year")
        held = pdf["roll_year"] == pdf["held"]
        train, test = pdf[~held], pdf[held]
        pred = np.full(len(test), np.nan)
        if len(train):
            m = boosting.fit(train[feats].to_numpy(np.float64), train[target].to_numpy(np.float64), params)
            pred = boosting.predict(m, test[feats].to_numpy(np.float64))
        return pd.DataFrame({"market": test["market"], "roll_year": test["roll_year"].astype("int32"),
                             target: test[target], "held_out_pred": pred})

    ship_package(rows.sparkSession)
    own = rows.select("market", "roll_year", *feats, target)
    repeated = own.join(own.select("market", F.col("roll_year").alias("held")), "market")
    schema = f"market STRING, roll_year INT, {target} DOUBLE, held_out_pred DOUBLE"
    fitted = repeated.groupBy("market", "held").applyInPandas(fit_without, schema)
    return fitted.withColumn("held_out_pred", F.nanvl("held_out_pred", F.lit(None).cast("double")))


def fold_predictions(rows: DataFrame, folds: DataFrame, feats: list[str], target: str,
                     params: BoosterParams) -> DataFrame:
    """Held-out predictions of each fold's test rows from a model fitted on its training rows."""

    def fit_fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        train, test = pdf[pdf["role"] == "train"], pdf[pdf["role"] == "test"]
        m = boosting.fit(train[feats].to_numpy(np.float64), train[target].to_numpy(np.float64), params)
        pred = boosting.predict(m, test[feats].to_numpy(np.float64))
        return pd.DataFrame({"market": test["market"], "date": test["date"], "fold": test["fold"].astype("int32"),
                             target: test[target], "held_out_pred": pred})

    ship_package(rows.sparkSession)
    joined = rows.select("market", "date", *feats, target).join(folds, ["market", "date"])
    schema = f"market STRING, date DATE, fold INT, {target} DOUBLE, held_out_pred DOUBLE"
    return joined.groupBy("market", "fold").applyInPandas(fit_fold, schema)


def score_with_models(rows: DataFrame, models: DataFrame, feats: list[str], keep: list[str],
                      out: str) -> DataFrame:
    """Predictions of each market's saved model for its rows (markets without a model give none)."""
    keep_schema = {f.name: f.dataType.simpleString() for f in rows.schema.fields}

    def score(pdf: pd.DataFrame, mdf: pd.DataFrame) -> pd.DataFrame:
        if pdf.empty or mdf.empty:
            return pd.DataFrame({**{c: pd.Series([], dtype=object) for c in keep}, out: pd.Series([], dtype="float64")})
        m = boosting.loads(mdf["spec"].iloc[0])
        X = pdf[feats].to_numpy(np.float64)
        res = pdf[keep].copy()
        res[out] = boosting.predict(m, X)
        return res

    ship_package(rows.sparkSession)
    schema = ", ".join([f"{c} {keep_schema[c]}" for c in keep] + [f"{out} DOUBLE"])
    return (rows.groupBy("market")
            .cogroup(models.select("market", "spec").groupBy("market"))
            .applyInPandas(score, schema))


def held_out_metrics(rows: DataFrame, preds: DataFrame, model: str, target: str, cv_method: str) -> DataFrame:
    """Held-out error per market with complete ``rows``; markets without predictions keep NULL figures."""
    error = F.col("held_out_pred") - F.col(target)
    deviations = F.var_pop(F.when(error.isNotNull(), F.col(target))) * F.count(error)
    scored = preds.groupBy("market").agg(
        F.avg(F.abs(error)).alias("mae"), F.when(deviations > 0, 1 - F.sum(error * error) / deviations).alias("r2"))
    fitted_at = wall_time(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    return (rows.groupBy("market").agg(F.count("*").alias("n_samples")).join(scored, "market", "left")
            .select(F.lit(model).alias("model"), "market", "mae", "r2", "n_samples", F.lit(cv_method).alias("cv_method"),
                    fitted_at.alias("updated")))


def residual_sd(preds: DataFrame, target: str) -> DataFrame:
    """Population standard deviation of held-out residuals per market."""
    return preds.groupBy("market").agg(F.stddev_pop(F.col(target) - F.col("held_out_pred")).alias("resid_sd"))


def save_fit(spark: SparkSession, rows: DataFrame, preds: DataFrame, model: str, feats: list[str], target: str,
             params: BoosterParams, cv_method: str, place: str) -> tuple[DataFrame, DataFrame]:
    """Save held-out predictions, full-data models and metrics of one model kind below ``place``.

    Metrics are appended with the time of the fit; readers take each market's
    latest entry, so a new fit replaces only the entries of its own model. The
    models come last: a fit that stopped earlier has none and is made again.
    """
    preds = save_and_reload(spark, preds, f"{place}/{model}-predictions")
    held_out_metrics(rows, preds, model, target, cv_method).write.mode("append").parquet(table_path(spark, f"{place}/metrics"))
    return preds, save_and_reload(spark, fit_full_models(rows, model, feats, target, params), f"{place}/{model}-models")


def saved_metrics(spark: SparkSession, place: str) -> DataFrame:
    """The latest saved metrics of every model and market below ``place``."""
    saved = spark.read.parquet(table_path(spark, f"{place}/metrics"))
    return (saved.groupBy("model", "market").agg(F.max_by(F.struct("mae", "r2", "n_samples", "cv_method", "updated"), F.col("updated"))
                                                 .alias("m")).select("model", "market", "m.*"))


# Tables that the models' inputs are built from.
MODEL_INPUTS = ("parcel_assessments", "housing_stats", "stats_pages", "market_series", "ticker_closes", "rate_observations")


# Raise it when saved models get other contents, so that older ones are made again.
MODEL_FORM = 2


def fits_of(spark: SparkSession, data_dir: str) -> str:
    """Where the fits for the present content of the landed tables are saved."""
    return f"models/form={MODEL_FORM}/inputs={Landed(spark, data_dir).version(*MODEL_INPUTS)}"


def _saved_fit(spark: SparkSession, place: str, model: str) -> tuple[DataFrame, DataFrame] | None:
    try:
        return read_saved(spark, f"{place}/{model}-predictions"), read_saved(spark, f"{place}/{model}-models")
    except FileNotFoundError:
        return None


# ---------------------------------------------------------------- annual

def annual_training_rows(panel: DataFrame) -> DataFrame:
    return complete_rows(panel, ANNUAL_FEATURES, ANNUAL_TARGET)


def fit_annual(spark: SparkSession, panel: DataFrame, place: str = "models") -> tuple[DataFrame, DataFrame]:
    """Leave-one-out predictions and full-data models of the annual model, saved with their metrics."""
    rows = annual_training_rows(panel)
    return save_fit(spark, rows, leave_one_out(rows, ANNUAL_FEATURES, ANNUAL_TARGET, ANNUAL_PARAMS), "annual",
                    ANNUAL_FEATURES, ANNUAL_TARGET, ANNUAL_PARAMS, "LeaveOneOut", place)


def annual_models(spark: SparkSession, data_dir: str, refit: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(panel, held-out predictions, full-data models) of the annual model; fitted only if not saved, or to ``refit``."""
    place = fits_of(spark, data_dir)
    panel = saved_or_built(spark, f"{place}/annual-panel", lambda: assessments.annual_panel(spark, data_dir))
    return (panel, *((not refit and _saved_fit(spark, place, "annual")) or fit_annual(spark, panel, place)))


def annual_growth_model_loo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leave-one-year-out predictions of next-year growth; saves full-data models and metrics."""
    return annual_models(spark, data_dir, refit=True)[1]


def scenario_table(overrides: DataFrame, horizon: str) -> DataFrame:
    """One row per scenario of the horizon with its feature overrides as a map, plus 'base' with none.

    Stays a DataFrame: the scenarios are joined to the rows they apply to, so
    the table never passes through the driver whatever its size.
    """
    named = (overrides.where(F.col("horizon") == horizon)
             .dropDuplicates(["scenario", "feature"])
             .groupBy("scenario")
             .agg(F.map_from_entries(F.collect_list(F.struct("feature", F.col("value").cast("double"))))
                  .alias("ov")))
    spark = overrides.sparkSession
    base = spark.createDataFrame([("base",)], "scenario string").select(
        "scenario", F.create_map().cast("map<string,double>").alias("ov"))
    # A scenario named 'base' in the table is the base row with its overrides.
    return base.join(named, "scenario", "left_anti").unionByName(named)


def apply_scenarios(base: DataFrame, scenarios: DataFrame, feats: list[str]) -> DataFrame:
    """One row per base row and scenario, with the scenario's feature values replaced.

    Every base row (one per market) meets every scenario of the horizon, a fixed
    table of a few rows.
    """
    joined = base.crossJoin(scenarios)
    cols = [c for c in base.columns if c not in feats]
    return joined.select(*cols, "scenario", *[F.coalesce(F.col("ov")[f], F.col(f)).alias(f) for f in feats])


def build_annual_forecast(panel: DataFrame, preds: DataFrame, models: DataFrame, daily: DataFrame,
                          overrides: DataFrame) -> DataFrame:
    """Next year's growth per market under base and override scenarios, with value and interval.

    Base features are the market's latest panel row with the oil average and
    year-end oil taken from that calendar year's daily closes.
    """
    latest = panel.groupBy("market").agg(F.max_by(F.struct(*panel.columns), F.col("roll_year")).alias("r")) \
        .select("r.*")
    daily = daily.select("market", "date", "oil_price_usd")
    oil_year = (daily.join(latest.select("market", "roll_year"), "market")
                .where(F.year("date") == F.col("roll_year"))
                .groupBy("market").agg(
                    F.avg("oil_price_usd").alias("_oil_avg"),
                    F.max_by("oil_price_usd", F.when(F.col("oil_price_usd").isNotNull(), F.col("date")))
                    .alias("_oil_last")))
    base = (latest.join(oil_year, "market", "left")
            .withColumn("oil_price_avg", F.coalesce("_oil_avg", "oil_price_avg"))
            .withColumn("oil_price_dec", F.coalesce("_oil_last", "oil_price_dec"))
            # The last value is kept apart from the features, which a scenario may override.
            .select("market", "roll_year", F.col("avg_assessed_value").alias("last_value"), *ANNUAL_FEATURES))
    scen = apply_scenarios(base, scenario_table(overrides, "annual"), ANNUAL_FEATURES)
    scored = score_with_models(scen, models, ANNUAL_FEATURES,
                               ["market", "scenario", "roll_year", "last_value"], "pred_pct")
    sd = residual_sd(preds, ANNUAL_TARGET)
    out = scored.join(sd, "market", "left")
    return out.select(
        "market", "scenario", F.col("roll_year").cast("int").alias("base_roll_year"), "pred_pct",
        apply_growth(F.col("last_value"), F.col("pred_pct")).alias("pred_value"),
        (F.col("pred_pct") - CI_Z * F.col("resid_sd")).alias("ci_low_pct"),
        (F.col("pred_pct") + CI_Z * F.col("resid_sd")).alias("ci_high_pct"))


def annual_scenario_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next year's growth per market under base and override scenarios, with value and interval."""
    panel, preds, models = annual_models(spark, data_dir)
    return build_annual_forecast(panel, preds, models, indicators.daily_panel(spark, data_dir),
                                 Landed(spark, data_dir).table("scenario_overrides"))


# ---------------------------------------------------------------- monthly

def monthly_folds(monthly_features: DataFrame) -> DataFrame:
    rows = complete_rows(monthly_features, MONTHLY_FEATURES, MONTHLY_TARGET)
    return expanding_folds(rows, ["market"], "date", max_folds=5, min_rows=6, cap_by_rows=True)


def daily_folds(daily_features: DataFrame) -> DataFrame:
    rows = complete_rows(daily_features, DAILY_FEATURES, DAILY_TARGET)
    return expanding_folds(rows, ["market"], "date", max_folds=5, min_rows=30)


def expanding_cv_folds(spark: SparkSession, data_dir: str, horizon: str = "monthly") -> DataFrame:
    """Fold assignment of the complete rows of the monthly or daily feature table."""
    if horizon == "monthly":
        return monthly_folds(features.monthly_feature_build(spark, data_dir))
    if horizon == "daily":
        return daily_folds(features.daily_feature_build(spark, data_dir))
    raise ValueError(f"unknown horizon {horizon!r}")


def daily_month_aligned_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expanding folds of complete daily rows whose cuts fall between calendar months."""
    rows = complete_rows(features.daily_feature_build(spark, data_dir), DAILY_FEATURES, DAILY_TARGET)
    return month_aligned_folds(rows, ["market"], "date")


def fit_monthly(spark: SparkSession, feats: DataFrame, place: str = "models") -> tuple[DataFrame, DataFrame]:
    """Fold predictions and full-data models of the monthly model, saved with their metrics."""
    rows = complete_rows(feats, MONTHLY_FEATURES, MONTHLY_TARGET)
    preds = fold_predictions(rows, monthly_folds(feats), MONTHLY_FEATURES, MONTHLY_TARGET, MONTHLY_PARAMS)
    return save_fit(spark, rows, preds, "monthly", MONTHLY_FEATURES, MONTHLY_TARGET, MONTHLY_PARAMS, "TimeSeriesSplit", place)


def residential_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city-wide benchmark series with its indicators, saved once for the present tables."""
    return saved_or_built(spark, f"{fits_of(spark, data_dir)}/residential-series",
                          lambda: features.total_residential_series(housing.monthly_housing_panel(spark, data_dir)))


def monthly_models(spark: SparkSession, data_dir: str, refit: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(series, held-out fold predictions, full-data models) of the monthly model; fitted only if not saved, or to ``refit``."""
    place, series = fits_of(spark, data_dir), residential_series(spark, data_dir)
    return (series, *((not refit and _saved_fit(spark, place, "monthly"))
                      or fit_monthly(spark, features.build_monthly_features(series), place)))


def monthly_growth_model_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expanding-window held-out predictions of monthly benchmark change; saves models and metrics."""
    return monthly_models(spark, data_dir, refit=True)[1]


def next_month_rows(series: DataFrame) -> DataFrame:
    """Features of the month after each market's latest row, recomputed from the actual earlier rows."""
    latest = series.groupBy("market").agg(F.max("date").alias("_last"))
    appended = latest.select("market", F.add_months("_last", 1).alias("date"))
    extended = series.select("market", "date", "benchmark_price", *indicators.MEASURES) \
        .unionByName(appended, allowMissingColumns=True)
    feats = features.build_monthly_features(extended)
    return feats.join(appended, ["market", "date"], "left_semi")


def build_monthly_forecast(series: DataFrame, preds: DataFrame, models: DataFrame,
                           overrides: DataFrame) -> DataFrame:
    """Next month's benchmark change and price per market and scenario, with interval."""
    # The last price is kept apart from the features, which a scenario may override.
    nxt = next_month_rows(series).withColumn("last_price", F.col("price_lag1"))
    scen = apply_scenarios(nxt, scenario_table(overrides, "monthly"), MONTHLY_FEATURES)
    scen = scen.withColumn("oil_momentum", F.col("oil_lag1") - F.col("oil_lag3"))
    scored = score_with_models(scen, models, MONTHLY_FEATURES,
                               ["market", "scenario", "date", "last_price"], "pred_mom_pct")
    sd = residual_sd(preds, MONTHLY_TARGET)
    out = scored.join(sd, "market", "left")
    return out.select(
        "market", "scenario", F.col("date").alias("month"), "last_price",
        "pred_mom_pct", apply_growth(F.col("last_price"), F.col("pred_mom_pct")).alias("pred_price"),
        (F.col("pred_mom_pct") - CI_Z * F.col("resid_sd")).alias("ci_low_pct"),
        (F.col("pred_mom_pct") + CI_Z * F.col("resid_sd")).alias("ci_high_pct"))


def monthly_next_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's benchmark change and price per market and scenario, with interval."""
    series, preds, models = monthly_models(spark, data_dir)
    return build_monthly_forecast(series, preds, models, Landed(spark, data_dir).table("scenario_overrides"))


# ---------------------------------------------------------------- daily

class DailyModelRun:
    """Outputs of one daily model run: inputs, held-out predictions and saved models."""

    def __init__(self, daily: DataFrame, monthly_features: DataFrame, features: DataFrame,
                 predictions: DataFrame, models: DataFrame):
        self.daily, self.monthly_features, self.features = daily, monthly_features, features
        self.predictions, self.models = predictions, models

    def scores(self) -> DataFrame:
        return build_pressure_scores(self.features, self.daily, self.models)


def fit_daily(spark: SparkSession, daily: DataFrame, monthly_feats: DataFrame, place: str = "models") -> DailyModelRun:
    """Daily features, fold predictions and full-data daily models, saved with their metrics."""
    feats = materialize(spark, features.build_daily_features(daily, monthly_feats), "daily_features")
    return DailyModelRun(daily, monthly_feats, feats, *_fit_daily(spark, feats, place))


def _fit_daily(spark: SparkSession, feats: DataFrame, place: str) -> tuple[DataFrame, DataFrame]:
    rows = complete_rows(feats, DAILY_FEATURES, DAILY_TARGET)
    preds = fold_predictions(rows, daily_folds(feats), DAILY_FEATURES, DAILY_TARGET, DAILY_PARAMS)
    return save_fit(spark, rows, preds, "daily", DAILY_FEATURES, DAILY_TARGET, DAILY_PARAMS, "TimeSeriesSplit", place)


def daily_model_run(spark: SparkSession, data_dir: str, refit: bool = False) -> DailyModelRun:
    """Inputs, held-out predictions and models of the daily model; fitted only if not saved, or to ``refit``."""
    place = fits_of(spark, data_dir)
    daily = saved_or_built(spark, f"{place}/daily-panel", lambda: indicators.daily_panel(spark, data_dir))
    monthly_feats = features.build_monthly_features(residential_series(spark, data_dir))
    feats = saved_or_built(spark, f"{place}/daily-features", lambda: features.build_daily_features(daily, monthly_feats))
    fit = (not refit and _saved_fit(spark, place, "daily")) or _fit_daily(spark, feats, place)
    return DailyModelRun(daily, monthly_feats, feats, *fit)


def daily_pressure_model_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expanding-window held-out predictions of next month's change from daily features."""
    return daily_model_run(spark, data_dir, refit=True).predictions


def build_signal_history(scores: DataFrame) -> DataFrame:
    """Each score split at zero, with the day its signal last flipped and the oil price of that day."""
    score = F.col("housing_pressure_score")
    by_day = Window.partitionBy("market").orderBy("date")
    rows = scores.withColumn("signal", score_band(score))
    before = F.lag("signal").over(by_day)
    flip = F.when(before.isNull() | (before != F.col("signal")), F.struct("date", "oil_price_usd"))
    since = F.last("_flip", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    return rows.withColumn("_flip", flip).withColumn("_since", since).select(
        "market", "date", score.alias("score"), positive_part(score).alias("score_above"), negative_part(score).alias("score_below"),
        "signal", F.col("_since.date").alias("signal_since"), F.col("_since.oil_price_usd").alias("oil_at_flip"))


def pressure_signal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signal of every scored day and since when it holds."""
    return build_signal_history(daily_model_run(spark, data_dir).scores())


def build_pressure_scores(daily_features: DataFrame, daily: DataFrame, models: DataFrame) -> DataFrame:
    """Score every day whose 17 features are present with its market's daily model."""
    rows = complete_rows(daily_features, DAILY_FEATURES, None)
    scored = score_with_models(rows.select("market", "date", *DAILY_FEATURES), models, DAILY_FEATURES,
                               ["market", "date"], "housing_pressure_score")
    oil = daily.select("market", "date", "oil_price_usd")
    return scored.join(oil, ["market", "date"], "left").select(
        "market", "date", "oil_price_usd", "housing_pressure_score")


def build_score_contributions(daily_features: DataFrame, models: DataFrame) -> DataFrame:
    """What each of the 17 features adds to every day's pressure score, or takes from it."""
    def explain(pdf: pd.DataFrame, mdf: pd.DataFrame) -> pd.DataFrame:
        columns = ["market", "date", "contributions", "baseline", "score"]
        if pdf.empty or mdf.empty:
            return pd.DataFrame(columns=columns)
        model, X = boosting.loads(mdf["spec"].iloc[0]), pdf[DAILY_FEATURES].to_numpy(np.float64)
        baseline, parts = boosting.contributions(model, X)
        return pd.DataFrame({"market": pdf["market"], "date": pdf["date"], "contributions": list(parts), "baseline": baseline,
                             "score": boosting.predict(model, X)})[columns]

    ship_package(daily_features.sparkSession)
    rows = complete_rows(daily_features, DAILY_FEATURES, None).select("market", "date", *DAILY_FEATURES)
    explained = rows.groupBy("market").cogroup(models.select("market", "spec").groupBy("market")).applyInPandas(
        explain, "market string, date date, contributions array<double>, baseline double, score double")
    named = F.arrays_zip(F.array(*[F.lit(f) for f in DAILY_FEATURES]).alias("feature"), F.col("values").alias("value"),
                         F.col("contributions").alias("contribution"))
    values = rows.select("market", "date", F.array(*[F.col(f).cast("double") for f in DAILY_FEATURES]).alias("values"))
    return explained.join(values, ["market", "date"]).select("market", "date", F.inline(named), "baseline", "score").toDF(
        "market", "date", "feature", "value", "contribution", "baseline", "score")


def score_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every daily pressure score taken apart by feature."""
    run = daily_model_run(spark, data_dir)
    return build_score_contributions(run.features, run.models)


def daily_pressure_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pressure score table and return it."""
    return save_and_reload(spark, daily_model_run(spark, data_dir).scores(), "pressure_scores")


# ---------------------------------------------------------------- importances

def build_importance_ranking(models: DataFrame) -> DataFrame:
    """Named feature importances of every saved model, ranked within model and market."""
    exploded = models.select("model", "market", F.inline(F.arrays_zip(
        F.col("features").alias("feature"), F.col("importance").alias("importance"))))
    w = Window.partitionBy("model", "market").orderBy(F.col("importance").desc(), F.col("feature"))
    return exploded.select("model", "market", "feature", "importance",
                           F.row_number().over(w).cast("int").alias("rank"))


def feature_importance_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    annual = annual_models(spark, data_dir)[2]
    monthly = monthly_models(spark, data_dir)[2]
    daily = daily_model_run(spark, data_dir).models
    return build_importance_ranking(annual.unionByName(monthly).unionByName(daily))


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of every market's models as saved after their latest fit; missing fits are made first."""
    for fit in (annual_models, monthly_models, daily_model_run):
        fit(spark, data_dir)
    return saved_metrics(spark, fits_of(spark, data_dir))
