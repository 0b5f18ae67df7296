"""Full refresh: ingestion, panels, models, news and reports for all markets.

Steps run in dependency order. Each step writes its tables to the shared
folder and later steps read those tables instead of recomputing them, so the
lineage of every step starts at written files (a lost executor costs one
step's work, not the whole chain). A failed step is recorded and the run goes
on; steps that need its tables fail in turn and are recorded too, while
independent steps still complete. The result is a table of step outcomes.
"""

from __future__ import annotations

import time
import traceback
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearthstat.plans import assessments, backfill, features, housing, indicators, models, news, reports
from hearthstat.plans.landed import Landed
from hearthstat.session import save_and_reload, table_path
from hearthstat.sources import documents as docs
from hearthstat.sources import feeds
from hearthstat.sources.observations import parse_rate_payloads, quarantined_payloads
from hearthstat.sources.tickers import clean_closes

OUTCOME_SCHEMA = T.StructType([
    T.StructField("step_no", T.IntegerType()), T.StructField("step", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("rows", T.LongType()),
    T.StructField("seconds", T.DoubleType()), T.StructField("error", T.StringType()),
])


class Refresh:
    """The steps of one refresh over the landed tables under ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.src = Landed(spark, data_dir)
        self.data_dir = data_dir
        self.saved: dict[str, DataFrame] = {}

    @cached_property
    def fits(self) -> str:
        """Where all jobs look for the fits of these tables."""
        return models.fits_of(self.spark, self.data_dir)

    def read(self, name: str) -> DataFrame:
        """A table that this run has saved; versions of earlier runs or other folders never stand in for it."""
        if name not in self.saved:
            raise LookupError(f"this run has not saved {name}")
        return self.saved[name]

    def save(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        self.saved[name] = save_and_reload(self.spark, df, name, partition_by)
        return self.saved[name]

    # -- ingestion
    def closes(self) -> DataFrame:
        return self.save(clean_closes(self.src.table("ticker_closes")), "ticker_closes_clean")

    def rates(self) -> DataFrame:
        payloads = self.src.table("rate_observations")
        self.save(quarantined_payloads(payloads), "rate_payload_quarantine")
        return self.save(parse_rate_payloads(payloads), "rate_observations_parsed")

    def daily_panel(self) -> DataFrame:
        panel = indicators.build_daily_panel(self.src.market_series, self.read("ticker_closes_clean"),
                                             self.read("rate_observations_parsed"))
        return self.save(panel, "daily_indicators", ["market"])

    def monthly_indicators(self) -> DataFrame:
        return self.save(indicators.build_monthly_panel(self.read("daily_indicators")), "monthly_indicators")

    def housing_extract(self) -> DataFrame:
        pages = self.src.table("stats_pages")
        self.save(docs.document_validation(pages).where(~F.col("valid")), "skipped_documents")
        return self.save(housing.build_extracted_stats(pages), "extracted_housing_stats")

    def housing_history(self) -> DataFrame:
        merged = housing.build_history_merge(self.src.table("housing_stats"), self.read("extracted_housing_stats"))
        return self.save(merged, "housing_history")

    def backfill_plan(self) -> DataFrame:
        return backfill.history_backfill_plan(self.spark, self.data_dir)

    def housing_starts(self) -> DataFrame:
        return self.save(housing.build_housing_starts(self.src.table("housing_starts")), "housing_starts")

    # -- panels and features
    def monthly_panel(self) -> DataFrame:
        panel = housing.build_monthly_housing_panel(self.read("housing_history"), self.read("monthly_indicators"))
        return self.save(panel, "monthly_panel")

    def monthly_features(self) -> DataFrame:
        series = features.total_residential_series(self.read("monthly_panel"))
        return self.save(features.build_monthly_features(series), "monthly_features")

    def annual_panel(self) -> DataFrame:
        yearly = assessments.build_yearly_summary(self.src.table("parcel_assessments"))
        rollup = indicators.build_annual_rollup(self.read("monthly_indicators"))
        return self.save(assessments.build_annual_panel(yearly, rollup), "annual_panel")

    # -- models
    def annual_model(self) -> DataFrame:
        panel = self.read("annual_panel")
        preds, fitted = models.fit_annual(self.spark, panel, self.fits)
        forecast = models.build_annual_forecast(panel, preds, fitted, self.read("daily_indicators"),
                                                self.src.table("scenario_overrides"))
        return self.save(forecast, "annual_forecast")

    def monthly_model(self) -> DataFrame:
        preds, fitted = models.fit_monthly(self.spark, self.read("monthly_features"), self.fits)
        series = features.total_residential_series(self.read("monthly_panel"))
        forecast = models.build_monthly_forecast(series, preds, fitted, self.src.table("scenario_overrides"))
        return self.save(forecast, "monthly_forecast")

    def pressure_scores(self) -> DataFrame:
        run = models.fit_daily(self.spark, self.read("daily_indicators"), self.read("monthly_features"), self.fits)
        return self.save(run.scores(), "pressure_scores")

    # -- news and report
    def articles(self) -> DataFrame:
        fetches = self.src.table("feed_payloads")
        self.save(feeds.unusable_fetches(fetches), "unusable_feed_fetches")
        as_of = self.src.latest_fetch("feed_payloads")
        built = news.build_articles(fetches, self.src.table("keyword_rules"), as_of)
        return self.save(built.orderBy(F.col("date").desc(), "title"), "articles")

    def digest(self) -> DataFrame:
        digest = self.save(news.build_digest(self.read("articles")), "news_digest")
        digest.orderBy("source").select("markdown").write.mode("overwrite").text(
            table_path(self.spark, "news_digest_md"))
        return digest

    def report(self) -> DataFrame:
        closes = self.read("ticker_closes_clean")
        kpis = reports.build_dashboard_kpis(self.read("pressure_scores"), self.read("daily_indicators"),
                                            self.read("monthly_features"))
        report = reports.build_market_report(
            housing.build_latest_period(self.read("housing_history")),
            indicators.build_tail_means(closes, self.src.market_series), kpis,
            self.read("annual_forecast"), self.read("monthly_forecast"),
            news.build_market_matches(self.read("articles"), self.src.market_series),
            reports.build_value_and_rates(self.read("annual_panel"), self.read("daily_indicators")), self.src.latest_fetch("feed_payloads"))
        saved = self.save(report, "market_reports")
        saved.select("report").write.mode("overwrite").text(table_path(self.spark, "market_reports_md"))
        return saved

    def steps(self) -> list[tuple[str, Callable[[], DataFrame]]]:
        return [
            ("ticker_close_clean", self.closes), ("rate_payload_parse", self.rates),
            ("daily_indicator_panel", self.daily_panel), ("monthly_indicator_panel", self.monthly_indicators),
            ("housing_stats_extract", self.housing_extract), ("housing_history_merge", self.housing_history),
            ("history_backfill_plan", self.backfill_plan), ("housing_starts_load", self.housing_starts),
            ("monthly_panel_build", self.monthly_panel), ("monthly_feature_build", self.monthly_features),
            ("annual_panel_build", self.annual_panel), ("annual_growth_model", self.annual_model),
            ("monthly_growth_model", self.monthly_model), ("daily_pressure_scores", self.pressure_scores),
            ("news_ingest", self.articles), ("news_digest_render", self.digest),
            ("market_report_render", self.report),
        ]


def run_steps(spark: SparkSession, steps: list[tuple[str, Callable[[], DataFrame]]]) -> DataFrame:
    """Run steps in order, recording each outcome; a failure never stops the run."""
    outcomes = []
    for i, (name, step) in enumerate(steps, start=1):
        started = time.time()
        try:
            rows = step().count()
            outcomes.append((i, name, "ok", rows, time.time() - started, None))
        except Exception as err:  # record the failure and go on with the next step
            detail = "".join(traceback.format_exception_only(type(err), err)).strip()
            outcomes.append((i, name, "failed", None, time.time() - started, detail))
    return save_and_reload(spark, spark.createDataFrame(outcomes, OUTCOME_SCHEMA), "refresh_runs")


def full_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every step for all markets; return (step_no, step, status, rows, seconds, error)."""
    return run_steps(spark, Refresh(spark, data_dir).steps())
