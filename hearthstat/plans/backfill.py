"""Historical document backfill: which archived capture to fetch for each month missing from history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthstat.functions.dates import month_range, month_start
from hearthstat.plans.landed import Landed
from hearthstat.session import read_if_exists, save_and_reload, table_path
from hearthstat.sources import archive


def build_period_urls(market_series: DataFrame, start: str, end: str) -> DataFrame:
    """Current-style document url of every market for every month from ``start`` to ``end``."""
    markets = market_series.select("market").distinct()
    months = markets.select("market", F.explode(month_range(start, end)).alias("month"))
    return months.select("market", "month", archive.document_url(F.col("market"), F.col("month")).alias("url"))


def build_backfill_plan(market_series: DataFrame, history: DataFrame, index: DataFrame,
                        start: str = "2019-01", end: str = "2024-12",
                        done: DataFrame | None = None) -> DataFrame:
    """Per pending (market, month): the capture to fetch, NULL where no naming style has one.

    A month is pending when the history has no row for it (and, on a rerun,
    when ``done`` does not list it). Styles are tried in order; within the
    first style having a status-200 capture the earliest capture wins.
    """
    markets = market_series.select("market").distinct()
    months = markets.select("market", F.explode(month_range(start, end)).alias("month"))
    loaded = history.select("market", month_start(F.col("date")).alias("month")).distinct()
    pending = months.join(loaded, ["market", "month"], "left_anti")
    if done is not None:
        pending = pending.join(done.select("market", "month"), ["market", "month"], "left_anti")

    styles = F.array(*[F.struct(F.lit(i + 1).alias("style"),
                                archive.document_url(F.col("market"), F.col("month"), s).alias("original"))
                       for i, s in enumerate(archive.NAME_STYLES)])
    candidates = pending.select("market", "month", F.inline(styles))
    ok = archive.successful_captures(index).select("original", "capture_ts")
    hits = candidates.join(ok, "original")
    best = hits.groupBy("market", "month").agg(
        F.min_by(F.struct("original", "capture_ts"), F.struct("style", "capture_ts")).alias("_b"))
    plan = pending.join(best, ["market", "month"], "left")
    return plan.select("market", "month", F.col("_b.original").alias("original"),
                       F.col("_b.capture_ts").alias("capture_ts"),
                       archive.fetch_url(F.col("_b.capture_ts"), F.col("_b.original")).alias("fetch_url"))


# ---------------------------------------------------------------- jobs

def capture_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive.first_captures(Landed(spark, data_dir).table("snapshot_index"))


def period_urls(spark: SparkSession, data_dir: str, start: str = "2025-01", end: str = "2026-06") -> DataFrame:
    return build_period_urls(Landed(spark, data_dir).market_series, start, end)


FETCHED_SCHEMA = "market STRING, month DATE"


def history_backfill_plan(spark: SparkSession, data_dir: str, start: str = "2019-01",
                          end: str = "2024-12") -> DataFrame:
    """Write the backfill plan and the months without any capture, and return the plan.

    Rerunnable: months listed in the ``backfill_fetched`` table (written by the
    fetch step after a document lands) are skipped, as are months already in
    the history, and both outputs are overwritten as a whole.
    """
    src = Landed(spark, data_dir)
    done = read_if_exists(spark, table_path(spark, "backfill_fetched"), FETCHED_SCHEMA)
    plan = save_and_reload(spark, build_backfill_plan(src.market_series, src.table("housing_stats"),
                                                      src.table("snapshot_index"), start, end, done),
                           "backfill_plan")
    save_and_reload(spark, plan.where(F.col("capture_ts").isNull()).select("market", "month"),
                    "backfill_no_capture")
    return plan


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Statements of the same results over the landed tables, used to check the jobs.

CAPTURE_PICK_SQL = """
SELECT original, min(capture_ts) AS capture_ts, arg_min(length, (capture_ts, -length)) AS length,
       count(*) AS captures
FROM snapshot_index WHERE statuscode = '200' GROUP BY original
"""

PERIOD_URLS_SQL = """
WITH markets AS (SELECT DISTINCT market FROM market_series),
months AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2026-06-01', INTERVAL 1 MONTH)) AS DATE)
           AS month)
SELECT market, month, 'https://stats.' || lower(market) || '-realtors.example/documents/'
       || strftime(month, '%m') || '_' || strftime(month, '%Y') || '_Monthly_Stats_Package.pdf' AS url
FROM markets, months
"""

HISTORY_BACKFILL_PLAN_SQL = """
WITH markets AS (SELECT DISTINCT market FROM market_series),
months AS (SELECT CAST(unnest(generate_series(DATE '2019-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE)
           AS month),
pending AS (
    SELECT market, month FROM markets, months
    WHERE NOT EXISTS (SELECT 1 FROM housing_stats h
                      WHERE h.market = markets.market AND date_trunc('month', h.date) = months.month)
), cand AS (
    SELECT market, month, 1 AS style, 'https://stats.' || lower(market) || '-realtors.example/documents/'
           || strftime(month, '%m %Y Monthly Stats Package.pdf') AS original FROM pending
    UNION ALL
    SELECT market, month, 2, 'https://stats.' || lower(market) || '-realtors.example/documents/'
           || strftime(month, '%m_%Y_Monthly Stats Package.pdf') FROM pending
    UNION ALL
    SELECT market, month, 3, 'https://stats.' || lower(market) || '-realtors.example/documents/'
           || strftime(month, '%m_%Y_Monthly_Stats_Package.pdf') FROM pending
), hits AS (
    SELECT c.market, c.month, c.style, c.original, i.capture_ts,
           row_number() OVER (PARTITION BY c.market, c.month ORDER BY c.style, i.capture_ts) AS rn
    FROM cand c JOIN snapshot_index i ON i.original = c.original AND i.statuscode = '200'
)
SELECT p.market, p.month, h.original, h.capture_ts,
       'http://archive.example/web/' || h.capture_ts || 'if_/' || h.original AS fetch_url
FROM pending p LEFT JOIN hits h ON h.market = p.market AND h.month = p.month AND h.rn = 1
"""
