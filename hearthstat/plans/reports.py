"""Headline figures and the per-market intelligence report.

Each report section is a per-market aggregate rendered with ``format_string``;
sections are joined by market, so every market's report is assembled in
parallel and no result is gathered on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthstat.functions.dates import month_start, wall_time
from hearthstat.functions.numeric import apply_growth, oil_band, score_band
from hearthstat.functions.text import split_header
from hearthstat.plans import assessments, housing, indicators, models, news
from hearthstat.operators.series import fill_month_gaps
from hearthstat.plans.landed import Landed
from hearthstat.session import save_and_reload, table_path
from hearthstat.sources.observations import payload_status

STALE_AFTER_DAYS = 16


def build_score_vs_actual(scores: DataFrame, monthly_features: DataFrame) -> DataFrame:
    """Monthly mean score per market on a full month spine, beside that month's actual change."""
    tagged = scores.withColumn("month", month_start(F.col("date")))
    means = tagged.groupBy("market", "month").agg(F.avg("housing_pressure_score").alias("avg_score"))
    full = fill_month_gaps(means, ["market"], ["avg_score"], carry=False)
    actual = monthly_features.select("market", F.col("date").alias("month"),
                                     F.col("benchmark_mom_pct").alias("actual_mom_pct"))
    return (full.join(actual, ["market", "month"], "left")
            .select("market", "month", "avg_score", "actual_mom_pct"))


def build_dashboard_kpis(scores: DataFrame, daily: DataFrame, monthly_features: DataFrame) -> DataFrame:
    """Latest score, its change, signal bands and the implied next benchmark per market."""
    from pyspark.sql import Window

    w = Window.partitionBy("market").orderBy("date")
    with_prev = scores.select("market", "date", "housing_pressure_score",
                              F.lag("housing_pressure_score").over(w).alias("_prev"))
    latest = with_prev.groupBy("market").agg(F.max_by(F.struct("date", "housing_pressure_score", "_prev"),
                                                      F.col("date")).alias("s"))
    latest = latest.select("market", F.col("s.date").alias("score_date"),
                           F.col("s.housing_pressure_score").alias("score"),
                           (F.col("s.housing_pressure_score") - F.col("s._prev")).alias("score_delta"))
    day = daily.select("market", F.col("date").alias("score_date"), F.col("oil_price_usd").alias("oil"),
                       F.col("overnight_rate").alias("rate"))
    last_month = monthly_features.groupBy("market").agg(
        F.max_by(F.struct("benchmark_price", "benchmark_mom_pct"), F.col("date")).alias("m"))
    out = latest.join(day, ["market", "score_date"], "left").join(last_month, "market", "left")
    return out.select(
        "market", "score_date", "score", "score_delta", score_band(F.col("score")).alias("score_band"),
        "oil", oil_band(F.col("oil")).alias("oil_band"), "rate",
        F.col("m.benchmark_price").alias("last_benchmark"), F.col("m.benchmark_mom_pct").alias("last_mom_pct"),
        apply_growth(F.col("m.benchmark_price"), F.col("score")).alias("next_benchmark"))


def build_freshness(market_series: DataFrame, closes: DataFrame, payloads: DataFrame, pages: DataFrame,
                    as_of: dt.date) -> DataFrame:
    """Latest fetch per market and source kind, its age in whole days and whether it is stale."""
    tickers = market_series.where(F.col("source") == "ticker").select(F.col("series_code").alias("ticker"),
                                                                      "market")
    ticker_last = (closes.groupBy("ticker").agg(F.max("fetched_at").alias("t")).join(tickers, "ticker")
                   .groupBy("market").agg(F.max("t").alias("last_fetch")).withColumn("source", F.lit("ticker")))
    obs_series = market_series.where(F.col("source") == "observations").select("series_code", "market")
    usable = payload_status(payloads).where("usable")
    obs_last = (usable.groupBy("series_code").agg(F.max("fetched_at").alias("t")).join(obs_series, "series_code")
                .groupBy("market").agg(F.max("t").alias("last_fetch")).withColumn("source", F.lit("observations")))
    markets = market_series.select("market").distinct()
    doc_last = (pages.groupBy("market").agg(F.max("fetched_at").alias("last_fetch"))
                .join(markets, "market").withColumn("source", F.lit("documents")))
    allsrc = ticker_last.unionByName(obs_last).unionByName(doc_last)
    age = F.datediff(F.lit(as_of).cast("date"), F.to_date("last_fetch"))
    return allsrc.select("market", "source", "last_fetch", age.cast("int").alias("age_days"),
                         (age > STALE_AFTER_DAYS).alias("stale"))


def _money(c: Column) -> Column:
    return F.when(c.isNull(), F.lit("N/A")).otherwise(F.concat(F.lit("$"), F.format_number(c, 0)))


def _count(c: Column) -> Column:
    return F.when(c.isNull(), F.lit("N/A")).otherwise(F.format_number(c, 0))


def _pct(c: Column) -> Column:
    return F.when(c.isNull(), F.lit("N/A")).otherwise(F.format_string("%+.2f%%", c))


def build_value_and_rates(panel: DataFrame, daily: DataFrame) -> DataFrame:
    """Each market's latest assessed value and growth, and its latest and highest interest rates."""
    assessed = panel.groupBy("market").agg(F.max_by(F.struct("roll_year", "avg_assessed_value", "price_yoy_pct"), F.col("roll_year"))
                                           .alias("a")).select("market", "a.*")
    day = F.datediff("date", F.lit("1970-01-01").cast("date"))
    dated = lambda c: F.when(F.col(c).isNotNull(), F.struct("date", F.col(c).alias("value")))
    present = lambda c, order: F.when(F.col(c).isNotNull(), order)
    rates = daily.groupBy("market").agg(
        F.max_by(dated("overnight_rate"), present("overnight_rate", F.col("date"))).alias("rate"),
        F.max_by(dated("overnight_rate"), present("overnight_rate", F.struct("overnight_rate", -day))).alias("peak"),
        F.max_by(dated("ca_5yr_bond_yield"), present("ca_5yr_bond_yield", F.col("date"))).alias("bond"))
    return assessed.join(rates, "market", "full").select(
        "market", "roll_year", "avg_assessed_value", "price_yoy_pct", F.col("rate.value").alias("overnight_rate"),
        F.col("rate.date").alias("rate_date"), F.col("peak.value").alias("peak_rate"), F.col("peak.date").alias("peak_date"),
        F.col("bond.value").alias("bond_yield"), F.col("bond.date").alias("bond_date"))


def _table(rows: DataFrame, name: str, order: Column, *cells: Column) -> DataFrame:
    """A market's rows as lines of a markdown table: (market, ``name``)."""
    line = F.concat(F.lit("| "), F.concat_ws(" | ", *cells), F.lit(" |"))
    lines = F.sort_array(F.collect_list(F.struct(order.alias("o"), line.alias("line"))))
    return rows.groupBy("market").agg(F.array_join(F.transform(lines, lambda x: x["line"]), "\n").alias(name))


def _headlines(matches: DataFrame) -> Column:
    """Aggregate: matched articles as a list, newest first."""
    line = F.concat(F.lit("- "), F.date_format("date", "d MMM yyyy"), F.lit(": ["), F.col("title"), F.lit("]("), F.col("url"),
                    F.lit("), "), F.col("source"))
    lines = F.sort_array(F.collect_list(F.struct((-F.datediff(F.col("date"), F.lit("1970-01-01").cast("date"))).alias("o"),
                                                 F.col("title").alias("t"), line.alias("line"))))
    return F.array_join(F.transform(lines, lambda x: x["line"]), "\n")


def build_market_report(latest: DataFrame, tails: DataFrame, kpis: DataFrame, annual: DataFrame, monthly: DataFrame,
                        matches: DataFrame, values: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One markdown report per market: outlook first, then the figures behind it, then its news.

    News that names no market would be the same in every report. It is written once
    instead, as reports without a market, one per source, which the others point to.
    """
    figures = _table(latest, "figures", F.col("property_type"), F.col("property_type"), _money(F.col("benchmark_price")),
                     _pct(F.col("benchmark_yoy_pct")), _count(F.col("sales")), _count(F.col("inventory")))
    months = latest.groupBy("market").agg(F.max("date").alias("month"))
    span = F.concat(_pct(F.col("ci_low_pct")), F.lit(" to "), _pct(F.col("ci_high_pct")))
    yearly = _table(annual, "yearly", F.col("scenario"), F.col("scenario"), _pct(F.col("pred_pct")), span, _money(F.col("pred_value")))
    next_month = _table(monthly, "next_month", F.col("scenario"), F.col("scenario"), _pct(F.col("pred_mom_pct")), span,
                        _money(F.col("pred_price")))
    oil = tails.groupBy("market").agg(F.max_by(F.struct("latest_close", "mean_30", "mean_90"), F.col("latest_date")).alias("o"))
    local = matches.where(F.col("market").isNotNull()).groupBy("market").agg(_headlines(matches).alias("local"))
    parts = values
    for part in (kpis, months, figures, yearly, next_month, oil):
        parts = parts.join(part, "market", "full")
    parts = parts.join(local, "market", "left")

    def day(c: str) -> Column:
        return F.coalesce(F.date_format(c, "d MMM yyyy"), F.lit("N/A"))

    def section(title: str, *lines: Column) -> Column:
        return F.concat_ws("\n", F.lit(f"## {title}"), F.lit(""), *lines, F.lit(""))

    missing = F.lit("None.")
    text = F.concat_ws(
        "\n", F.concat(F.lit("# "), F.col("market"), F.lit(": home prices and what moves them")), F.lit(""),
        F.concat(F.lit("Written from data fetched up to "), F.date_format(wall_time(as_of), "d MMM yyyy"), F.lit(".")), F.lit(""),
        section("Outlook",
                F.concat(F.lit("The pressure score of "), day("score_date"), F.lit(" is "), _pct(F.col("score")), F.lit(" ("),
                         F.coalesce("score_band", F.lit("N/A")), F.lit("), which takes the benchmark from "),
                         _money(F.col("last_benchmark")), F.lit(" to "), _money(F.col("next_benchmark")), F.lit(".")),
                F.lit(""), F.lit("| Next month | Change | Likely range | Benchmark |\n|---|---|---|---|"), F.coalesce("next_month", missing),
                F.lit(""), F.lit("| Next roll year | Growth | Likely range | Assessed value |\n|---|---|---|---|"), F.coalesce("yearly", missing)),
        section("Prices by type",
                F.concat(F.lit("City-wide figures of "), F.coalesce(F.date_format("month", "MMMM yyyy"), F.lit("N/A")), F.lit(".")), F.lit(""),
                F.lit("| Homes | Benchmark | In a year | Sold | For sale |\n|---|---|---|---|---|"), F.coalesce("figures", missing)),
        section("Assessed values",
                F.concat(F.lit("Mean of roll year "), F.coalesce(F.col("roll_year").cast("string"), F.lit("N/A")), F.lit(": "),
                         _money(F.col("avg_assessed_value")), F.lit(", "), _pct(F.col("price_yoy_pct")), F.lit(" on the year before."))),
        section("Oil and interest",
                F.concat(F.lit("Crude closed at "), _money(F.col("o.latest_close")), F.lit("; its last 30 closes average "),
                         _money(F.col("o.mean_30")), F.lit(", its last 90 "), _money(F.col("o.mean_90")), F.lit(". Effect on housing: "),
                         F.coalesce("oil_band", F.lit("N/A")), F.lit(".")),
                F.concat(F.lit("Overnight rate "), _pct(F.col("overnight_rate")), F.lit(" on "), day("rate_date"), F.lit(", at most "),
                         _pct(F.col("peak_rate")), F.lit(" on "), day("peak_date"), F.lit("; five-year bonds yield "),
                         _pct(F.col("bond_yield")), F.lit("."))),
        section("News of this market", F.coalesce("local", missing)),
        F.lit("News for all markets is in the reports without a market."), F.lit(""))
    general = matches.where(F.col("market").isNull()).groupBy("source").agg(_headlines(matches).alias("news")).select(
        F.lit(None).cast("string").alias("market"), F.concat(F.lit("# News for all markets, from "), F.col("source"), F.lit("\n\n"), F.col("news"))
        .alias("report"))
    return parts.select("market", text.alias("report")).union(general)


# ---------------------------------------------------------------- jobs

def score_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    run = models.daily_model_run(spark, data_dir)
    return build_score_vs_actual(run.scores(), run.monthly_features)


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    run = models.daily_model_run(spark, data_dir)
    return build_dashboard_kpis(run.scores(), run.daily, run.monthly_features)


def data_freshness(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Age of each market's latest fetched data per source (default as_of: date of the latest fetch)."""
    src = Landed(spark, data_dir)
    if as_of is None:
        as_of = src.latest_fetch("ticker_closes", "rate_observations", "stats_pages").date()
    return build_freshness(src.market_series, src.table("ticker_closes"), src.table("rate_observations"),
                           src.table("stats_pages"), as_of)


def report_value_and_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assessed value, growth and interest rates that each market's report quotes."""
    return build_value_and_rates(assessments.annual_panel(spark, data_dir), indicators.daily_panel(spark, data_dir))


def report_header_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leading comment block and body of each rendered report."""
    header, body = split_header(F.col("report_text"))
    return Landed(spark, data_dir).table("market_reports").select("report_id", "market", header.alias("header"), body.alias("body"))


def market_report_render(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reports and return (market, report); those without a market hold the general news. Models saved for the same tables are not fitted again."""
    as_of = news.default_as_of(spark, data_dir)
    run = models.daily_model_run(spark, data_dir)
    kpis = build_dashboard_kpis(run.scores(), run.daily, run.monthly_features)
    panel = models.annual_models(spark, data_dir)[0]
    report = build_market_report(
        housing.latest_period_rows(spark, data_dir), indicators.tail_means(spark, data_dir), kpis,
        models.annual_scenario_forecast(spark, data_dir), models.monthly_next_forecast(spark, data_dir),
        news.market_news_match(spark, data_dir, as_of), build_value_and_rates(panel, run.daily), as_of)
    saved = save_and_reload(spark, report, "market_reports")
    saved.select("report").write.mode("overwrite").text(table_path(spark, "market_reports_md"))
    return saved


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Statement of data_freshness at its default as_of (date of the latest fetch), used to check it.

DATA_FRESHNESS_SQL = """
WITH as_of AS (
    SELECT CAST(max(t) AS DATE) AS d FROM (
        SELECT max(fetched_at) AS t FROM ticker_closes UNION ALL SELECT max(fetched_at) FROM rate_observations
        UNION ALL SELECT max(fetched_at) FROM stats_pages)
), last AS (
    SELECT m.market, 'ticker' AS source, max(c.fetched_at) AS last_fetch
    FROM ticker_closes c JOIN market_series m ON m.series_code = c.ticker AND m.source = 'ticker'
    GROUP BY m.market
    UNION ALL
    SELECT m.market, 'observations', max(o.fetched_at)
    FROM rate_observations o JOIN market_series m ON m.series_code = o.series_code AND m.source = 'observations'
    WHERE o.http_status = 200 AND json_valid(o.payload)
      AND json_type(json_extract(o.payload, '$.observations')) = 'ARRAY'
    GROUP BY m.market
    UNION ALL
    SELECT p.market, 'documents', max(p.fetched_at) FROM stats_pages p
    WHERE p.market IN (SELECT market FROM market_series) GROUP BY p.market
)
SELECT market, source, last_fetch, CAST(a.d - CAST(last_fetch AS DATE) AS INTEGER) AS age_days,
       a.d - CAST(last_fetch AS DATE) > 16 AS stale
FROM last, as_of a
"""
