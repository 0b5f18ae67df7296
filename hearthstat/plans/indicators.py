"""Market indicator panels: clean daily values, align them per market, resample to months and years.

Data flow::

    ticker_closes ----> clean closes --\
                                        +--> daily panel --> monthly panel --> annual rollup
    rate_observations -> parse payloads /        (market, date)   (market, month)  (market, year)

Every step is keyed by series or market. The only joins are with
``market_series`` (a few rows per market; AQE broadcasts it after measuring it)
and calendar spines built per market with ``sequence``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthstat.functions.dates import month_start
from hearthstat.operators.series import fill_month_gaps, forward_fill, latest_rows, resample_last
from hearthstat.plans.landed import Landed
from hearthstat.session import save_and_reload
from hearthstat.sources.observations import RATE_PAYLOAD_PARSE_SQL, parse_rate_payloads, quarantined_payloads
from hearthstat.sources.tickers import TICKER_CLOSE_CLEAN_SQL, clean_closes

# The six daily measures of every market, in panel column order.
MEASURES = ["oil_price_usd", "cadusd_rate", "natgas_price", "alberta_etf", "overnight_rate", "ca_5yr_bond_yield"]


# ---------------------------------------------------------------- builders

def build_daily_panel(market_series: DataFrame, closes: DataFrame, rates: DataFrame) -> DataFrame:
    """Six measures per (market, date) on the union of the market's dates, without filling.

    ``closes`` is the cleaned (ticker, trade_date, close) table and ``rates`` the
    parsed (series_code, obs_date, value) table. A (market, date) appears when at
    least one of its series has a non-null value that day.
    """
    ticker_values = closes.select(F.col("ticker").alias("series_code"), F.col("trade_date").alias("date"),
                                  F.col("close").alias("value"), F.lit("ticker").alias("source"))
    rate_values = rates.select("series_code", F.col("obs_date").alias("date"), "value",
                               F.lit("observations").alias("source"))
    values = ticker_values.unionByName(rate_values).where(F.col("value").isNotNull())
    series = market_series.select("series_code", "source", "market", "measure")
    joined = values.join(series, ["series_code", "source"])
    return joined.groupBy("market", "date").pivot("measure", MEASURES).agg(F.max("value"))


def build_monthly_panel(daily: DataFrame) -> DataFrame:
    """Month-start rows per market: last non-null value in the month, carried over empty months."""
    monthly = resample_last(daily.withColumn("month", month_start(F.col("date"))),
                            ["market"], "date", MEASURES, "month").where(F.col("month").isNotNull())
    filled = forward_fill(monthly, ["market"], "month", MEASURES)
    return fill_month_gaps(filled.select("market", "month", *MEASURES), ["market"], MEASURES, carry=True)


def build_annual_rollup(monthly: DataFrame) -> DataFrame:
    """Calendar-year means and year-end values of the filled monthly indicators."""
    month = F.col("month")

    def last_in_year(c: str):
        return F.max_by(c, F.when(F.col(c).isNotNull(), month))

    return monthly.groupBy("market", F.year("month").alias("year")).agg(
        F.avg("oil_price_usd").alias("oil_price_avg"),
        F.avg("overnight_rate").alias("overnight_rate_avg"),
        F.avg("ca_5yr_bond_yield").alias("bond_yield_avg"),
        F.avg("cadusd_rate").alias("cadusd_avg"),
        F.avg("natgas_price").alias("natgas_avg"),
        F.avg("alberta_etf").alias("alberta_etf_avg"),
        last_in_year("oil_price_usd").alias("oil_price_dec"),
        last_in_year("overnight_rate").alias("overnight_rate_dec"),
    )


def build_current_month_extension(monthly: DataFrame, as_of: dt.date) -> DataFrame:
    """Monthly rows plus, per market lacking ``as_of``'s month, a copy of its latest row for that month.

    A market whose latest month is after ``as_of`` gets nothing added. The
    latest row of each market is found with a window over the market's months
    and emits its copy beside itself, so the panel is read once.
    """
    target = F.trunc(F.lit(as_of).cast("date"), "month")
    month = F.col("month")
    with_last = monthly.withColumn("_last", F.max("month").over(Window.partitionBy("market")))
    last = F.col("_last")
    months = F.when((month == last) & (last < target), F.array(month, target)).otherwise(F.array(month))
    return with_last.select("market", F.explode(months).alias("month"), *MEASURES)


def build_monthly_mean(closes: DataFrame) -> DataFrame:
    """Monthly mean close per ticker on a complete month spine (empty months are NULL rows)."""
    tagged = closes.withColumn("month", month_start(F.col("trade_date")))
    means = tagged.groupBy("ticker", "month").agg(F.avg("close").alias("mean_close"),
                                                  F.count("close").alias("days"))
    full = fill_month_gaps(means, ["ticker"], ["mean_close", "days"], carry=False)
    return full.select("ticker", "month", "mean_close", F.coalesce("days", F.lit(0)).alias("days"))


def build_trailing_window(closes: DataFrame, days: int) -> DataFrame:
    """Rows of each ticker within ``days`` calendar days of that ticker's latest date.

    The per-ticker latest date is a small aggregate joined back by ticker; AQE
    broadcasts it, so the closes themselves are not shuffled again.
    """
    latest = closes.groupBy("ticker").agg(F.max("trade_date").alias("_latest"))
    return (closes.join(latest, "ticker")
            .where(F.col("trade_date") >= F.date_sub("_latest", days))
            .select("ticker", "trade_date", "close"))


def crude_tickers(market_series: DataFrame) -> DataFrame:
    """Ticker series whose measure is the crude oil price, with their market."""
    return (market_series.where((F.col("measure") == "oil_price_usd") & (F.col("source") == "ticker"))
            .select(F.col("series_code").alias("ticker"), "market"))


def build_tail_means(closes: DataFrame, market_series: DataFrame) -> DataFrame:
    """Latest close and trailing means (30, 90 rows; last 31 January rows) of every crude series.

    One window sorts each ticker newest first; the January rank is a running
    count of January rows in that same order, so no second sort is needed.
    """
    crude = closes.join(crude_tickers(market_series), "ticker")
    newest_first = Window.partitionBy("ticker").orderBy(F.col("trade_date").desc())
    is_jan = (F.month("trade_date") == 1).cast("int")
    ranked = crude.select(
        "ticker", "market", "trade_date", "close",
        F.row_number().over(newest_first).alias("rn"),
        F.when(is_jan == 1, F.sum(is_jan).over(newest_first.rowsBetween(Window.unboundedPreceding, 0)))
        .alias("jan_rn"))
    return ranked.groupBy("ticker", "market").agg(
        F.max("trade_date").alias("latest_date"),
        F.max_by("close", "trade_date").alias("latest_close"),
        F.avg(F.when(F.col("rn") <= 30, F.col("close"))).alias("mean_30"),
        F.avg(F.when(F.col("rn") <= 90, F.col("close"))).alias("mean_90"),
        F.avg(F.when(F.col("jan_rn") <= 31, F.col("close"))).alias("jan_mean_31"),
    )


def build_histogram(closes: DataFrame, market_series: DataFrame, rows: int = 90, bins: int = 20) -> DataFrame:
    """Equal-width histogram of the non-null closes among the last ``rows`` rows of each crude ticker."""
    crude = closes.join(crude_tickers(market_series), "ticker")
    values = latest_rows(crude, ["ticker"], "trade_date", rows, "rn").where(F.col("close").isNotNull())
    bounds = values.groupBy("ticker").agg(F.min("close").alias("_lo"), F.max("close").alias("_hi"))
    with_b = values.join(bounds, "ticker")
    span = F.col("_hi") - F.col("_lo")
    bin_no = F.when(span == 0, F.lit(1)).otherwise(
        F.least(F.lit(bins), (F.floor((F.col("close") - F.col("_lo")) / span * bins) + 1).cast("int")))
    counted = with_b.groupBy("ticker", bin_no.alias("bin"), "_lo", "_hi").agg(F.count("*").alias("count"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    return counted.select(
        "ticker", F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + (F.col("bin") - 1) * width).alias("lo"),
        F.when(F.col("bin") == bins, F.col("_hi")).otherwise(F.col("_lo") + F.col("bin") * width).alias("hi"),
        "count")


# ---------------------------------------------------------------- jobs

def ticker_close_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """One close per ticker and trading date, latest fetch winning."""
    return clean_closes(Landed(spark, data_dir).table("ticker_closes"))


def rate_payload_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed observation values; unreadable payloads are written to a quarantine table."""
    payloads = Landed(spark, data_dir).table("rate_observations")
    save_and_reload(spark, quarantined_payloads(payloads), "rate_payload_quarantine")
    return save_and_reload(spark, parse_rate_payloads(payloads), "rate_observations_parsed")


def daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily panel computed from the landed tables (not written)."""
    src = Landed(spark, data_dir)
    return build_daily_panel(src.market_series, clean_closes(src.table("ticker_closes")),
                             parse_rate_payloads(src.table("rate_observations")))


def daily_indicator_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily indicator panel partitioned by market and return it."""
    cols = ["market", "date", *MEASURES]
    saved = save_and_reload(spark, daily_panel(spark, data_dir), "daily_indicators", ["market"])
    return saved.select(*cols)


def monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_monthly_panel(daily_panel(spark, data_dir))


def monthly_indicator_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly indicator panel and return it."""
    return save_and_reload(spark, monthly_panel(spark, data_dir), "monthly_indicators")


def annual_indicator_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_annual_rollup(monthly_panel(spark, data_dir))


def current_month_extension(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Monthly indicators extended to ``as_of``'s month (default: date of the latest fetch)."""
    src = Landed(spark, data_dir)
    if as_of is None:
        as_of = src.latest_fetch("ticker_closes", "rate_observations").date()
    return build_current_month_extension(monthly_panel(spark, data_dir), as_of)


def monthly_mean_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_monthly_mean(ticker_close_clean(spark, data_dir))


def latest_n_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The last ``n`` cleaned closes of every ticker, ``pos`` 1 for the latest."""
    rows = latest_rows(ticker_close_clean(spark, data_dir), ["ticker"], "trade_date", n)
    return rows.select("ticker", "trade_date", "close", F.col("pos").cast("int").alias("pos"))


def trailing_window_rows(spark: SparkSession, data_dir: str, days: int = 90) -> DataFrame:
    return build_trailing_window(ticker_close_clean(spark, data_dir), days)


def tail_means(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Landed(spark, data_dir)
    return build_tail_means(clean_closes(src.table("ticker_closes")), src.market_series)


def oil_histogram_90d(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Landed(spark, data_dir)
    return build_histogram(clean_closes(src.table("ticker_closes")), src.market_series)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Statements of the same results over the landed tables, used to check the jobs.

DAILY_INDICATOR_PANEL_SQL = f"""
WITH closes AS ({TICKER_CLOSE_CLEAN_SQL}), rates AS ({RATE_PAYLOAD_PARSE_SQL}),
vals AS (
    SELECT ticker AS series_code, 'ticker' AS source, trade_date AS date, close AS value FROM closes
    UNION ALL
    SELECT series_code, 'observations' AS source, obs_date AS date, value FROM rates
), j AS (
    SELECT m.market, m.measure, v.date, v.value FROM vals v
    JOIN market_series m ON m.series_code = v.series_code AND m.source = v.source
    WHERE v.value IS NOT NULL
)
SELECT market, date,
       max(value) FILTER (WHERE measure = 'oil_price_usd') AS oil_price_usd,
       max(value) FILTER (WHERE measure = 'cadusd_rate') AS cadusd_rate,
       max(value) FILTER (WHERE measure = 'natgas_price') AS natgas_price,
       max(value) FILTER (WHERE measure = 'alberta_etf') AS alberta_etf,
       max(value) FILTER (WHERE measure = 'overnight_rate') AS overnight_rate,
       max(value) FILTER (WHERE measure = 'ca_5yr_bond_yield') AS ca_5yr_bond_yield
FROM j GROUP BY market, date
"""

MONTHLY_INDICATOR_PANEL_SQL = f"""
WITH daily AS ({DAILY_INDICATOR_PANEL_SQL}),
m AS (
    SELECT market, CAST(date_trunc('month', date) AS DATE) AS month,
           arg_max(oil_price_usd, date) FILTER (WHERE oil_price_usd IS NOT NULL) AS oil_price_usd,
           arg_max(cadusd_rate, date) FILTER (WHERE cadusd_rate IS NOT NULL) AS cadusd_rate,
           arg_max(natgas_price, date) FILTER (WHERE natgas_price IS NOT NULL) AS natgas_price,
           arg_max(alberta_etf, date) FILTER (WHERE alberta_etf IS NOT NULL) AS alberta_etf,
           arg_max(overnight_rate, date) FILTER (WHERE overnight_rate IS NOT NULL) AS overnight_rate,
           arg_max(ca_5yr_bond_yield, date) FILTER (WHERE ca_5yr_bond_yield IS NOT NULL) AS ca_5yr_bond_yield
    FROM daily GROUP BY 1, 2
), bounds AS (SELECT market, min(month) AS lo, max(month) AS hi FROM m GROUP BY market),
spine AS (SELECT market, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM bounds)
SELECT s.market, s.month,
       last_value(m.oil_price_usd IGNORE NULLS) OVER w AS oil_price_usd,
       last_value(m.cadusd_rate IGNORE NULLS) OVER w AS cadusd_rate,
       last_value(m.natgas_price IGNORE NULLS) OVER w AS natgas_price,
       last_value(m.alberta_etf IGNORE NULLS) OVER w AS alberta_etf,
       last_value(m.overnight_rate IGNORE NULLS) OVER w AS overnight_rate,
       last_value(m.ca_5yr_bond_yield IGNORE NULLS) OVER w AS ca_5yr_bond_yield
FROM spine s LEFT JOIN m ON m.market = s.market AND m.month = s.month
WINDOW w AS (PARTITION BY s.market ORDER BY s.month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

ANNUAL_INDICATOR_ROLLUP_SQL = f"""
WITH monthly AS ({MONTHLY_INDICATOR_PANEL_SQL})
SELECT market, CAST(year(month) AS INTEGER) AS year,
       avg(oil_price_usd) AS oil_price_avg, avg(overnight_rate) AS overnight_rate_avg,
       avg(ca_5yr_bond_yield) AS bond_yield_avg, avg(cadusd_rate) AS cadusd_avg,
       avg(natgas_price) AS natgas_avg, avg(alberta_etf) AS alberta_etf_avg,
       arg_max(oil_price_usd, month) FILTER (WHERE oil_price_usd IS NOT NULL) AS oil_price_dec,
       arg_max(overnight_rate, month) FILTER (WHERE overnight_rate IS NOT NULL) AS overnight_rate_dec
FROM monthly GROUP BY 1, 2
"""

CURRENT_MONTH_EXTENSION_SQL = f"""
WITH monthly AS ({MONTHLY_INDICATOR_PANEL_SQL}),
target AS (
    SELECT CAST(date_trunc('month', max(t)) AS DATE) AS month FROM (
        SELECT max(fetched_at) AS t FROM ticker_closes UNION ALL SELECT max(fetched_at) FROM rate_observations)
), latest AS (
    SELECT *, row_number() OVER (PARTITION BY market ORDER BY month DESC) AS rn FROM monthly
)
SELECT market, month, oil_price_usd, cadusd_rate, natgas_price, alberta_etf, overnight_rate, ca_5yr_bond_yield
FROM monthly
UNION ALL
SELECT l.market, t.month, l.oil_price_usd, l.cadusd_rate, l.natgas_price, l.alberta_etf, l.overnight_rate,
       l.ca_5yr_bond_yield
FROM latest l, target t WHERE l.rn = 1 AND l.month < t.month
"""

MONTHLY_MEAN_RESAMPLE_SQL = f"""
WITH closes AS ({TICKER_CLOSE_CLEAN_SQL}),
t AS (SELECT ticker, CAST(date_trunc('month', trade_date) AS DATE) AS month, close FROM closes),
means AS (SELECT ticker, month, avg(close) AS mean_close, count(close) AS days FROM t GROUP BY 1, 2),
bounds AS (SELECT ticker, min(month) AS lo, max(month) AS hi FROM t GROUP BY 1),
spine AS (SELECT ticker, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM bounds)
SELECT s.ticker, s.month, m.mean_close, coalesce(m.days, 0) AS days
FROM spine s LEFT JOIN means m ON m.ticker = s.ticker AND m.month = s.month
"""

LATEST_N_ROWS_SQL = f"""
WITH closes AS ({TICKER_CLOSE_CLEAN_SQL})
SELECT ticker, trade_date, close, pos FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) AS INTEGER) AS pos FROM closes)
WHERE pos <= 20
"""

TRAILING_WINDOW_ROWS_SQL = f"""
WITH closes AS ({TICKER_CLOSE_CLEAN_SQL})
SELECT ticker, trade_date, close FROM (
    SELECT *, max(trade_date) OVER (PARTITION BY ticker) AS latest FROM closes)
WHERE trade_date >= latest - INTERVAL 90 DAY
"""

TAIL_MEANS_SQL = f"""
WITH closes AS ({TICKER_CLOSE_CLEAN_SQL}),
crude AS (
    SELECT c.*, m.market FROM closes c JOIN market_series m
    ON m.series_code = c.ticker AND m.measure = 'oil_price_usd' AND m.source = 'ticker'
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) AS rn FROM crude
), jan AS (
    SELECT ticker, trade_date, row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) AS jrn
    FROM crude WHERE month(trade_date) = 1
)
SELECT r.ticker, r.market, max(r.trade_date) AS latest_date,
       max(r.close) FILTER (WHERE r.rn = 1) AS latest_close,
       avg(r.close) FILTER (WHERE r.rn <= 30) AS mean_30,
       avg(r.close) FILTER (WHERE r.rn <= 90) AS mean_90,
       avg(r.close) FILTER (WHERE j.jrn <= 31) AS jan_mean_31
FROM ranked r LEFT JOIN jan j ON j.ticker = r.ticker AND j.trade_date = r.trade_date
GROUP BY r.ticker, r.market
"""

OIL_HISTOGRAM_90D_SQL = f"""
WITH closes AS ({TICKER_CLOSE_CLEAN_SQL}),
crude AS (
    SELECT c.* FROM closes c JOIN market_series m
    ON m.series_code = c.ticker AND m.measure = 'oil_price_usd' AND m.source = 'ticker'
), last90 AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) AS rn FROM crude)
    WHERE rn <= 90 AND close IS NOT NULL
), b AS (
    SELECT l.*, min(close) OVER (PARTITION BY ticker) AS lo_, max(close) OVER (PARTITION BY ticker) AS hi_
    FROM last90 l
), binned AS (
    SELECT ticker, lo_, hi_,
           CASE WHEN hi_ = lo_ THEN 1 ELSE least(20, CAST(floor((close - lo_) / (hi_ - lo_) * 20) AS INTEGER) + 1) END
           AS bin
    FROM b
)
SELECT ticker, bin, lo_ + (bin - 1) * ((hi_ - lo_) / 20) AS lo,
       CASE WHEN bin = 20 THEN hi_ ELSE lo_ + bin * ((hi_ - lo_) / 20) END AS hi, count(*) AS count
FROM binned GROUP BY ticker, bin, lo_, hi_
"""
