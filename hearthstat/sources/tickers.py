"""Ticker closes as fetched: repeated rows, restatements, late fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthstat.operators.series import keep_latest_value


def clean_closes(closes: DataFrame) -> DataFrame:
    """One close per (ticker, trade_date): the latest fetch's non-null close wins.

    Equal fetch times keep the greater close; a pair whose closes are all NULL
    keeps a NULL close. Exact repeats count once by construction, and weekend
    dates are kept as given.
    """
    return keep_latest_value(closes, ["ticker", "trade_date"], "close", "fetched_at")


# DuckDB statement of the cleaned closes, used to check clean_closes.
TICKER_CLOSE_CLEAN_SQL = """
SELECT k.ticker, k.trade_date, b.close
FROM (SELECT DISTINCT ticker, trade_date FROM ticker_closes) k
LEFT JOIN (
    SELECT ticker, trade_date, close,
           row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at DESC, close DESC) AS rn
    FROM ticker_closes WHERE close IS NOT NULL
) b ON b.ticker = k.ticker AND b.trade_date = k.trade_date AND b.rn = 1
"""
