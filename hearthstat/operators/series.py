"""Keyed time-series operators.

Every operator takes the series keys and the time column explicitly: row order
is never implicit, and windows are always partitioned by series so that no
window runs in a single task over all data. Lags and rolling windows count
rows, not calendar periods.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def series_window(keys: list[str], time: str):
    """Rows of each series in time order."""
    return Window.partitionBy(*keys).orderBy(time)


def latest_by(value: Column, time: Column, tie: Column | None = None) -> Column:
    """Aggregate: the non-null ``value`` at the greatest ``time`` (ties: greater ``tie``).

    NULL when every value is NULL. Rows whose value is NULL never win.
    """
    order = F.struct(time, tie if tie is not None else value)
    return F.max_by(value, F.when(value.isNotNull(), order))


def keep_latest_value(df: DataFrame, keys: list[str], value: str, time: str, out: str | None = None) -> DataFrame:
    """One row per key: the non-null value of the latest ``time``, ties keeping the greater value.

    A key whose values are all NULL keeps one row with a NULL value. This is a
    plain aggregate, so Spark combines map-side before shuffling on the keys.
    """
    v = F.col(value)
    return df.groupBy(*keys).agg(latest_by(v, F.col(time)).alias(out or value))


def forward_fill(df: DataFrame, keys: list[str], time: str, cols: list[str]) -> DataFrame:
    """Carry the last non-null value forward without limit; leading NULLs stay NULL."""
    w = series_window(keys, time).rowsBetween(Window.unboundedPreceding, 0)
    return df.select(*[F.last(c, ignorenulls=True).over(w).alias(c) if c in cols else F.col(c)
                       for c in df.columns])


def lag_of(col: str, n: int, keys: list[str], time: str) -> Column:
    """Value ``n`` rows earlier in the series."""
    return F.lag(col, n).over(series_window(keys, time))


def prior_mean(col: str, n: int, keys: list[str], time: str) -> Column:
    """Mean of the previous ``n`` rows (not this one); NULL unless all n are present."""
    w = series_window(keys, time).rowsBetween(-n, -1)
    return F.when(F.count(col).over(w) == n, F.avg(col).over(w))


def rolling_mean(col: str, n: int, keys: list[str], time: str) -> Column:
    """Mean of the non-null values over this row and the previous n - 1 rows."""
    w = series_window(keys, time).rowsBetween(1 - n, 0)
    return F.avg(col).over(w)


def momentum(col: str, n: int, keys: list[str], time: str) -> Column:
    """value / value n rows earlier - 1; NULL on NULL or a zero base."""
    base = F.lag(col, n).over(series_window(keys, time))
    return F.when(base != 0, F.col(col) / base - 1.0)


def fill_month_gaps(df: DataFrame, keys: list[str], cols: list[str], carry: bool,
                    month_col: str = "month") -> DataFrame:
    """Add the calendar months missing between each key's rows.

    Every row is followed by one row per month up to (not including) the key's
    next month, so each key covers its first to last month. Added months keep
    the row's ``cols`` when ``carry`` is true and hold NULL otherwise; other
    columns are copied. One window sorts each key by month and ``sequence``
    generates the gap months beside it, so neither a per-key calendar nor a
    join back to it is needed. Rows with a NULL month are dropped.
    """
    month = F.col(month_col)
    nxt = F.lead(month_col).over(Window.partitionBy(*keys).orderBy(month_col))
    last = F.greatest(F.coalesce(F.add_months(nxt, -1), month), month)
    spans = df.where(month.isNotNull()).withColumn(
        "_months", F.sequence(month, last, F.expr("INTERVAL 1 MONTH")))
    rows = spans.select(*[c for c in df.columns if c != month_col], "_months",
                        F.posexplode("_months").alias("_gap", "_month"))
    out = []
    for c in df.columns:
        if c == month_col:
            out.append(F.col("_month").alias(month_col))
        elif c in cols and not carry:
            out.append(F.when(F.col("_gap") == 0, F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return rows.select(*out)


def resample_last(df: DataFrame, keys: list[str], time: str, cols: list[str], period_col: str) -> DataFrame:
    """Per key and period: each column's non-null value at the latest time in the period."""
    t = F.col(time)
    return df.groupBy(*keys, period_col).agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), t)).alias(c) for c in cols])


def latest_rows(df: DataFrame, keys: list[str], time: str, n: int, pos_col: str = "pos") -> DataFrame:
    """The ``n`` latest rows of each series, ``pos`` 1 for the latest.

    The rank filter lets Spark apply a per-partition group limit before the
    shuffle, so only n rows per series and input partition are exchanged.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(time).desc())
    return df.withColumn(pos_col, F.row_number().over(w)).where(F.col(pos_col) <= n)
