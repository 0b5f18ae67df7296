"""Helpers to compare a Spark result with a DuckDB statement over the same parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["parcel_assessments", "market_series", "ticker_closes", "rate_observations", "housing_stats",
          "stats_pages", "snapshot_index", "feed_payloads", "keyword_rules", "scenario_overrides",
          "housing_starts"]


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in df[cols].itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if hasattr(a, "date") and not hasattr(b, "date"):
        return False
    if type(a).__name__ == "datetime" and type(b).__name__ == "date":
        return a.date() == b
    if type(b).__name__ == "datetime" and type(a).__name__ == "date":
        return b.date() == a
    return a == b


def assert_same_rows(spark_df: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    cols = list(expected.columns)
    assert list(spark_df.columns) == cols, f"columns differ: {list(spark_df.columns)} vs {cols}"
    got, want = _rows(spark_df, cols), _rows(expected, cols)
    assert len(got) == len(want), f"row count {len(got)} vs {len(want)}"
    for g, w in zip(got, want):
        assert all(_same(x, y, rel) for x, y in zip(g, w)), f"row differs:\n got  {g}\n want {w}"
