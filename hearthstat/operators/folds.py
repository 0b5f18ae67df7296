"""Expanding-window cross-validation folds, assigned per series in time order.

The last k blocks of s = n div (k + 1) rows are test blocks; fold f tests its
block and trains on every earlier row. A row appears once per fold it takes
part in, so the fold table has at most k rows per input row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _assign(numbered: DataFrame, keys: list[str], pos: Column, n: Column, k: Column, s: Column,
            extra: list[str]) -> DataFrame:
    exploded = numbered.select(*keys, *extra, pos.alias("_p"), n.alias("_n"), k.alias("_k"), s.alias("_s"),
                               F.explode(F.sequence(F.lit(1), k)).alias("fold"))
    start = F.col("_n") - (F.col("_k") - F.col("fold") + 1) * F.col("_s")
    end = F.col("_n") - (F.col("_k") - F.col("fold")) * F.col("_s") - 1
    role = (F.when(F.col("_p") < start, F.lit("train"))
            .when(F.col("_p") <= end, F.lit("test")))
    return exploded.select(*keys, *extra, F.col("fold").cast("int").alias("fold"), role.alias("role")) \
        .where(F.col("role").isNotNull())


def expanding_folds(rows: DataFrame, keys: list[str], time: str, max_folds: int, min_rows: int,
                    cap_by_rows: bool = False) -> DataFrame:
    """Fold rows of each series: (keys, time, fold, role).

    k = max_folds, or min(max_folds, n - 3) when ``cap_by_rows``; series with
    fewer than ``min_rows`` rows get no folds.
    """
    w = Window.partitionBy(*keys).orderBy(time)
    numbered = rows.select(*keys, time, (F.row_number().over(w) - 1).alias("_pos"),
                           F.count("*").over(Window.partitionBy(*keys)).alias("_cnt"))
    numbered = numbered.where(F.col("_cnt") >= min_rows)
    n = F.col("_cnt")
    k = F.least(F.lit(max_folds), n - 3) if cap_by_rows else F.lit(max_folds)
    s = F.floor(n / (k + 1)).cast("int")
    return _assign(numbered, keys, F.col("_pos"), n, k, s, [time])


def month_aligned_folds(rows: DataFrame, keys: list[str], time: str, folds: int = 5,
                        min_months: int = 6) -> DataFrame:
    """Folds whose cuts fall between calendar months, so one label month is never split."""
    month = F.trunc(F.col(time), "month")
    tagged = rows.select(*keys, time, month.alias("_month"))
    w = Window.partitionBy(*keys).orderBy("_month")
    ranked = tagged.select(*keys, time, (F.dense_rank().over(w) - 1).alias("_mpos"))
    numbered = ranked.withColumn("_m", F.max("_mpos").over(Window.partitionBy(*keys)) + 1)
    numbered = numbered.where(F.col("_m") >= min_months)
    m = F.col("_m")
    k = F.lit(folds)
    s = F.floor(m / (k + 1)).cast("int")
    return _assign(numbered, keys, F.col("_mpos"), m, k, s, [time])
