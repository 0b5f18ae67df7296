"""Declared schemas of the landed tables and a reader for them.

Every landed table is read with its declared schema, so types never depend on
inference and a changed file fails loudly instead of silently retyping columns.
Money is DOUBLE; timestamps are wall time without zone (TIMESTAMP_NTZ).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _D, _L, _I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()
_DATE, _TS = T.DateType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


HOUSING_MEASURES = [
    "sales", "new_listings", "inventory", "months_supply", "benchmark_price", "benchmark_yoy_pct",
    "days_on_market", "median_price", "average_price", "prev_benchmark_price",
]

SCHEMAS: dict[str, T.StructType] = {
    "parcel_assessments": _schema(
        ("parcel_id", _L), ("roll_year", _I), ("market", _S), ("comm_code", _S), ("comm_name", _S),
        ("assessment_class", _S), ("re_assessed_value", _D), ("address", _S), ("loaded_at", _TS)),
    "market_series": _schema(
        ("series_code", _S), ("market", _S), ("measure", _S), ("source", _S), ("unit", _S)),
    "ticker_closes": _schema(
        ("ticker", _S), ("trade_date", _DATE), ("close", _D), ("fetched_at", _TS)),
    "rate_observations": _schema(
        ("fetch_id", _L), ("series_code", _S), ("fetched_at", _TS), ("start_date", _DATE),
        ("http_status", _I), ("payload", _S)),
    "housing_stats": _schema(
        ("market", _S), ("date", _DATE), ("district", _S), ("property_type", _S),
        *[(m, _D) for m in HOUSING_MEASURES], ("loaded_at", _TS)),
    "stats_pages": _schema(
        ("doc_id", _L), ("market", _S), ("period", _DATE), ("url", _S), ("page_no", _I),
        ("page_text", _S), ("doc_bytes", _L), ("doc_magic", _S), ("fetched_at", _TS)),
    "snapshot_index": _schema(
        ("original", _S), ("capture_ts", _S), ("statuscode", _S), ("mimetype", _S), ("length", _L)),
    "feed_payloads": _schema(
        ("fetch_id", _L), ("source", _S), ("feed_url", _S), ("fetched_at", _TS), ("http_status", _I),
        ("body", _S)),
    "keyword_rules": _schema(("source", _S), ("keyword", _S)),
    "scenario_overrides": _schema(("scenario", _S), ("horizon", _S), ("feature", _S), ("value", _D)),
    "housing_starts": _schema(
        ("ref_date", _S), ("geo", _S), ("unit_type", _S), ("value", _D), ("status", _S)),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read landed table ``name`` from ``data_dir`` with its declared schema."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)
