"""Observation payloads: JSON documents of one series for one calendar year.

A payload looks like ``{"observations": [{"d": "2005-01-03", "<series>": {"v": "0.566"}}, ...]}``.
The value sits under a key equal to the row's series code, so the array is read
as maps and the series key is looked up per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthstat.functions.numeric import to_number
from hearthstat.operators.series import keep_latest_value

_PAYLOAD_SCHEMA = "observations ARRAY<MAP<STRING, STRING>>"


def _parsed(payloads: DataFrame) -> DataFrame:
    return payloads.withColumn("_doc", F.from_json("payload", _PAYLOAD_SCHEMA))


def payload_status(payloads: DataFrame) -> DataFrame:
    """Every fetch with a usability verdict: (fetch_id, series_code, fetched_at, usable, reason)."""
    obs = F.col("_doc.observations")
    reason = (F.when(F.col("http_status") != 200, F.lit("http_status"))
              .when(obs.isNull(), F.lit("unreadable_payload")))
    return _parsed(payloads).select(
        "fetch_id", "series_code", "fetched_at", "http_status",
        reason.isNull().alias("usable"), reason.alias("reason"))


def quarantined_payloads(payloads: DataFrame) -> DataFrame:
    """Fetches that cannot be read, with their reason."""
    return payload_status(payloads).where(~F.col("usable")).select(
        "fetch_id", "series_code", "fetched_at", "http_status", "reason")


def observation_rows(payloads: DataFrame) -> DataFrame:
    """One row per observation of every usable payload: (series_code, obs_date, value, fetched_at, fetch_id)."""
    usable = _parsed(payloads).where((F.col("http_status") == 200) & F.col("_doc.observations").isNotNull())
    exploded = usable.select("fetch_id", "series_code", "fetched_at",
                             F.explode("_doc.observations").alias("_o"))
    raw_value = F.get_json_object(F.element_at("_o", F.col("series_code")), "$.v")
    return exploded.select(
        "series_code",
        F.try_to_date(F.element_at("_o", F.lit("d"))).alias("obs_date"),
        to_number(raw_value).alias("value"),
        "fetched_at", "fetch_id",
    ).where(F.col("obs_date").isNotNull())


def parse_rate_payloads(payloads: DataFrame) -> DataFrame:
    """One clean value per (series_code, obs_date).

    The value comes from the latest usable fetch that has one (a restated year
    takes the later fetch); equal fetch times keep the greater value; NULL when
    every copy is NULL. Dates are kept as written, without calendar fill.
    """
    return keep_latest_value(observation_rows(payloads), ["series_code", "obs_date"], "value", "fetched_at")


# DuckDB statement of the parsed observations, used to check parse_rate_payloads.
RATE_PAYLOAD_PARSE_SQL = r"""
WITH usable AS (
    SELECT series_code, fetched_at, payload FROM rate_observations
    WHERE http_status = 200 AND json_valid(payload)
), arrays AS (
    SELECT series_code, fetched_at, json_extract(payload, '$.observations') AS obs FROM usable
), items AS (
    SELECT series_code, fetched_at, unnest(CAST(obs AS JSON[])) AS o FROM arrays WHERE json_type(obs) = 'ARRAY'
), raw AS (
    SELECT series_code, fetched_at, TRY_CAST(json_extract_string(o, '$.d') AS DATE) AS obs_date,
           json_extract_string(json_extract(o, '$."' || series_code || '"'), '$.v') AS v
    FROM items
), typed AS (
    SELECT series_code, obs_date, fetched_at,
           CASE WHEN regexp_full_match(v, '\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*')
                THEN CAST(trim(v) AS DOUBLE) END AS value
    FROM raw WHERE obs_date IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY series_code, obs_date ORDER BY fetched_at DESC, value DESC) AS rn
    FROM typed WHERE value IS NOT NULL
)
SELECT k.series_code, k.obs_date, b.value
FROM (SELECT DISTINCT series_code, obs_date FROM typed) k
LEFT JOIN ranked b ON b.series_code = k.series_code AND b.obs_date = k.obs_date AND b.rn = 1
"""
