"""Web-archive capture index and document url conventions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ARCHIVE_PREFIX = "http://archive.example/web/"

# File names of a month's statistics document, in the order they are tried
# (the last is the current style). Placeholders: two-digit month, four-digit year.
NAME_STYLES = [
    "%s %s Monthly Stats Package.pdf",
    "%s_%s_Monthly Stats Package.pdf",
    "%s_%s_Monthly_Stats_Package.pdf",
]
CURRENT_STYLE = NAME_STYLES[-1]


def documents_base(market: Column) -> Column:
    """'https://stats.<lower-case market>-realtors.example/documents/'."""
    return F.concat(F.lit("https://stats."), F.lower(market), F.lit("-realtors.example/documents/"))


def document_url(market: Column, month: Column, style: str = CURRENT_STYLE) -> Column:
    """Document url of a market and month in one naming style."""
    mm = F.lpad(F.month(month).cast("string"), 2, "0")
    yyyy = F.lpad(F.year(month).cast("string"), 4, "0")
    return F.concat(documents_base(market), F.format_string(style, mm, yyyy))


def successful_captures(index: DataFrame) -> DataFrame:
    return index.where(F.col("statuscode") == "200")


def first_captures(index: DataFrame) -> DataFrame:
    """Earliest status-200 capture per url (greatest length on ties) and the number of them."""
    ok = successful_captures(index)
    return ok.groupBy("original").agg(
        F.min("capture_ts").alias("capture_ts"),
        F.min_by("length", F.struct(F.col("capture_ts"), -F.col("length"))).alias("length"),
        F.count("*").alias("captures"))


def fetch_url(capture_ts: Column, original: Column) -> Column:
    """Archive url that replays a capture without the archive's banner."""
    return F.concat(F.lit(ARCHIVE_PREFIX), capture_ts, F.lit("if_/"), original)
