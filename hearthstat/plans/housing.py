"""Monthly board statistics: extraction from document text, history merge and city-wide panels.

Landed history (``housing_stats``) and rows extracted from newly fetched
documents are unioned by column name and reduced to one row per
(market, date, district, property_type) -- latest load wins. Everything
downstream (monthly panel, features, reports) reads that merged table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthstat.functions.numeric import pct_change
from hearthstat.plans import indicators
from hearthstat.plans.landed import Landed
from hearthstat.session import save_and_reload
from hearthstat.sources import documents as docs
from hearthstat.sources.tables import HOUSING_MEASURES

HOUSING_KEY = ["market", "date", "district", "property_type"]
HOUSING_COLUMNS = [*HOUSING_KEY, *HOUSING_MEASURES]
CITY = docs.CITY_DISTRICT
TOTAL_RESIDENTIAL = "Total Residential"


def _keep_latest_row(rows: DataFrame, key: list[str], order: list) -> DataFrame:
    """One row per key: the row with the greatest ``order`` struct (NULL fields sort lowest)."""
    payload = [c for c in rows.columns if c not in key]
    picked = rows.groupBy(*key).agg(F.max_by(F.struct(*payload), F.struct(*order)).alias("_r"))
    return picked.select(*key, *[F.col(f"_r.{c}").alias(c) for c in payload])


def _page_row(from_table: bool, line_no: Column, ptype: Column, district: Column, values: Column,
              present: list[str]) -> Column:
    """One extracted row of a page in a layout shared by district lines and city-wide pages."""
    measures = [(values[m] if m in present else F.lit(None)).cast("double").alias(m) for m in HOUSING_MEASURES]
    return F.struct(F.lit(from_table).alias("from_table"), line_no.cast("int").alias("line_no"),
                    ptype.alias("property_type"), district.alias("district"), *measures)


def page_rows(pages: DataFrame) -> DataFrame:
    """Housing rows of each page, marked ``from_table`` when a district table gave them.

    The page text is read and parsed once: district lines and city-wide figures
    come out in one shape. City-wide pages count only with a valid benchmark.
    """
    text = F.col("page_text")
    kind = docs.page_kind(text)
    ptype = docs.page_property_type(text)
    district_text = F.when(kind == "district", text).otherwise(F.lit(""))
    from_tables = F.transform(docs.district_matches(district_text), lambda m: _page_row(
        True, m["line_no"], m["property_type"], m["district"], m, docs.DISTRICT_MEASURES))
    figures = docs.citywide_values(F.when((kind == "citywide") & ptype.isNotNull(), text))
    from_city_pages = F.filter(
        F.array(_page_row(False, F.lit(0), ptype, F.lit(CITY), figures, docs.CITYWIDE_MEASURES)),
        lambda r: r["benchmark_price"].isNotNull())
    return pages.select("doc_id", "page_no", F.inline(F.concat(from_tables, from_city_pages)))


def page_sources(pages: DataFrame) -> DataFrame:
    """What each page says about its document: market, month, fetch time and whether the file is usable."""
    return pages.select("doc_id", "page_no", "market", F.col("period").alias("date"), "fetched_at",
                        docs.document_ok().alias("ok"))


def reduce_page_rows(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """One housing row per key from the rows of all pages.

    Within a document the first matching line counts. District tables beat
    city-wide pages; then the latest fetched document wins, then the greater
    benchmark (district rows) or the first page (city-wide rows). ``loaded_at`` is
    the time the document's last page was fetched.
    """
    payload = ["page_no", *HOUSING_MEASURES]
    per_doc = (rows.groupBy("doc_id", "from_table", "property_type", "district")
               .agg(F.min_by(F.struct(*payload), F.struct("page_no", "line_no")).alias("_r"))
               .select("doc_id", "from_table", "property_type", "district", "_r.*"))
    usable = (sources.groupBy("doc_id").agg(
        F.bool_and("ok").alias("_ok"), F.min("market").alias("market"), F.min("date").alias("date"),
        F.max("fetched_at").alias("loaded_at")).where("_ok").drop("_ok"))
    order = F.struct("from_table", "loaded_at",
                     F.when(F.col("from_table"), F.col("benchmark_price")).alias("_b"),
                     F.when(~F.col("from_table"), -F.col("page_no")).alias("_p"))
    picked = per_doc.join(usable, "doc_id").groupBy(*HOUSING_KEY).agg(
        F.max_by(F.struct(*HOUSING_MEASURES, "loaded_at"), order).alias("_r"))
    return picked.select(*HOUSING_KEY, "_r.*").select(*HOUSING_COLUMNS, "loaded_at")


def build_extracted_stats(pages: DataFrame) -> DataFrame:
    """Typed housing rows from the page text of usable documents."""
    return reduce_page_rows(page_rows(pages), page_sources(pages))


def build_district_panel(merged: DataFrame) -> DataFrame:
    """Every merged row's benchmark and its change from the series' previous row."""
    before = F.lag("benchmark_price").over(Window.partitionBy("market", "district", "property_type").orderBy("date"))
    return merged.select("market", "district", "property_type", "date", "benchmark_price",
                         pct_change(F.col("benchmark_price"), before).alias("benchmark_mom_pct"))


def build_benchmark_revisions(pages: DataFrame, merged: DataFrame) -> DataFrame:
    """Last year's benchmark as each usable document repeats it, beside the merged history."""
    sources = docs.document_validation(pages).where("valid").select("doc_id", "market", F.add_months("period", -12).alias("date"))
    history = merged.where(F.col("district") == CITY).select(
        "market", "date", "property_type", F.col("benchmark_price").alias("history_price"))
    restated = docs.citywide_figures(pages).select(
        "doc_id", "page_no", "property_type", F.col("prev_benchmark_price").alias("restated_price"))
    return (restated.where(F.col("restated_price").isNotNull()).join(sources, "doc_id")
            .join(history, ["market", "date", "property_type"], "left")
            .select("doc_id", "page_no", "market", "date", "property_type", "restated_price", "history_price",
                    pct_change(F.col("restated_price"), F.col("history_price")).alias("revision_pct")))


def build_history_merge(history: DataFrame, extracted: DataFrame) -> DataFrame:
    """Landed history plus extracted rows, one row per key: latest loaded_at, then greater benchmark."""
    union = history.select(*HOUSING_COLUMNS, "loaded_at").unionByName(
        extracted.select(*HOUSING_COLUMNS, "loaded_at"), allowMissingColumns=True)
    return _keep_latest_row(union, HOUSING_KEY, ["loaded_at", "benchmark_price"]).select(
        *HOUSING_COLUMNS, "loaded_at")


def build_monthly_housing_panel(merged: DataFrame, monthly_indicators: DataFrame) -> DataFrame:
    """City-wide rows of every type beside the same month's indicators (NULL where absent)."""
    city = merged.where(F.col("district") == CITY).drop("district", "loaded_at")
    ind = monthly_indicators.withColumnRenamed("month", "date")
    joined = city.join(ind, ["market", "date"], "left")
    return joined.select("market", "date", "property_type", *HOUSING_MEASURES,
                         "oil_price_usd", "overnight_rate", "ca_5yr_bond_yield", "cadusd_rate",
                         "natgas_price", "alberta_etf")


def build_latest_period(merged: DataFrame) -> DataFrame:
    """Every city-wide row at each market's latest city-wide month."""
    city = merged.where(F.col("district") == CITY)
    latest = city.groupBy("market").agg(F.max("date").alias("date"))
    return city.join(latest, ["market", "date"]).select(
        "market", "date", "property_type", "benchmark_price", "sales", "inventory", "benchmark_yoy_pct")


def build_property_types(merged: DataFrame) -> DataFrame:
    return merged.groupBy("market", "property_type").agg(F.countDistinct("date").alias("months"))


def build_coverage(history: DataFrame) -> DataFrame:
    """Rows, months and span of landed history per market, repeated rows included."""
    city_total = (F.col("district") == CITY) & (F.col("property_type") == TOTAL_RESIDENTIAL)
    return history.groupBy("market").agg(
        F.count("*").alias("row_count"), F.countDistinct("date").alias("month_count"),
        F.min("date").alias("first_month"), F.max("date").alias("last_month"),
        F.countDistinct(F.when(city_total, F.col("date"))).alias("city_total_months"))


def build_housing_starts(starts: DataFrame) -> DataFrame:
    """Total starts of metropolitan areas: case-sensitive substring tests, NULL never matches."""
    kept = starts.where(F.col("geo").contains("census metropolitan area")
                        & F.col("unit_type").contains("Total"))
    return kept.select(F.col("ref_date").alias("date"), "geo", "unit_type",
                       F.col("value").alias("housing_starts"))


# ---------------------------------------------------------------- jobs

def extracted_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_extracted_stats(Landed(spark, data_dir).table("stats_pages"))


def housing_stats_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record unusable documents, write the extracted statistics and return them."""
    pages = Landed(spark, data_dir).table("stats_pages")
    save_and_reload(spark, docs.document_validation(pages).where(~F.col("valid")), "skipped_documents")
    saved = save_and_reload(spark, build_extracted_stats(pages), "extracted_housing_stats")
    return saved.select(*HOUSING_COLUMNS)


def merged_history(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Landed(spark, data_dir)
    return build_history_merge(src.table("housing_stats"), build_extracted_stats(src.table("stats_pages")))


def housing_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the merged housing history and return it."""
    return save_and_reload(spark, merged_history(spark, data_dir), "housing_history")


def monthly_housing_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_monthly_housing_panel(merged_history(spark, data_dir), indicators.monthly_panel(spark, data_dir))


def monthly_panel_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly housing panel and return it."""
    return save_and_reload(spark, monthly_housing_panel(spark, data_dir), "monthly_panel")


def district_benchmark_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly benchmark and change of every market, district and property type."""
    return build_district_panel(merged_history(spark, data_dir))


def benchmark_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revised or misread prices: each document's figure for last year against the history."""
    return build_benchmark_revisions(Landed(spark, data_dir).table("stats_pages"), merged_history(spark, data_dir))


def latest_period_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_latest_period(merged_history(spark, data_dir))


def property_type_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_property_types(merged_history(spark, data_dir))


def housing_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_coverage(Landed(spark, data_dir).table("housing_stats"))


def housing_starts_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the housing starts table and return it."""
    return save_and_reload(spark, build_housing_starts(Landed(spark, data_dir).table("housing_starts")),
                           "housing_starts")


def document_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return docs.document_validation(Landed(spark, data_dir).table("stats_pages"))


def page_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    return docs.classify_pages(Landed(spark, data_dir).table("stats_pages"))


def district_line_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return docs.district_lines(Landed(spark, data_dir).table("stats_pages"))


def citywide_page_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return docs.citywide_figures(Landed(spark, data_dir).table("stats_pages"))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Statements of the same results over the landed tables, used to check the jobs.

HOUSING_COVERAGE_SQL = """
SELECT market, count(*) AS row_count, count(DISTINCT date) AS month_count, min(date) AS first_month,
       max(date) AS last_month,
       count(DISTINCT date) FILTER (WHERE district = 'City' AND property_type = 'Total Residential')
           AS city_total_months
FROM housing_stats GROUP BY market
"""

HOUSING_STARTS_LOAD_SQL = """
SELECT ref_date AS date, geo, unit_type, value AS housing_starts FROM housing_starts
WHERE position('census metropolitan area' IN geo) > 0 AND position('Total' IN unit_type) > 0
"""

DOCUMENT_VALIDATION_SQL = """
SELECT doc_id, any_value(market) AS market, any_value(period) AS period,
       bool_and(coalesce(doc_bytes >= 10000 AND starts_with(doc_magic, '%PDF'), false)) AS valid,
       count(*) AS pages, count(page_text) AS text_pages
FROM stats_pages GROUP BY doc_id
"""

PAGE_CLASSIFICATION_SQL = """
WITH k AS (
    SELECT doc_id, page_no, page_text,
           CASE WHEN page_text IS NULL THEN 'other'
                WHEN contains(page_text, 'TOTAL CITY') AND contains(page_text, 'City Centre')
                     AND contains(page_text, '$') THEN 'district'
                WHEN contains(page_text, 'Benchmark Price') THEN 'citywide'
                ELSE 'other' END AS kind
    FROM stats_pages
)
SELECT doc_id, page_no, kind,
       CASE WHEN kind <> 'citywide' THEN NULL
            WHEN contains(upper(page_text), 'SEMI') THEN 'Semi-Detached'
            WHEN contains(upper(page_text), 'RESIDENTIAL') THEN 'Total Residential'
            WHEN contains(upper(page_text), 'DETACHED') THEN 'Detached'
            WHEN contains(upper(page_text), 'APARTMENT') THEN 'Apartment'
            WHEN contains(upper(page_text), ' ROW ') THEN 'Row' END AS property_type
FROM k
"""
