"""Monthly statistics documents as page text: validation, page kinds and the two table layouts.

Page 2 of a document holds four district tables (Detached, Apartment,
Semi-Detached, Row), each closed by a ``TOTAL CITY`` line; later pages are
city-wide pages with previous-year and current figures. All parsing is done
with column expressions on each page's own text -- lines are split and
numbered with higher-order array functions, so no shuffle is needed to order
the lines of a page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthstat.functions.numeric import to_number, valid_price

MIN_DOCUMENT_BYTES = 10_000
DOCUMENT_MAGIC = "%PDF"

# District names as printed, the city's total last.
DISTRICTS = ["City Centre", "North East", "North", "North West", "West", "South", "South East", "East", "TOTAL CITY"]
CITY_DISTRICT = "City"

# District tables of a summary page, in page order.
TABLE_TYPES = ["Detached", "Apartment", "Semi-Detached", "Row"]

# Header keywords of city-wide pages, tested in this order (SEMI before DETACHED).
PAGE_TYPE_KEYWORDS = [
    ("SEMI", "Semi-Detached"),
    ("RESIDENTIAL", "Total Residential"),
    ("DETACHED", "Detached"),
    ("APARTMENT", "Apartment"),
    (" ROW ", "Row"),
]

_INT = r"([\d,]+)"
_DEC = r"([-\d.]+)"
DISTRICT_LINE = (r"^(" + "|".join(DISTRICTS) + r")\s+" + _INT + r"\s+" + _INT + r"\s+" + _DEC + r"%\s+"
                 + _INT + r"\s+([\d.]+)\s+\$([\d,]+(?:\.\d+)?)\s+" + _DEC + "%")

# City-wide labels and the output column of their current value.
CITYWIDE_LABELS = [
    ("Total Sales", "sales"),
    ("New Listings", "new_listings"),
    ("Inventory", "inventory"),
    ("Days on Market", "days_on_market"),
    ("Benchmark Price", "benchmark_price"),
    ("Median Price", "median_price"),
    ("Average Price", "average_price"),
]
PRICE_COLUMNS = ["benchmark_price", "median_price", "average_price", "prev_benchmark_price"]
_PAIR = r"\s+\$?([\d,]+(?:\.\d+)?)\s+\$?([\d,]+(?:\.\d+)?)"


def parse_count(text: Column) -> Column:
    """Digits with thousands commas to DOUBLE; NULL when nothing numeric is left."""
    return to_number(F.regexp_replace(text, ",", ""))


def close_number_gaps(text: Column) -> Column:
    """Join numbers broken by text extraction: '$ 701 ,500' becomes '$701,500'."""
    joined = F.regexp_replace(text, r"(\d)\s+,\s*(\d)", "$1,$2")
    return F.regexp_replace(joined, r"\$\s+", "\\$")


def document_ok() -> Column:
    """Per page row: the document is large enough and starts with the PDF magic."""
    ok = (F.col("doc_bytes") >= MIN_DOCUMENT_BYTES) & F.col("doc_magic").startswith(DOCUMENT_MAGIC)
    return F.coalesce(ok, F.lit(False))


def document_validation(pages: DataFrame) -> DataFrame:
    """One row per document: usable when large enough and starting with the PDF magic."""
    return pages.groupBy("doc_id").agg(
        F.first("market").alias("market"), F.first("period").alias("period"),
        F.bool_and(document_ok()).alias("valid"),
        F.count("*").alias("pages"), F.count("page_text").alias("text_pages"))


def page_kind(text: Column) -> Column:
    is_district = (text.contains("TOTAL CITY") & text.contains("City Centre") & text.contains("$"))
    return (F.when(text.isNull(), F.lit("other")).when(is_district, F.lit("district"))
            .when(text.contains("Benchmark Price"), F.lit("citywide")).otherwise(F.lit("other")))


def page_property_type(text: Column) -> Column:
    upper = F.upper(text)
    expr = F.lit(None).cast("string")
    for keyword, ptype in reversed(PAGE_TYPE_KEYWORDS):
        expr = F.when(upper.contains(keyword), F.lit(ptype)).otherwise(expr)
    return expr


def classify_pages(pages: DataFrame) -> DataFrame:
    """Page kind ('district', 'citywide', 'other') and, for city-wide pages, the property type."""
    kind = page_kind(F.col("page_text"))
    return pages.select("doc_id", "page_no", kind.alias("kind"),
                        F.when(kind == "citywide", page_property_type(F.col("page_text"))).alias("property_type"))


def _table_lines(text: Column) -> Column:
    """Array of (table_no, line) of a page: table_no is 1 + the TOTAL CITY lines above the line.

    The page is cut once before each TOTAL CITY line. Such a line closes the
    table that the section before it holds.
    """
    sections = F.split(F.concat(F.lit("\n"), text), r"(?<=\n)(?=TOTAL CITY)")
    return F.flatten(F.transform(sections, lambda section, k: F.transform(F.split(section, "\n"), lambda line, i: F.struct(
        (k + F.when((k > 0) & (i == 0), 0).otherwise(1)).alias("table_no"), line.alias("line")))))


def district_matches(text: Column) -> Column:
    """Array of the typed district lines of one page's text, in line order.

    Each element is (line_no, property_type, district, sales, new_listings,
    inventory, months_supply, benchmark_price, benchmark_yoy_pct); lines after
    the fourth TOTAL CITY line are ignored. Works on any text; callers pass the
    text of district summary pages only.
    """
    types = F.array(*[F.lit(t) for t in TABLE_TYPES])
    matched = F.filter(_table_lines(text),
                       lambda s: (s["table_no"] <= len(TABLE_TYPES)) & s["line"].rlike(DISTRICT_LINE))

    def parsed(s: Column, i: Column) -> Column:
        def g(i: int) -> Column:
            return F.regexp_extract(s["line"], DISTRICT_LINE, i)

        name = g(1)
        return F.struct(
            i.alias("line_no"), F.element_at(types, s["table_no"]).alias("property_type"),
            F.when(name == "TOTAL CITY", F.lit(CITY_DISTRICT)).otherwise(name).alias("district"),
            parse_count(g(2)).alias("sales"), parse_count(g(3)).alias("new_listings"),
            parse_count(g(5)).alias("inventory"), to_number(g(6)).alias("months_supply"),
            parse_count(g(7)).alias("benchmark_price"), to_number(g(8)).alias("benchmark_yoy_pct"))

    return F.transform(matched, parsed)


DISTRICT_MEASURES = ["sales", "new_listings", "inventory", "months_supply", "benchmark_price", "benchmark_yoy_pct"]
CITYWIDE_MEASURES = ["sales", "new_listings", "inventory", "days_on_market", "benchmark_price", "median_price",
                     "average_price", "prev_benchmark_price"]


def district_lines(pages: DataFrame) -> DataFrame:
    """Typed measures of every district table line of district summary pages.

    Only the first matching line per (document, table, district) counts; lines
    after the fourth TOTAL CITY line are ignored.
    """
    district_pages = pages.where(page_kind(F.col("page_text")) == "district")
    rows = district_pages.select("doc_id", "page_no", F.inline(district_matches(F.col("page_text"))))
    first = rows.groupBy("doc_id", "property_type", "district").agg(
        F.min_by(F.struct(*DISTRICT_MEASURES), F.struct("page_no", "line_no")).alias("m"))
    return first.select("doc_id", "property_type", "district", "m.*")


def citywide_values(text: Column) -> Column:
    """Struct of the previous and current figures of one city-wide page's text (CITYWIDE_MEASURES)."""
    t = close_number_gaps(text)
    fields = {}
    for label, out in CITYWIDE_LABELS:
        pattern = label + _PAIR
        current = parse_count(F.regexp_extract(t, pattern, 2))
        fields[out] = valid_price(current) if out in PRICE_COLUMNS else current
        if out == "benchmark_price":
            fields["prev_benchmark_price"] = valid_price(parse_count(F.regexp_extract(t, pattern, 1)))
    return F.struct(*[fields[c].alias(c) for c in CITYWIDE_MEASURES])


def citywide_figures(pages: DataFrame) -> DataFrame:
    """Previous and current figures of each city-wide page that names a property type."""
    kind = page_kind(F.col("page_text"))
    ptype = page_property_type(F.col("page_text"))
    cw = pages.where((kind == "citywide") & ptype.isNotNull())
    return cw.select("doc_id", "page_no", ptype.alias("property_type"),
                     citywide_values(F.col("page_text")).alias("v")).select(
        "doc_id", "page_no", "property_type", *[f"v.{c}" for c in CITYWIDE_MEASURES])
