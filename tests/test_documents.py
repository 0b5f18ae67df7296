"""Statistics-document text: page kinds, district tables and city-wide pages on hand-made pages."""

from __future__ import annotations

import datetime as dt

from hearthstat.plans.housing import build_extracted_stats
from hearthstat.sources import documents as docs
from hearthstat.sources.tables import SCHEMAS

# Made-up page text in the layout of the monthly statistics documents.
DISTRICT_PAGE = "\n".join([
    "TESTVILLE DISTRICT SUMMARY JANUARY 2025",
    "District Sales New Listings Ratio Inventory Supply Benchmark Price YoY MoM",
    "DETACHED",
    "North West 228 455 50.11% 813 3.57 $1,317,700 0.18% 0.10%",
    "West 329 634 51.89% 796 2.42 $1,246,400 0.03% 0.20%",
    "North 74 173 42.77% 411 5.55 $721,500 0.12% 0.30%",
    "North 75 173 42.77% 411 5.55 $999,999 0.12% 0.30%",
    "TOTAL CITY 3,168 3,632 87.22% 4,864 1.54 $837,100 -1.66% -0.71%",
    "APARTMENT",
    "East 347 451 76.94% 516 1.49 $344,800 -1.04% -0.12%",
    "TOTAL CITY 1,936 4,464 43.37% 4,240 2.19 $383,700 -0.39% 1.47%",
    "SEMI-DETACHED",
    "South East 150 242 61.98% 432 2.88 $606,500 -1.03% -0.24%",
    "City Centre broken line without numbers",
    "TOTAL CITY 1,424 3,512 40.55% 4,440 3.12 $744,100 -0.87% 0.70%",
    "ROW",
    "South 130 265 49.06% 421 3.24 $381,600 -1.04% -0.74%",
    "TOTAL CITY 1,280 1,608 79.60% 2,480 1.94 $499,900 -0.98% 1.54%",
    "City Centre 1 1 1.00% 1 1.00 $1 1.00% 1.00%",
    "TOTAL CITY 9 9 9.00% 9 9.00 $9 9.00% 9.00%",
])

CITYWIDE_TOTAL = "\n".join([
    "CITY OF TESTVILLE TOTAL RESIDENTIAL MONTHLY",
    "Jan 2024 Jan 2025 Y/Y % Change",
    "Total Sales 2,688 3,072 4.0%",
    "New Listings 6,041 6,904 3.9%",
    "Inventory 5,978 6,832 -4.5%",
    "Days on Market 25 17 13.5%",
    "Benchmark Price $658,300 $ 701 ,500 -1.1%",
    "Median Price $100,000 $631,900",
    "Average Price $697 ,800 $3,000,000",
])
CITYWIDE_SEMI = "CITY OF TESTVILLE SEMI-DETACHED MONTHLY\nBenchmark Price $600,000 $610,000\nTotal Sales 10 20"
CITYWIDE_DETACHED = "CITY OF TESTVILLE DETACHED MONTHLY\nBenchmark Price $800,000 $810,000\nTotal Sales 1 2"
CITYWIDE_ROW = "CITY OF TESTVILLE ROW MONTHLY\nBenchmark Price $90,000 $95,000"


def _pages(spark, rows):
    fetched = dt.datetime(2025, 2, 10, 8, 0, 0)
    data = [(doc, "Testville", dt.date(2025, 1, 1), f"https://x.example/{doc}.pdf", page, text, size, magic, fetched)
            for doc, page, text, size, magic in rows]
    return spark.createDataFrame(data, SCHEMAS["stats_pages"])


def test_page_kinds_and_types(spark):
    pages = _pages(spark, [(1, 1, "cover page", 50_000, "%PDF-"), (1, 2, DISTRICT_PAGE, 50_000, "%PDF-"),
                           (1, 3, CITYWIDE_TOTAL, 50_000, "%PDF-"), (1, 4, CITYWIDE_SEMI, 50_000, "%PDF-"),
                           (1, 5, CITYWIDE_ROW, 50_000, "%PDF-"), (1, 6, None, 50_000, "%PDF-")])
    got = {(r.page_no): (r.kind, r.property_type) for r in docs.classify_pages(pages).collect()}
    assert got == {1: ("other", None), 2: ("district", None), 3: ("citywide", "Total Residential"),
                   4: ("citywide", "Semi-Detached"), 5: ("citywide", "Row"), 6: ("other", None)}


def test_district_lines_whole_names_tables_and_first_match(spark):
    pages = _pages(spark, [(1, 2, DISTRICT_PAGE, 50_000, "%PDF-")])
    rows = {(r.property_type, r.district): r for r in docs.district_lines(pages).collect()}
    assert set(rows) == {("Detached", "North West"), ("Detached", "West"), ("Detached", "North"),
                         ("Detached", "City"), ("Apartment", "East"), ("Apartment", "City"),
                         ("Semi-Detached", "South East"), ("Semi-Detached", "City"), ("Row", "South"),
                         ("Row", "City")}
    assert rows[("Detached", "West")].sales == 329.0
    assert rows[("Detached", "North West")].benchmark_price == 1_317_700.0
    # The first North line counts, not the later one.
    assert rows[("Detached", "North")].benchmark_price == 721_500.0
    city = rows[("Detached", "City")]
    assert (city.sales, city.new_listings, city.inventory, city.months_supply, city.benchmark_yoy_pct) == \
        (3168.0, 3632.0, 4864.0, 1.54, -1.66)


def test_citywide_gaps_and_price_bounds(spark):
    pages = _pages(spark, [(1, 3, CITYWIDE_TOTAL, 50_000, "%PDF-")])
    (r,) = docs.citywide_figures(pages).collect()
    assert r.property_type == "Total Residential"
    assert r.benchmark_price == 701_500.0 and r.prev_benchmark_price == 658_300.0
    assert (r.sales, r.new_listings, r.inventory, r.days_on_market) == (3072.0, 6904.0, 6832.0, 17.0)
    assert r.median_price == 631_900.0
    assert r.average_price is None  # 3,000,000 is outside the open range


def test_extract_prefers_district_city_rows_and_skips_invalid_documents(spark):
    pages = _pages(spark, [
        (1, 2, DISTRICT_PAGE, 50_000, "%PDF-"), (1, 3, CITYWIDE_TOTAL, 50_000, "%PDF-"),
        (1, 4, CITYWIDE_DETACHED, 50_000, "%PDF-"), (1, 5, CITYWIDE_ROW, 50_000, "%PDF-"),
        (2, 2, DISTRICT_PAGE.replace("Testville", "Other"), 9_999, "%PDF-"),
        (3, 2, DISTRICT_PAGE, 50_000, "<html"),
    ])
    rows = build_extracted_stats(pages).collect()
    city = {r.property_type: r for r in rows if r.district == "City"}
    # Detached comes from the district table, not the city-wide page; Row's page has an invalid benchmark.
    assert city["Detached"].benchmark_price == 837_100.0
    assert city["Total Residential"].benchmark_price == 701_500.0
    assert city["Row"].benchmark_price == 499_900.0
    assert len(rows) == 11
    assert {r.loaded_at for r in rows} == {dt.datetime(2025, 2, 10, 8, 0, 0)}


def test_document_validation(spark):
    pages = _pages(spark, [(1, 1, "a", 10_000, "%PDF-"), (1, 2, None, 10_000, "%PDF-"),
                           (2, 1, "b", 9_999, "%PDF-"), (3, 1, "c", 20_000, "%pdf-")])
    got = {r.doc_id: (r.valid, r.pages, r.text_pages) for r in docs.document_validation(pages).collect()}
    assert got == {1: (True, 2, 1), 2: (False, 1, 1), 3: (False, 1, 1)}
