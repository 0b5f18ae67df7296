"""Parcel assessment summaries and the annual modelling panel.

``parcel_assessments`` is the one table that grows with data scale, and one
market holds a large share of its rows. Every job here filters at the scan
(class and value predicates reach parquet), removes landed copies with a
shuffle keyed by (parcel_id, roll_year, loaded_at) -- evenly spread however
skewed the markets are -- and only then aggregates, with map-side partial
aggregation, to (market, roll_year) grain. Everything after that works on one
row per market and year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthstat.functions.dates import year_start
from hearthstat.functions.numeric import pct_change
from hearthstat.plans import indicators
from hearthstat.plans.landed import Landed
from hearthstat.session import save_and_reload

RESIDENTIAL_CLASS = "RE"
MIN_ASSESSED_VALUE = 50_000.0

# Rows that agree on these columns are copies of one landed record.
COPY_KEY = ["parcel_id", "roll_year", "loaded_at"]


def qualifying_parcels(parcels: DataFrame) -> DataFrame:
    """Residential parcels worth more than the floor, each landed record once.

    The class must be exactly 'RE' (no trimming or case folding). Filtering comes
    before de-duplication: copies are identical, so they pass or fail together.
    """
    kept = parcels.where((F.col("assessment_class") == RESIDENTIAL_CLASS)
                         & (F.col("re_assessed_value") > MIN_ASSESSED_VALUE))
    return (kept.select("market", "roll_year", "parcel_id", "loaded_at", "comm_code", "comm_name",
                        "re_assessed_value")
            .dropDuplicates(COPY_KEY))


def build_yearly_summary(parcels: DataFrame) -> DataFrame:
    """Mean qualifying value (whole number, halves to even) and count per market and roll year."""
    agg = qualifying_parcels(parcels).groupBy("market", "roll_year").agg(
        F.bround(F.avg("re_assessed_value"), 0).alias("avg_assessed_value"),
        F.count("*").alias("property_count"))
    return agg.select("market", "roll_year", year_start(F.col("roll_year")).alias("assessment_date"),
                      "avg_assessed_value", "property_count")


def build_community_summary(parcels: DataFrame, year: int | None = None) -> DataFrame:
    """Mean qualifying value and count per market, roll year and community as stored."""
    q = qualifying_parcels(parcels if year is None else parcels.where(F.col("roll_year") == year))
    return q.groupBy("market", "roll_year", "comm_code", "comm_name").agg(
        F.bround(F.avg("re_assessed_value"), 0).alias("avg_value"),
        F.count("*").alias("parcel_count"))


def build_annual_panel(yearly: DataFrame, rollup: DataFrame) -> DataFrame:
    """Assessments beside the prior calendar year's indicators, with growth and next-year targets."""
    by_year = Window.partitionBy("market").orderBy("roll_year")
    joined = (yearly.withColumn("reference_year", F.col("roll_year") - 1)
              .join(rollup.withColumnRenamed("year", "reference_year"), ["market", "reference_year"], "left"))
    growth = joined.withColumn(
        "price_yoy_pct", pct_change(F.col("avg_assessed_value"), F.lag("avg_assessed_value").over(by_year)))
    return growth.select(
        "market", "roll_year", "assessment_date", "avg_assessed_value", "property_count", "reference_year",
        "oil_price_avg", "overnight_rate_avg", "bond_yield_avg", "cadusd_avg", "natgas_avg",
        "alberta_etf_avg", "oil_price_dec", "overnight_rate_dec", "price_yoy_pct",
        F.lead("avg_assessed_value").over(by_year).alias("next_year_price"),
        F.lead("price_yoy_pct").over(by_year).alias("next_year_yoy_pct"))


def build_change_from_base(yearly: DataFrame, base_year: int) -> DataFrame:
    """Percent change of each year's mean from the market's base-year mean."""
    base = yearly.where(F.col("roll_year") == base_year).select(
        "market", F.col("avg_assessed_value").alias("base_value"))
    return yearly.join(base, "market").select(
        "market", "roll_year", "avg_assessed_value", "base_value",
        pct_change(F.col("avg_assessed_value"), F.col("base_value")).alias("change_pct"))


def build_yoy_extremes(panel: DataFrame) -> DataFrame:
    """Largest and smallest year-over-year growth per market; ties go to the earliest year."""
    rows = panel.where(F.col("price_yoy_pct").isNotNull())
    pct, year = F.col("price_yoy_pct"), F.col("roll_year")
    return rows.groupBy("market").agg(
        F.max("price_yoy_pct").alias("peak_pct"),
        F.max_by("roll_year", F.struct(pct, -year)).alias("peak_year"),
        F.min("price_yoy_pct").alias("trough_pct"),
        F.min_by("roll_year", F.struct(pct, year)).alias("trough_year"))


def build_community_growth(community: DataFrame) -> DataFrame:
    """Year-over-year change of each community's mean value; missing years are spanned."""
    w = Window.partitionBy("market", "comm_code", "comm_name").orderBy("roll_year")
    prev = F.lag("avg_value").over(w)
    return community.select("market", "comm_code", "comm_name", "roll_year", "avg_value",
                            prev.alias("prev_avg_value"),
                            pct_change(F.col("avg_value"), prev).alias("yoy_pct"))


def build_matched_growth(parcels: DataFrame) -> DataFrame:
    """Yearly growth of residential values over parcels that qualify in both years, in the same market.

    The exact median needs no market's parcels in one task: growth is counted in
    narrow bins, and only values of the bins around the middle are ranked.
    """
    latest = parcels.groupBy("parcel_id", "roll_year").agg(F.max_by(
        F.struct("market", "assessment_class", F.col("re_assessed_value").alias("value")), F.col("loaded_at")).alias("r"))
    kept = latest.select("parcel_id", "roll_year", "r.*").where(
        (F.col("assessment_class") == RESIDENTIAL_CLASS) & (F.col("value") > MIN_ASSESSED_VALUE))
    by_parcel = Window.partitionBy("parcel_id", "market").orderBy("roll_year")
    pairs = (kept.select("market", "roll_year", "value", F.lag("value").over(by_parcel).alias("before"),
                         F.lag("roll_year").over(by_parcel).alias("_year")).where(F.col("_year") == F.col("roll_year") - 1)
             .withColumn("growth", pct_change(F.col("value"), F.col("before"))).withColumn("bin", F.floor(F.col("growth") * 10)))

    key = ["market", "roll_year"]
    totals = pairs.groupBy(*key).agg(F.count("*").alias("matched_parcels"), (100 * (F.sum("value") / F.sum("before") - 1))
                                     .alias("total_growth_pct"))
    low, high = F.floor((F.col("matched_parcels") + 1) / 2), F.floor(F.col("matched_parcels") / 2) + 1

    def middle(counts: DataFrame, by: str, start: Column) -> DataFrame:
        """Counted groups in order of ``by`` that hold a middle rank, ``first`` being the rank before each."""
        earlier = F.sum("n").over(Window.partitionBy(*key).orderBy(by).rowsBetween(Window.unboundedPreceding, -1))
        return (counts.withColumn("first", start + F.coalesce(earlier, F.lit(0)))
                .where((F.col("first") < high) & (F.col("first") + F.col("n") >= low)))

    bins = middle(pairs.groupBy(*key, "bin").agg(F.count("*").alias("n")).join(totals, key), "bin", F.lit(0))
    start = bins.groupBy(*key).agg(F.min("first").alias("start"))
    values = (pairs.join(bins.select(*key, "bin"), [*key, "bin"], "left_semi").groupBy(*key, "growth").agg(F.count("*").alias("n"))
              .join(totals, key).join(start, key))
    median = middle(values, "growth", F.col("start")).groupBy(*key).agg(
        ((F.min("growth") + F.max("growth")) / 2).alias("median_growth_pct"))
    return totals.join(median, key).select(*key, "matched_parcels", "total_growth_pct", "median_growth_pct")


def build_starts_growth(starts: DataFrame, panel: DataFrame) -> DataFrame:
    """Yearly housing starts of metropolitan areas, their change over months present in both years, and assessed growth."""
    area = ", census metropolitan area"
    monthly = (starts.where(F.col("geo").endswith(area) & F.col("unit_type").contains("Total") & F.col("value").isNotNull())
               .groupBy(F.regexp_replace("geo", area + "$", "").alias("market"), "ref_date").agg(F.max("value").alias("value"))
               .select("market", F.substring("ref_date", 1, 4).cast("int").alias("year"), F.substring("ref_date", 6, 2).alias("month"), "value"))
    earlier = monthly.select("market", (F.col("year") + 1).alias("year"), "month", F.col("value").alias("before"))
    both = F.when(F.col("before").isNotNull(), F.col("value"))
    yearly = monthly.join(earlier, ["market", "year", "month"], "left").groupBy("market", "year").agg(
        F.sum("value").alias("housing_starts"), F.count("*").alias("months"),
        pct_change(F.sum(both), F.sum("before")).alias("starts_yoy_pct"))
    growth = panel.select("market", F.col("roll_year").alias("year"), F.col("price_yoy_pct").alias("assessed_yoy_pct"))
    return yearly.join(growth, ["market", "year"], "left").select(
        "market", "year", "housing_starts", "months", "starts_yoy_pct", "assessed_yoy_pct")


def build_approx_quantiles(parcels: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of qualifying values, exact counts.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the
    hot market is combined map-side instead of being gathered into one task.
    Rank error is at most n / ``accuracy``.
    """
    q = qualifying_parcels(parcels)
    pct = F.percentile_approx("re_assessed_value", [0.5, 0.9], accuracy)
    return q.groupBy("market", "roll_year").agg(F.count("*").alias("n"), pct.alias("_p")).select(
        "market", "roll_year", "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"))


def build_approx_distinct(parcels: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct parcels (HLL sketch, mergeable) and exact row count per market and year.

    With lgConfigK = 14 the relative standard error is about 0.8%; small groups
    stay in the sketch's exact coupon-list mode.
    """
    return parcels.groupBy("market", "roll_year").agg(
        F.count("*").alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("parcel_id", lg_config_k)).alias("parcels"))


# ---------------------------------------------------------------- jobs

def _parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    return Landed(spark, data_dir).table("parcel_assessments")


def assessment_yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_yearly_summary(_parcels(spark, data_dir))


def assessment_community_summary(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    return build_community_summary(_parcels(spark, data_dir), year)


def annual_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The annual panel computed from the landed tables (not written)."""
    return build_annual_panel(assessment_yearly_summary(spark, data_dir),
                              indicators.annual_indicator_rollup(spark, data_dir))


def annual_panel_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the annual panel table and return it."""
    return save_and_reload(spark, annual_panel(spark, data_dir), "annual_panel")


def change_from_base_year(spark: SparkSession, data_dir: str, base_year: int = 2005) -> DataFrame:
    return build_change_from_base(assessment_yearly_summary(spark, data_dir), base_year)


def matched_parcel_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth of assessed values that new and vanished parcels don't distort."""
    return build_matched_growth(_parcels(spark, data_dir))


def housing_starts_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of housing starts beside the same year's assessed growth."""
    return build_starts_growth(Landed(spark, data_dir).table("housing_starts"), annual_panel(spark, data_dir))


def yoy_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_yoy_extremes(annual_panel(spark, data_dir))


def community_value_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_community_growth(assessment_community_summary(spark, data_dir))


def approx_assessed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_approx_quantiles(_parcels(spark, data_dir))


def approx_distinct_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_approx_distinct(_parcels(spark, data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Statements of the same results over the landed tables, used to check the jobs.

QUALIFYING_PARCELS_SQL = """
SELECT DISTINCT * FROM parcel_assessments WHERE assessment_class = 'RE' AND re_assessed_value > 50000
"""

ASSESSMENT_YEARLY_SUMMARY_SQL = f"""
WITH q AS ({QUALIFYING_PARCELS_SQL})
SELECT market, roll_year, make_date(roll_year, 1, 1) AS assessment_date,
       round_even(avg(re_assessed_value), 0) AS avg_assessed_value, count(*) AS property_count
FROM q GROUP BY market, roll_year
"""

ASSESSMENT_COMMUNITY_SUMMARY_SQL = f"""
WITH q AS ({QUALIFYING_PARCELS_SQL})
SELECT market, roll_year, comm_code, comm_name, round_even(avg(re_assessed_value), 0) AS avg_value,
       count(*) AS parcel_count
FROM q GROUP BY market, roll_year, comm_code, comm_name
"""

ANNUAL_PANEL_BUILD_SQL = f"""
WITH y AS ({ASSESSMENT_YEARLY_SUMMARY_SQL}), r AS ({indicators.ANNUAL_INDICATOR_ROLLUP_SQL}),
j AS (
    SELECT y.*, y.roll_year - 1 AS reference_year, r.oil_price_avg, r.overnight_rate_avg, r.bond_yield_avg,
           r.cadusd_avg, r.natgas_avg, r.alberta_etf_avg, r.oil_price_dec, r.overnight_rate_dec
    FROM y LEFT JOIN r ON r.market = y.market AND r.year = y.roll_year - 1
), g AS (
    SELECT *, CASE WHEN lag(avg_assessed_value) OVER w <> 0
                   THEN (avg_assessed_value / lag(avg_assessed_value) OVER w - 1) * 100 END AS price_yoy_pct
    FROM j WINDOW w AS (PARTITION BY market ORDER BY roll_year)
)
SELECT market, roll_year, assessment_date, avg_assessed_value, property_count, reference_year,
       oil_price_avg, overnight_rate_avg, bond_yield_avg, cadusd_avg, natgas_avg, alberta_etf_avg,
       oil_price_dec, overnight_rate_dec, price_yoy_pct,
       lead(avg_assessed_value) OVER w AS next_year_price, lead(price_yoy_pct) OVER w AS next_year_yoy_pct
FROM g WINDOW w AS (PARTITION BY market ORDER BY roll_year)
"""

CHANGE_FROM_BASE_YEAR_SQL = f"""
WITH y AS ({ASSESSMENT_YEARLY_SUMMARY_SQL}),
b AS (SELECT market, avg_assessed_value AS base_value FROM y WHERE roll_year = 2005)
SELECT y.market, y.roll_year, y.avg_assessed_value, b.base_value,
       CASE WHEN b.base_value <> 0 THEN (y.avg_assessed_value / b.base_value - 1) * 100 END AS change_pct
FROM y JOIN b ON b.market = y.market
"""

YOY_EXTREMES_SQL = f"""
WITH p AS ({ANNUAL_PANEL_BUILD_SQL}), r AS (
    SELECT market, roll_year, price_yoy_pct,
           row_number() OVER (PARTITION BY market ORDER BY price_yoy_pct DESC, roll_year) AS hi,
           row_number() OVER (PARTITION BY market ORDER BY price_yoy_pct ASC, roll_year) AS lo
    FROM p WHERE price_yoy_pct IS NOT NULL
)
SELECT market, max(price_yoy_pct) FILTER (WHERE hi = 1) AS peak_pct, max(roll_year) FILTER (WHERE hi = 1) AS peak_year,
       max(price_yoy_pct) FILTER (WHERE lo = 1) AS trough_pct, max(roll_year) FILTER (WHERE lo = 1) AS trough_year
FROM r GROUP BY market
"""

COMMUNITY_VALUE_GROWTH_SQL = f"""
WITH c AS ({ASSESSMENT_COMMUNITY_SUMMARY_SQL})
SELECT market, comm_code, comm_name, roll_year, avg_value, lag(avg_value) OVER w AS prev_avg_value,
       CASE WHEN lag(avg_value) OVER w <> 0 THEN (avg_value / lag(avg_value) OVER w - 1) * 100 END AS yoy_pct
FROM c WINDOW w AS (PARTITION BY market, comm_code, comm_name ORDER BY roll_year)
"""
