"""Assessments followed parcel by parcel: values that break with a parcel's other years, and communities that were renamed.

Both jobs bring a parcel's years together by its id, which spreads evenly
however large a market is, and aggregate to (market, year) grain afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthstat.functions.numeric import pct_change
from hearthstat.functions.text import strip_ws
from hearthstat.plans.assessments import (MIN_ASSESSED_VALUE, QUALIFYING_PARCELS_SQL, RESIDENTIAL_CLASS,
                                          qualifying_parcels)
from hearthstat.plans.landed import Landed
from hearthstat.session import materialize, save_and_reload


def _median(values: Column) -> Column:
    """Exact median of a short array; the mean of the middle two if their number is even."""
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def judge_values(parcels: DataFrame, years: int = 3, least: int = 3, factor: float = 3.0) -> DataFrame:
    """Qualifying rows with their ``typical_value`` and whether they are ``suspect`` (null: too few neighbours to say).

    Neighbours are the same parcel's rows in the ``years`` roll years before and
    after. A value is suspect if it is more than ``factor`` times their median, or
    less than that part of it.
    """
    by_year = Window.partitionBy("parcel_id").orderBy("roll_year")
    value = F.col("re_assessed_value")
    around = F.concat(F.collect_list(value).over(by_year.rangeBetween(-years, -1)), F.collect_list(value).over(by_year.rangeBetween(1, years)))
    rows = qualifying_parcels(parcels).withColumn("_around", around)
    typical = F.when(F.size("_around") >= least, _median(F.col("_around")))
    judged = rows.withColumn("typical_value", typical)
    apart = (value > factor * F.col("typical_value")) | (value * factor < F.col("typical_value"))
    return judged.select("market", "roll_year", "parcel_id", "loaded_at", value, "typical_value", apart.alias("suspect"))


def build_clean_summary(judged: DataFrame) -> DataFrame:
    """Mean value per market and year with and without suspect rows, and how many were suspect or not judged."""
    value = F.col("re_assessed_value")
    return judged.groupBy("market", "roll_year").agg(
        F.bround(F.avg(value), 0).alias("avg_assessed_value"), F.count("*").alias("property_count"),
        F.count_if(F.coalesce("suspect", F.lit(False))).alias("suspect_count"), F.count_if(F.col("suspect").isNull()).alias("unjudged_count"),
        F.bround(F.avg(F.when(~F.coalesce("suspect", F.lit(False)), value)), 0).alias("clean_avg_value"))


def build_current_communities(parcels: DataFrame) -> DataFrame:
    """Mean value and count of today's communities in every year: a parcel counts where its latest named row puts it."""
    columns = ["market", "comm_code", "comm_name", "assessment_class", "re_assessed_value"]
    # Spread by parcel first, so that a parcel's rows, years and latest name meet in one shuffle.
    rows = parcels.select("parcel_id", "roll_year", "loaded_at", *columns).repartition("parcel_id")
    latest = rows.groupBy("parcel_id", "roll_year").agg(F.max_by(F.struct(*columns), F.col("loaded_at")).alias("r")).select(
        "parcel_id", "roll_year", "r.*")
    all_years = Window.partitionBy("parcel_id")
    named = F.when(F.col("comm_code").isNotNull() & F.col("comm_name").isNotNull(), F.col("roll_year"))
    place = F.struct("market", "comm_code", F.upper(strip_ws(F.col("comm_name"))).alias("comm_name"))
    no_name = F.lit(None).cast("string")
    placed = latest.select("roll_year", "assessment_class", "re_assessed_value", F.coalesce(
        F.max_by(place, named).over(all_years), F.struct(F.max_by("market", "roll_year").over(all_years).alias("market"),
                                                         no_name.alias("comm_code"), no_name.alias("comm_name"))).alias("home"))
    kept = placed.where((F.col("assessment_class") == RESIDENTIAL_CLASS) & (F.col("re_assessed_value") > MIN_ASSESSED_VALUE))
    return kept.groupBy("home.market", "home.comm_code", "home.comm_name", "roll_year").agg(
        F.bround(F.avg("re_assessed_value"), 0).alias("avg_value"), F.count("*").alias("parcel_count"))


# ---------------------------------------------------------------- jobs

def assessed_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly means without values that break with their parcel's other years, which are written to a table of their own."""
    judged = materialize(spark, judge_values(Landed(spark, data_dir).table("parcel_assessments")), "judged-assessments")
    save_and_reload(spark, judged.where("suspect"), "suspect_assessments")
    return build_clean_summary(judged)


def current_community_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of each present-day community through all years, whatever it was called before."""
    communities = build_current_communities(Landed(spark, data_dir).table("parcel_assessments"))
    counts = communities.select("market", "comm_code", "comm_name", "roll_year", "avg_value", "parcel_count")
    by_year = Window.partitionBy("market", "comm_code", "comm_name").orderBy("roll_year")
    return counts.withColumn("yoy_pct", pct_change(F.col("avg_value"), F.lag("avg_value").over(by_year)))


# ---------------------------------------------------------------- reference SQL (DuckDB)

ASSESSED_VALUE_OUTLIERS_SQL = f"""
WITH q AS ({QUALIFYING_PARCELS_SQL}), j AS (
    SELECT q.market, q.roll_year, q.re_assessed_value AS v,
           (SELECT CASE WHEN count(*) >= 3 THEN median(n.re_assessed_value) END FROM q n
            WHERE n.parcel_id = q.parcel_id AND n.roll_year <> q.roll_year AND abs(n.roll_year - q.roll_year) <= 3) AS typical
    FROM q
), s AS (SELECT *, coalesce(v > 3 * typical OR 3 * v < typical, false) AS suspect FROM j)
SELECT market, roll_year, round_even(avg(v), 0) AS avg_assessed_value, count(*) AS property_count,
       count(*) FILTER (WHERE suspect) AS suspect_count, count(*) FILTER (WHERE typical IS NULL) AS unjudged_count,
       round_even(avg(v) FILTER (WHERE NOT suspect), 0) AS clean_avg_value
FROM s GROUP BY market, roll_year
"""

CURRENT_COMMUNITY_HISTORY_SQL = """
WITH latest AS (
    SELECT * FROM parcel_assessments
    QUALIFY row_number() OVER (PARTITION BY parcel_id, roll_year ORDER BY loaded_at DESC) = 1
), named AS (
    SELECT parcel_id, market, comm_code, upper(regexp_replace(comm_name, '^\\s+|\\s+$', '', 'g')) AS comm_name FROM latest
    WHERE comm_code IS NOT NULL AND comm_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY parcel_id ORDER BY roll_year DESC) = 1
), last_market AS (SELECT parcel_id, arg_max(market, roll_year) AS market FROM latest GROUP BY parcel_id),
c AS (
    SELECT coalesce(n.market, m.market) AS market, n.comm_code, n.comm_name, l.roll_year,
           round_even(avg(l.re_assessed_value), 0) AS avg_value, count(*) AS parcel_count
    FROM latest l JOIN last_market m USING (parcel_id) LEFT JOIN named n USING (parcel_id)
    WHERE l.assessment_class = 'RE' AND l.re_assessed_value > 50000
    GROUP BY ALL
)
SELECT *, 100 * (avg_value / lag(avg_value) OVER (PARTITION BY market, comm_code, comm_name ORDER BY roll_year) - 1) AS yoy_pct
FROM c
"""
