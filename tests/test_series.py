"""Keyed series operators and panels on small hand-made series (leading nulls, gaps, zeros, ties)."""

from __future__ import annotations

import datetime as dt

import pytest

from hearthstat.plans.assessments import build_annual_panel, build_yearly_summary
from hearthstat.plans.indicators import MEASURES, build_monthly_panel
from hearthstat.sources.tables import SCHEMAS
from hearthstat.sources.tickers import clean_closes

D = dt.date


def test_growth_known_answer_and_spanned_gap(spark):
    yearly = spark.createDataFrame(
        [("M", 2005, D(2005, 1, 1), 244908.0, 10), ("M", 2006, D(2006, 1, 1), 267775.0, 10),
         ("M", 2008, D(2008, 1, 1), 0.0, 3), ("M", 2009, D(2009, 1, 1), 5.0, 3),
         ("N", 2006, D(2006, 1, 1), 1.0, 1)],
        "market string, roll_year int, assessment_date date, avg_assessed_value double, property_count long")
    rollup = spark.createDataFrame([("M", 2005, 60.0, 1.0, 2.0, 0.8, 3.0, 10.0, 61.0, 1.1)],
                                   "market string, year int, oil_price_avg double, overnight_rate_avg double, "
                                   "bond_yield_avg double, cadusd_avg double, natgas_avg double, "
                                   "alberta_etf_avg double, oil_price_dec double, overnight_rate_dec double")
    rows = {(r.market, r.roll_year): r for r in build_annual_panel(yearly, rollup).collect()}
    assert rows[("M", 2006)].price_yoy_pct == pytest.approx(9.33697551733712, abs=1e-12)
    assert rows[("M", 2005)].next_year_yoy_pct == pytest.approx(9.33697551733712, abs=1e-12)
    assert rows[("M", 2006)].oil_price_avg == 60.0 and rows[("M", 2005)].oil_price_avg is None
    # 2007 is missing: 2008 is compared with 2006. A zero previous value gives NULL.
    assert rows[("M", 2008)].price_yoy_pct == pytest.approx(-100.0)
    assert rows[("M", 2009)].price_yoy_pct is None
    assert rows[("M", 2009)].next_year_price is None and rows[("N", 2006)].price_yoy_pct is None


def test_yearly_summary_copies_class_and_rounding(spark):
    ts = dt.datetime(2020, 1, 5)
    rows = [
        (1, 2020, "M", "A", "Alpha", "RE", 100_001.0, "x", ts),
        (1, 2020, "M", "A", "Alpha", "RE", 100_001.0, "x", ts),      # landed copy, counted once
        (2, 2020, "M", "A", "Alpha", "RE", 100_002.0, "x", ts),
        (3, 2020, "M", "A", "Alpha", "re ", 900_000.0, "x", ts),     # class must be exactly RE
        (4, 2020, "M", "A", "Alpha", "RE", 50_000.0, "x", ts),       # not above the floor
        (5, 2020, "M", "A", "Alpha", "RE", None, "x", ts),
        (6, 2021, "M", None, None, "NR", 70_000.0, "x", ts),
    ]
    parcels = spark.createDataFrame(rows, SCHEMAS["parcel_assessments"])
    (r,) = build_yearly_summary(parcels).collect()
    assert (r.market, r.roll_year, r.property_count) == ("M", 2020, 2)
    assert r.avg_assessed_value == 100_002.0  # 100001.5 rounds half to even
    assert r.assessment_date == D(2020, 1, 1)


def test_clean_closes_restatement_nulls_and_ties(spark):
    t1, t2 = dt.datetime(2020, 1, 2), dt.datetime(2020, 3, 1)
    rows = [("T", D(2020, 1, 1), 10.0, t1), ("T", D(2020, 1, 1), 11.0, t2), ("T", D(2020, 1, 1), None, t2),
            ("T", D(2020, 1, 2), None, t1), ("T", D(2020, 1, 3), 5.0, t1), ("T", D(2020, 1, 3), 7.0, t1),
            ("T", D(2020, 1, 4), 3.0, t2), ("T", D(2020, 1, 4), None, dt.datetime(2021, 1, 1))]
    got = {r.trade_date: r.close for r in clean_closes(spark.createDataFrame(rows, SCHEMAS["ticker_closes"])).collect()}
    assert got == {D(2020, 1, 1): 11.0, D(2020, 1, 2): None, D(2020, 1, 3): 7.0, D(2020, 1, 4): 3.0}


def test_monthly_panel_last_value_empty_month_and_leading_nulls(spark):
    schema = "market string, date date, " + ", ".join(f"{m} double" for m in MEASURES)

    def row(d, oil=None, rate=None):
        return ("M", d, oil, None, None, None, rate, None)

    daily = spark.createDataFrame([
        row(D(2020, 1, 3), oil=1.0), row(D(2020, 1, 30), oil=2.0), row(D(2020, 1, 31), rate=5.0),
        row(D(2020, 3, 2), oil=3.0, rate=None), row(D(2020, 3, 31), oil=None, rate=None),
    ], schema)
    got = {r.month: (r.oil_price_usd, r.overnight_rate, r.cadusd_rate)
           for r in build_monthly_panel(daily).collect()}
    assert got == {D(2020, 1, 1): (2.0, 5.0, None), D(2020, 2, 1): (2.0, 5.0, None),
                   D(2020, 3, 1): (3.0, 5.0, None)}
