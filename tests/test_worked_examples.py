"""Jobs on small hand-made tables, with results worked out by hand. All markets, prices and articles are made up."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from hearthstat.plans import assessments, features, housing, models, refresh, reports
from hearthstat.plans.indicators import MEASURES
from hearthstat.sources.tables import HOUSING_MEASURES, SCHEMAS

D = dt.date


def housing_rows(spark, *rows):
    """(market, date, district, type, benchmark, sales, loaded day) as merged housing rows."""
    full = [(m, d, area, kind, *[{"benchmark_price": price, "sales": sales}.get(c) for c in HOUSING_MEASURES],
             dt.datetime(2025, 1, loaded)) for m, d, area, kind, price, sales, loaded in rows]
    return spark.createDataFrame(full, SCHEMAS["housing_stats"])


def by(df, *key):
    return {tuple(r[k] for k in key) if len(key) > 1 else r[key[0]]: r for r in df.collect()}


def test_history_panel_and_latest_period(spark):
    landed = housing_rows(spark, ("A", D(2024, 1, 1), "City", "Row", 100.0, 1.0, 1), ("A", D(2024, 1, 1), "City", "Row", 110.0, 2.0, 1),
                          ("A", D(2024, 2, 1), "City", "Row", 121.0, 3.0, 1), ("A", D(2024, 1, 1), "East", "Row", 0.0, 4.0, 1),
                          ("A", D(2024, 3, 1), "East", "Row", 90.0, 4.0, 1))
    newer = housing_rows(spark, ("A", D(2024, 2, 1), "City", "Row", 99.0, 5.0, 2), ("B", D(2023, 1, 1), "City", "Detached", None, 6.0, 2))
    merged = housing.build_history_merge(landed, newer)
    prices = {k: r.benchmark_price for k, r in by(merged, "market", "date", "district").items()}
    # The later load wins, then the greater benchmark.
    assert prices == {("A", D(2024, 1, 1), "City"): 110.0, ("A", D(2024, 2, 1), "City"): 99.0, ("A", D(2024, 1, 1), "East"): 0.0,
                      ("A", D(2024, 3, 1), "East"): 90.0, ("B", D(2023, 1, 1), "City"): None}
    assert {(r.market, r.date, r.sales) for r in housing.build_latest_period(merged).collect()} == {
        ("A", D(2024, 2, 1), 5.0), ("B", D(2023, 1, 1), 6.0)}
    assert {(r.market, r.property_type, r.months) for r in housing.build_property_types(merged).collect()} == {
        ("A", "Row", 3), ("B", "Detached", 1)}
    change = {k: r.benchmark_mom_pct for k, r in by(housing.build_district_panel(merged), "market", "district", "date").items()}
    assert change[("A", "City", D(2024, 2, 1))] == pytest.approx(-10.0)
    assert change[("A", "East", D(2024, 3, 1))] is None  # the previous price is 0
    monthly = spark.createDataFrame([("A", D(2024, 2, 1), 70.0, *[1.0] * 5)], "market string, month date, " + ", ".join(f"{m} double" for m in MEASURES))
    panel = by(housing.build_monthly_housing_panel(merged, monthly), "market", "date")
    assert len(panel) == 3 and panel[("A", D(2024, 2, 1))].oil_price_usd == 70.0 and panel[("A", D(2024, 1, 1))].oil_price_usd is None


def benchmark_series(spark, months=8):
    rows = [("A", D(2024, m, 1), 100.0 * m, *[float(10 * m + k) for k in range(6)]) for m in range(1, months + 1)]
    return spark.createDataFrame(rows, "market string, date date, benchmark_price double, " + ", ".join(f"{m} double" for m in MEASURES))


def test_monthly_features(spark):
    row = by(features.build_monthly_features(benchmark_series(spark)), "date")[D(2024, 7, 1)]
    assert row.benchmark_mom_pct == pytest.approx(100 * (700 / 600 - 1)) and row.price_mom_lag1 == pytest.approx(20.0)
    assert (row.oil_lag1, row.oil_lag3, row.oil_momentum, row.price_lag1, row.month) == (60.0, 40.0, 20.0, 600.0, 7)
    assert (row.oil_roll3, row.oil_roll6) == (50.0, 35.0)


def test_daily_features_and_labels(spark):
    days = [("A", D(2024, 1, 1) + dt.timedelta(days=i), *[float(i)] * 6) for i in range(40)]
    daily = spark.createDataFrame(days, "market string, date date, " + ", ".join(f"{m} double" for m in MEASURES))
    labels = spark.createDataFrame([("A", D(2024, 2, 1), 1.5)], "market string, date date, benchmark_mom_pct double")
    got = by(features.build_daily_features(daily, labels), "date")
    assert got[D(2024, 1, 31)].oil_7d == 27.0 and got[D(2024, 2, 1)].oil_mom == pytest.approx(31 / 1 - 1)
    assert got[D(2024, 1, 5)].target_next_month_mom == 1.5 and got[D(2024, 2, 3)].target_next_month_mom is None
    assert (got[D(2024, 1, 1)].dow, got[D(2024, 1, 7)].dow) == (0, 6)


def constant_model(spark, model, names, growth):
    spec = {"base": growth, "trees": []}
    return spark.createDataFrame([(model, "A", 9, names, [0.0] * (len(names) - 1) + [1.0], json.dumps(spec))], models.MODEL_SCHEMA)


def held_out(spark, target):
    return spark.createDataFrame([("A", 1.0, 0.0), ("A", -1.0, 0.0)], f"market string, {target} double, held_out_pred double")


def test_monthly_forecast_keeps_last_price_under_overrides(spark):
    overrides = spark.createDataFrame([("cheap", "monthly", "price_lag1", 1.0)], SCHEMAS["scenario_overrides"])
    got = by(models.build_monthly_forecast(benchmark_series(spark), held_out(spark, models.MONTHLY_TARGET),
                                           constant_model(spark, "monthly", models.MONTHLY_FEATURES, 10.0), overrides), "scenario")
    assert got.keys() == {"base", "cheap"}
    for row in got.values():
        assert (row.month, row.last_price) == (D(2024, 9, 1), 800.0) and row.pred_price == pytest.approx(880.0)
        assert (row.ci_low_pct, row.ci_high_pct) == (pytest.approx(8.04), pytest.approx(11.96))


def annual_rows(spark):
    yearly = spark.createDataFrame([("A", 2023, D(2023, 1, 1), 200.0, 5), ("A", 2024, D(2024, 1, 1), 220.0, 6)],
                                   "market string, roll_year int, assessment_date date, avg_assessed_value double, property_count long")
    rollup = spark.createDataFrame([("A", 2022, *[2.0] * 8), ("A", 2023, *[3.0] * 8)], "market string, year int, " + ", ".join(
        f"{c} double" for c in ["oil_price_avg", "overnight_rate_avg", "bond_yield_avg", "cadusd_avg", "natgas_avg", "alberta_etf_avg",
                                "oil_price_dec", "overnight_rate_dec"]))
    return assessments.build_annual_panel(yearly, rollup)


def daily_rows(spark):
    rows = [("A", D(2024, 5, 1), 60.0, None, None, None, 4.0, 2.0), ("A", D(2024, 5, 2), 90.0, None, None, None, 5.0, None),
            ("A", D(2024, 5, 3), None, None, None, None, 5.0, None)]
    return spark.createDataFrame(rows, "market string, date date, " + ", ".join(f"{m} double" for m in MEASURES))


def test_annual_forecast_and_report_figures(spark):
    panel, daily = annual_rows(spark), daily_rows(spark)
    overrides = spark.createDataFrame([("low", "annual", "avg_assessed_value", 1.0)], SCHEMAS["scenario_overrides"])
    got = by(models.build_annual_forecast(panel, held_out(spark, models.ANNUAL_TARGET),
                                          constant_model(spark, "annual", models.ANNUAL_FEATURES, 5.0), daily, overrides), "scenario")
    assert {s: (r.base_roll_year, r.pred_value) for s, r in got.items()} == {"base": (2024, 231.0), "low": (2024, 231.0)}
    row = reports.build_value_and_rates(panel, daily).first()
    assert (row.roll_year, row.avg_assessed_value, row.price_yoy_pct) == (2024, 220.0, pytest.approx(10.0))
    assert (row.overnight_rate, row.rate_date, row.peak_rate, row.peak_date) == (5.0, D(2024, 5, 3), 5.0, D(2024, 5, 2))
    assert (row.bond_yield, row.bond_date) == (2.0, D(2024, 5, 1))


def scores(spark):
    rows = [("A", D(2024, 5, 1), 60.0, 1.0), ("A", D(2024, 5, 2), 90.0, 3.0), ("A", D(2024, 6, 5), None, 0.0), ("A", D(2024, 6, 6), 85.0, -2.0)]
    return spark.createDataFrame(rows, "market string, date date, oil_price_usd double, housing_pressure_score double")


def test_scores_kpis_and_signal(spark):
    monthly = features.build_monthly_features(benchmark_series(spark))
    actual = by(reports.build_score_vs_actual(scores(spark), monthly), "month")
    assert {m: (r.avg_score, r.actual_mom_pct) for m, r in actual.items()} == {
        D(2024, 5, 1): (2.0, pytest.approx(25.0)), D(2024, 6, 1): (-1.0, pytest.approx(20.0))}
    kpi = reports.build_dashboard_kpis(scores(spark), daily_rows(spark), monthly).first()
    assert (kpi.score_date, kpi.score, kpi.score_delta, kpi.score_band) == (D(2024, 6, 6), -2.0, -2.0, "negative")
    assert (kpi.last_benchmark, kpi.next_benchmark) == (800.0, 784.0)
    got = [tuple(r)[2:] for r in models.build_signal_history(scores(spark)).orderBy("date").collect()]
    assert got == [(1.0, 1.0, 0.0, "positive", D(2024, 5, 1), 60.0), (3.0, 3.0, 0.0, "positive", D(2024, 5, 1), 60.0),
                   (0.0, 0.0, 0.0, "negative", D(2024, 6, 5), None), (-2.0, 0.0, -2.0, "negative", D(2024, 6, 5), None)]
    ranks = models.build_importance_ranking(constant_model(spark, "daily", ["x", "z", "y"], 0.0)).orderBy("rank").collect()
    assert [(r.feature, r.rank) for r in ranks] == [("y", 1), ("x", 2), ("z", 3)]


def test_metrics_keep_markets_without_predictions(spark, tmp_path):
    rows = spark.createDataFrame([("A",), ("A",), ("B",)], "market string")
    preds = spark.createDataFrame([("A", 1.0, 2.0), ("A", 3.0, 3.0)], "market string, y double, held_out_pred double")
    got = by(models.held_out_metrics(rows, preds, "m", "y", "LeaveOneOut"), "market")
    assert (got["A"].mae, got["A"].r2, got["A"].n_samples) == (0.5, 0.5, 2) and (got["B"].mae, got["B"].r2, got["B"].n_samples) == (None, None, 1)


def test_matched_parcels(spark):
    def parcel(i, year, value, market="A", kind="RE", loaded=1):
        return (i, year, market, "c", "C", kind, value, "", dt.datetime(2020, 1, loaded))

    rows = [parcel(1, 2020, 100_000.0), parcel(1, 2021, 110_000.0), parcel(2, 2020, 200_000.0), parcel(2, 2021, 260_000.0),
            parcel(3, 2021, 900_000.0), parcel(4, 2020, 100_000.0), parcel(4, 2021, 300_000.0, "B"), parcel(5, 2020, 100_000.0),
            parcel(5, 2021, 500_000.0), parcel(5, 2021, 120_000.0, loaded=2), parcel(5, 2021, 120_000.0, loaded=2),
            parcel(6, 2019, 100_000.0), parcel(6, 2021, 100_000.0), parcel(7, 2020, 100_000.0), parcel(7, 2021, 60_000.0, kind="NR"),
            parcel(8, 2020, 100_000.0), parcel(8, 2021, 120_000.0)]
    got = assessments.build_matched_growth(spark.createDataFrame(rows, SCHEMAS["parcel_assessments"])).collect()
    # Parcels 1, 2, 5 and 8 grow by 10, 30, 20 and 20 percent.
    assert [(r.market, r.roll_year, r.matched_parcels) for r in got] == [("A", 2021, 4)]
    assert got[0].total_growth_pct == pytest.approx(22.0) and got[0].median_growth_pct == pytest.approx(20.0)


def test_starts_growth(spark):
    area = "A, census metropolitan area"
    rows = [("2023-01", area, "Total units", 10.0, None), ("2023-02", area, "Total units", 30.0, None), ("2024-01", area, "Total units", 15.0, None),
            ("2024-01", area, "Total units", 12.0, None), ("2024-03", area, "Total units", 50.0, None), ("2024-02", area, "Total units", None, ".."),
            ("2024-01", "A outskirts, census agglomeration", "Total units", 9.0, None), ("2024-01", None, "Total units", 9.0, None)]
    got = by(assessments.build_starts_growth(spark.createDataFrame(rows, SCHEMAS["housing_starts"]), annual_rows(spark)), "market", "year")
    assert (got[("A", 2023)].housing_starts, got[("A", 2023)].months, got[("A", 2023)].starts_yoy_pct) == (40.0, 2, None)
    row = got[("A", 2024)]
    assert (row.housing_starts, row.months, row.starts_yoy_pct, row.assessed_yoy_pct) == (65.0, 2, pytest.approx(50.0), pytest.approx(10.0))


def test_refresh_does_not_fall_back_to_earlier_tables(spark, sf001):
    def closes_fail(run):
        raise RuntimeError("made to fail " + "x" * 3000)

    steps = ("ticker_close_clean", "rate_payload_parse", "daily_indicator_panel", "housing_starts_load")
    for broken in (False, True):
        run = refresh.Refresh(spark, sf001)
        plan = [(n, (lambda: closes_fail(run)) if broken and n == steps[0] else s) for n, s in run.steps() if n in steps]
        outcome = {r.step: r for r in refresh.run_steps(spark, plan).collect()}
        assert [outcome[s].status for s in steps] == (["failed", "ok", "failed", "ok"] if broken else ["ok"] * 4)
    assert outcome[steps[0]].error.endswith("x" * 3000)
