"""Shapley values of boosted trees, phases of series, and saved fits, against direct computation. All numbers are made up."""

from __future__ import annotations

import datetime as dt
from itertools import combinations, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearthstat.operators import boosting
from hearthstat.operators.segments import best_phases
from hearthstat.plans import models, shocks
from hearthstat.plans.features import DAILY_FEATURES, DAILY_TARGET
from hearthstat.plans.indicators import MEASURES

D = dt.date


def expected_score(model, x, known):
    """The prediction for x where only the features in ``known`` are known."""
    def below(tree, node):
        j = tree["feature"][node]
        if j < 0:
            return tree["value"][node]
        sides = tree["left"][node], tree["right"][node]
        if j in known:
            return below(tree, sides[0] if x[j] <= tree["threshold"][node] else sides[1])
        return sum(tree["rows"][s] / tree["rows"][node] * below(tree, s) for s in sides)

    return model["base"] + sum(below(tree, 0) for tree in model["trees"])


def test_contributions_are_shapley_values():
    rng = np.random.default_rng(1)
    X = rng.normal(size=(200, 5))
    X[:, 4] = 1.0  # never split on
    y = X[:, 0] * (X[:, 1] > 0) + 0.5 * X[:, 2] + rng.normal(size=200) * 0.1
    model = boosting.fit(X, y, boosting.BoosterParams(n_trees=12, max_depth=3, subsample=0.8))
    baseline, parts = boosting.contributions(model, X)
    assert baseline == pytest.approx(expected_score(model, X[0], set()))
    assert np.allclose(baseline + parts.sum(axis=1), boosting.predict(model, X))
    assert not parts[:, 4].any()
    for row in (0, 7):
        orders = list(permutations(range(5)))
        for j in range(5):
            gains = [expected_score(model, X[row], {*o[:o.index(j)], j}) - expected_score(model, X[row], set(o[:o.index(j)])) for o in orders]
            assert parts[row, j] == pytest.approx(np.mean(gains))


@pytest.mark.parametrize("n,phases,least", [(12, 3, 2), (13, 4, 3), (9, 3, 3), (10, 1, 4)])
def test_best_phases_equal_all_divisions(n, phases, least):
    values = np.random.default_rng(n).normal(size=n).round(1)

    def deviation(starts):
        return sum(((part - part.mean()) ** 2).sum() for part in np.split(values, starts[1:]))

    allowed = [(0, *cuts) for cuts in combinations(range(1, n), phases - 1)
               if min(np.diff([0, *cuts, n])) >= least]
    starts, found = best_phases(values, phases, least)
    assert tuple(starts) in allowed and deviation(starts) == pytest.approx(found) == pytest.approx(min(map(deviation, allowed)))
    assert best_phases(values, n, 2) is None


def indicator_table(spark, rows, time):
    """(market, time, oil price, interest rate) as indicator rows."""
    full = [(m, t, *[{"oil_price_usd": oil, "overnight_rate": rate}.get(c) for c in MEASURES]) for m, t, oil, rate in rows]
    return spark.createDataFrame(full, f"market string, {time} date, " + ", ".join(f"{m} double" for m in MEASURES))


def test_phases_with_growth(spark):
    months = [D(2019 + i // 12, i % 12 + 1, 1) for i in range(24)]
    monthly = indicator_table(spark, [("A", m, 40.0 if i < 10 else 80.0, None if i < 20 else 1.0) for i, m in enumerate(months)], "month")
    annual = spark.createDataFrame([("A", 2019, 4.0), ("A", 2020, 6.0), ("A", 2021, 9.0), ("A", 2018, None)],
                                   "market string, reference_year int, price_yoy_pct double")
    got = [tuple(r) for r in shocks.build_phases(monthly, annual, phases=2, min_months=6).orderBy("phase").collect()]
    assert got == [("A", "oil_price_usd", 1, months[0], months[9], 40.0, 0.0, 4.0), ("A", "oil_price_usd", 2, months[10], months[23], 80.0, 0.0, 6.0)]


def test_oil_shocks(spark):
    day = lambda n: D(2024, 1, 1) + dt.timedelta(n)
    daily = indicator_table(spark, [("A", day(0), 50.0, None), ("A", day(89), 100.0, None), ("A", day(90), 70.0, None), ("A", day(100), None, 1.0),
                                    ("A", day(150), 65.0, None), ("A", day(180), 130.0, None), ("A", day(300), 60.0, None), ("B", day(0), 0.0, None),
                                    ("B", day(200), 90.0, None)], "date")
    merged = spark.createDataFrame([("A", D(2024, 3, 1), "City", "Total Residential", 200.0), ("A", D(2024, 9, 1), "City", "Total Residential", 210.0),
                                    ("A", D(2024, 9, 1), "East", "Total Residential", 1.0), ("A", D(2024, 10, 1), "City", "Total Residential", 0.0),
                                    ("A", D(2025, 4, 1), "City", "Total Residential", 5.0)],
                                   "market string, date date, district string, property_type string, benchmark_price double")
    annual = spark.createDataFrame([("A", 2024, 3.5), ("A", 2025, 7.0)], "market string, reference_year int, price_yoy_pct double")
    got = {(r.direction, r.start_date): r for r in shocks.build_shock_response(daily, merged, annual).collect()}
    # Day 90 is 40 % above day 0 and day 180 86 % above day 90, in one shock; day 300 is 54 % below day 180.
    assert set(got) == {("up", day(90)), ("down", day(300))}
    up, down = got[("up", day(90))], got[("down", day(300))]
    assert up.end_date == day(180) and up.peak_change_pct == pytest.approx(100 * (130 / 70 - 1))
    assert up.benchmark_6m_pct == pytest.approx(5.0)
    assert up.next_assessed_yoy_pct == 3.5 and up.benchmark_12m_pct is None
    assert down.benchmark_6m_pct is None and down.peak_change_pct == pytest.approx(100 * (60 / 130 - 1))


def daily_rows(spark, days=60):
    rng = np.random.default_rng(5)
    rows = [(m, D(2024, 1, 1) + dt.timedelta(i), *rng.normal(size=len(DAILY_FEATURES)).tolist(), float(rng.normal())) for m in "AB" for i in range(days)]
    return spark.createDataFrame(rows, "market string, date date, " + ", ".join(f"{f} double" for f in [*DAILY_FEATURES, DAILY_TARGET]))


def test_contributions_of_every_day(spark):
    rows = daily_rows(spark)
    fitted = models.fit_full_models(rows, "daily", DAILY_FEATURES, DAILY_TARGET, boosting.BoosterParams(n_trees=5))
    more = rows.union(rows.limit(1).withColumn("date", F.lit(D(2025, 1, 1))))  # equal features on another day
    got = models.build_score_contributions(more, fitted).toPandas()
    assert len(got) == 121 * 17 and got.groupby("market")["baseline"].nunique().eq(1).all()
    per_day = got.groupby(["market", "date"]).agg(total=("contribution", "sum"), baseline=("baseline", "first"), score=("score", "first"))
    assert np.allclose(per_day["baseline"] + per_day["total"], per_day["score"])
    one = rows.where("market = 'A'").orderBy("date").first()
    values = got[(got["market"] == "A") & (got["date"] == one["date"])].set_index("feature")["value"].to_dict()
    assert values == {f: one[f] for f in DAILY_FEATURES}


def test_no_prediction_sees_its_own_fold(spark):
    rows = daily_rows(spark)
    folds = models.daily_folds(rows)
    last = folds.where("role = 'test'").agg(F.max("fold")).first()[0]
    tested = folds.where((F.col("fold") == last) & (F.col("role") == "test")).select("market", "date", F.lit(True).alias("_tested"))
    shifted = rows.join(tested, ["market", "date"], "left").withColumn(
        DAILY_TARGET, F.when(F.col("_tested"), F.col(DAILY_TARGET) + 1000).otherwise(F.col(DAILY_TARGET))).drop("_tested")
    params = boosting.BoosterParams(n_trees=5)
    before, after = ({(r.market, r.date): r.held_out_pred for r in models.fold_predictions(
        t, folds, DAILY_FEATURES, DAILY_TARGET, params).where(F.col("fold") == last).collect()} for t in (rows, shifted))
    assert before and before == after


def test_stopped_fit_is_made_again(spark, monkeypatch):
    rows, place = daily_rows(spark), f"stopped-fit-{dt.datetime.now().timestamp()}"
    preds = models.fold_predictions(rows, models.daily_folds(rows), DAILY_FEATURES, DAILY_TARGET, boosting.BoosterParams(n_trees=2))
    save = lambda: models.save_fit(spark, rows, preds, "daily", DAILY_FEATURES, DAILY_TARGET, boosting.BoosterParams(n_trees=2), "TimeSeriesSplit", place)
    with monkeypatch.context() as patch:
        patch.setattr(models, "held_out_metrics", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            save()
    assert models._saved_fit(spark, place, "daily") is None
    save()
    assert models._saved_fit(spark, place, "daily") is not None
    assert {r.market for r in models.saved_metrics(spark, place).collect()} == {"A", "B"}
