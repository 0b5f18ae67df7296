"""Folds, the tree learner and held-out fitting: brute-force fold rules, no leakage, planted signal."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from hearthstat.operators import boosting
from hearthstat.operators.folds import expanding_folds, month_aligned_folds
from hearthstat.plans.models import ANNUAL_FEATURES, ANNUAL_TARGET, leave_one_out
from hearthstat.operators.boosting import BoosterParams


def brute_force_folds(n: int, k: int) -> set[tuple[int, int, str]]:
    s = n // (k + 1)
    out = set()
    for f in range(1, k + 1):
        start, end = n - (k - f + 1) * s, n - (k - f) * s - 1
        out |= {(p, f, "train") for p in range(start)}
        out |= {(p, f, "test") for p in range(start, end + 1)}
    return out


@pytest.mark.parametrize("n", [5, 6, 7, 11, 40])
def test_expanding_folds_match_rule(spark, n):
    base = dt.date(2020, 1, 1)
    rows = spark.createDataFrame([("M", base + dt.timedelta(days=i)) for i in range(n)] +
                                 [("N", base + dt.timedelta(days=i)) for i in range(3)], "market string, date date")
    got = {((r.date - base).days, r.fold, r.role)
           for r in expanding_folds(rows, ["market"], "date", 5, 6, cap_by_rows=True).collect()
           if r.market == "M"}
    want = brute_force_folds(n, min(5, n - 3)) if n >= 6 else set()
    assert got == want


def test_month_aligned_folds_never_split_a_month(spark):
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(0, 400, 3)]
    rows = spark.createDataFrame([("M", d) for d in days], "market string, date date")
    folds = month_aligned_folds(rows, ["market"], "date").collect()
    by_fold_month: dict = {}
    for r in folds:
        by_fold_month.setdefault((r.fold, r.date.replace(day=1)), set()).add(r.role)
    assert all(len(roles) == 1 for roles in by_fold_month.values())
    months = sorted({d.replace(day=1) for d in days})
    m, s = len(months), len(months) // 6
    for f in range(1, 6):
        test_months = {k[1] for k, v in by_fold_month.items() if k[0] == f and v == {"test"}}
        assert test_months == set(months[m - (6 - f) * s: m - (5 - f) * s])


def test_booster_beats_mean_on_planted_signal():
    rng = np.random.default_rng(7)
    X = rng.normal(size=(300, 5))
    y = 2.0 * X[:, 0] + np.where(X[:, 1] > 0, 1.5, -1.5) + rng.normal(scale=0.2, size=300)
    model = boosting.fit(X[:200], y[:200], BoosterParams(n_trees=150, max_depth=3, learning_rate=0.1))
    err = np.abs(boosting.predict(model, X[200:]) - y[200:]).mean()
    base = np.abs(y[:200].mean() - y[200:]).mean()
    assert err < 0.5 * base
    assert abs(sum(model["importance"]) - 1.0) < 1e-9 and model["importance"][0] > model["importance"][4]
    again = boosting.loads(boosting.dumps(model))
    assert np.allclose(boosting.predict(again, X[200:]), boosting.predict(model, X[200:]))


def test_leave_one_out_has_no_leakage(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i, year in enumerate(range(2000, 2016)):
        feats = [float(v) for v in rng.normal(size=len(ANNUAL_FEATURES))]
        rows.append(("M", year, *feats, float(3 * feats[0] + rng.normal(scale=0.1))))
    schema = "market string, roll_year int, " + ", ".join(f"{c} double" for c in ANNUAL_FEATURES) + \
        f", {ANNUAL_TARGET} double"
    params = BoosterParams(n_trees=30, max_depth=2, learning_rate=0.1)
    first = {r.roll_year: r.held_out_pred
             for r in leave_one_out(spark.createDataFrame(rows, schema), ANNUAL_FEATURES, ANNUAL_TARGET,
                                    params).collect()}
    # Changing one year's target must not change that year's own held-out prediction.
    changed = [r if r[1] != 2005 else (*r[:-1], 1e6) for r in rows]
    second = {r.roll_year: r.held_out_pred
              for r in leave_one_out(spark.createDataFrame(changed, schema), ANNUAL_FEATURES, ANNUAL_TARGET,
                                     params).collect()}
    assert first[2005] == pytest.approx(second[2005])
    assert first[2006] != pytest.approx(second[2006])


def t_tail_by_integration(t: float, df: int) -> float:
    """Two-sided tail of Student's t by numerical integration of its density."""
    from math import gamma, pi, sqrt

    c = gamma((df + 1) / 2) / (sqrt(df * pi) * gamma(df / 2))
    x = np.linspace(0.0, abs(t), 200_001)
    inner = np.trapezoid(c * (1 + x * x / df) ** (-(df + 1) / 2), x)
    return 1.0 - 2.0 * inner
