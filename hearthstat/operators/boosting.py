"""A compact gradient-boosted regression tree learner for one series' rows.

Models are fitted per market (and per cross-validation fold) inside Spark
tasks via ``applyInPandas``: Spark partitions and schedules the fits, this
module fits one small table. Trees are grown level by level on quantile bins
(histogram splits, squared-error loss) with L1/L2 leaf penalties, row and
column subsampling and a fixed seed, so a fit is reproducible on any executor.

A model is a plain dict (JSON-serialisable): it is saved as a row of the
models table and read back for scoring.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass
from itertools import combinations

import numpy as np


@dataclass(frozen=True)
class BoosterParams:
    n_trees: int = 100
    max_depth: int = 3
    learning_rate: float = 0.1
    subsample: float = 1.0
    colsample: float = 1.0
    reg_alpha: float = 1.0
    reg_lambda: float = 2.0
    min_child_weight: float = 1.0
    max_bins: int = 64
    seed: int = 42


def _soft(g: np.ndarray, alpha: float) -> np.ndarray:
    """L1-thresholded gradient sum."""
    return np.sign(g) * np.maximum(np.abs(g) - alpha, 0.0)


def _bin_edges(x: np.ndarray, max_bins: int) -> np.ndarray:
    """Candidate thresholds: the values at evenly spaced ranks."""
    return np.unique(np.quantile(x, np.linspace(0.0, 1.0, max_bins + 1)[1:-1], method="lower"))


def fit(X: np.ndarray, y: np.ndarray, params: BoosterParams) -> dict:
    """Fit a boosted ensemble; returns the model dict."""
    X = np.asarray(X, dtype=np.float64)
    y = np.asarray(y, dtype=np.float64)
    n, p = X.shape
    edges = [_bin_edges(X[:, j], params.max_bins) for j in range(p)]
    n_edges = np.array([len(e) for e in edges])
    nb = int(n_edges.max()) + 1 if p else 1
    bins = np.stack([np.searchsorted(edges[j], X[:, j], side="left") for j in range(p)], axis=1) if p else \
        np.zeros((n, 0), dtype=np.int64)

    base = float(y.mean()) if n else 0.0
    pred = np.full(n, base)
    rng = np.random.default_rng(params.seed)
    lam, alpha, mcw = params.reg_lambda, params.reg_alpha, params.min_child_weight
    gain_total = np.zeros(p)
    trees = []
    n_rows = max(1, int(round(params.subsample * n)))
    n_cols = max(1, int(round(params.colsample * p)))

    for _ in range(params.n_trees):
        rows = np.sort(rng.choice(n, n_rows, replace=False)) if n_rows < n else np.arange(n)
        cols = np.sort(rng.choice(p, n_cols, replace=False)) if n_cols < p else np.arange(p)
        grad = pred[rows] - y[rows]
        b = bins[rows][:, cols]
        node = np.zeros(len(rows), dtype=np.int64)
        feature, threshold, left, right, value = [-1], [0.0], [-1], [-1], [0.0]
        level = [0]
        for _depth in range(params.max_depth):
            if not level:
                break
            local = {nid: i for i, nid in enumerate(level)}
            active = np.isin(node, level)
            if not active.any():
                break
            k_of_row = np.array([local[v] for v in node[active]])
            K, C = len(level), len(cols)
            idx = (k_of_row[:, None] * C + np.arange(C)[None, :]) * nb + b[active]
            g_hist = np.bincount(idx.ravel(), weights=np.repeat(grad[active], C), minlength=K * C * nb)
            h_hist = np.bincount(idx.ravel(), minlength=K * C * nb).astype(np.float64)
            g_hist = g_hist.reshape(K, C, nb)
            h_hist = h_hist.reshape(K, C, nb)
            GL = np.cumsum(g_hist, axis=2)[:, :, :-1]
            HL = np.cumsum(h_hist, axis=2)[:, :, :-1]
            G = g_hist.sum(axis=2)[:, :, None]
            H = h_hist.sum(axis=2)[:, :, None]
            GR, HR = G - GL, H - HL
            gain = (_soft(GL, alpha) ** 2 / (HL + lam) + _soft(GR, alpha) ** 2 / (HR + lam)
                    - _soft(G, alpha) ** 2 / (H + lam))
            valid = (HL >= mcw) & (HR >= mcw) & (np.arange(nb - 1)[None, None, :] < n_edges[cols][None, :, None])
            gain = np.where(valid, gain, -np.inf)
            next_level = []
            for nid in level:
                k = local[nid]
                flat = int(np.argmax(gain[k]))
                c, bin_no = divmod(flat, nb - 1)
                if not np.isfinite(gain[k, c, bin_no]) or gain[k, c, bin_no] <= 1e-12:
                    continue
                j = int(cols[c])
                gain_total[j] += float(gain[k, c, bin_no])
                feature[nid], threshold[nid] = j, float(edges[j][bin_no])
                for side in (0, 1):
                    feature.append(-1)
                    threshold.append(0.0)
                    left.append(-1)
                    right.append(-1)
                    value.append(0.0)
                    child = len(feature) - 1
                    if side == 0:
                        left[nid] = child
                    else:
                        right[nid] = child
                    next_level.append(child)
                in_node = node == nid
                goes_left = b[:, c] <= bin_no
                node[in_node & goes_left] = left[nid]
                node[in_node & ~goes_left] = right[nid]
            level = next_level
        leaves = [i for i in range(len(feature)) if feature[i] < 0]
        for leaf in leaves:
            mask = node == leaf
            g_sum, h_sum = grad[mask].sum(), float(mask.sum())
            value[leaf] = float(-_soft(np.array(g_sum), alpha) / (h_sum + lam) * params.learning_rate)
        reached = np.bincount(node, minlength=len(feature)).tolist()
        for i in reversed(range(len(feature))):  # children stand after their parents
            if feature[i] >= 0:
                reached[i] = reached[left[i]] + reached[right[i]]
        tree = {"feature": feature, "threshold": threshold, "left": left, "right": right, "value": value, "rows": reached}
        trees.append(tree)
        pred += _predict_tree(tree, X)

    total = gain_total.sum()
    importance = (gain_total / total) if total > 0 else np.full(p, 1.0 / p if p else 0.0)
    return {"base": base, "trees": trees, "importance": importance.tolist(), "n_features": p,
            "params": asdict(params)}


def _predict_tree(tree: dict, X: np.ndarray) -> np.ndarray:
    feature = np.asarray(tree["feature"])
    threshold = np.asarray(tree["threshold"])
    left, right = np.asarray(tree["left"]), np.asarray(tree["right"])
    value = np.asarray(tree["value"])
    node = np.zeros(len(X), dtype=np.int64)
    while True:
        f = feature[node]
        inner = f >= 0
        if not inner.any():
            break
        rows = np.nonzero(inner)[0]
        x = X[rows, f[inner]]
        node[rows] = np.where(x <= threshold[node[rows]], left[node[rows]], right[node[rows]])
    return value[node]


def predict(model: dict, X: np.ndarray) -> np.ndarray:
    """Predictions of a fitted model for the rows of X."""
    X = np.asarray(X, dtype=np.float64)
    out = np.full(len(X), model["base"], dtype=np.float64)
    for tree in model["trees"]:
        out += _predict_tree(tree, X)
    return out


def _leaf_paths(tree: dict) -> list[tuple[float, dict[int, list]]]:
    """Per leaf its value and, per feature on its path, [share of rows that go on, lower and upper bound of its values]."""
    found, open_nodes = [], [(0, {})]
    while open_nodes:
        node, path = open_nodes.pop()
        j = tree["feature"][node]
        if j < 0:
            found.append((tree["value"][node], path))
            continue
        share, low, high = path.get(j, [1.0, -np.inf, np.inf])
        for child, bounds in ((tree["left"][node], [low, min(high, tree["threshold"][node])]),
                              (tree["right"][node], [max(low, tree["threshold"][node]), high])):
            open_nodes.append((child, path | {j: [share * tree["rows"][child] / tree["rows"][node], *bounds]}))
    return found


def contributions(model: dict, X: np.ndarray) -> tuple[float, np.ndarray]:
    """The expected prediction with nothing known, and each feature's exact Shapley value for every row of X.

    Where a feature isn't known, both branches of its splits count, weighted by the
    rows that took them when the tree was grown. A leaf's share of the expectation
    is then a product over the features on its path, so only those few have to be
    put in every order. Baseline and a row's values add up to its prediction.
    """
    X = np.asarray(X, dtype=np.float64)
    baseline, out = model["base"], np.zeros(X.shape)
    for tree in model["trees"]:
        for value, path in _leaf_paths(tree):
            features = list(path)
            shares = {j: path[j][0] for j in features}
            reaches = {j: ((X[:, j] > path[j][1]) & (X[:, j] <= path[j][2])).astype(np.float64) for j in features}
            baseline += value * math.prod(shares.values())
            for j in features:
                others = [k for k in features if k != j]
                mean = 0.0
                for n in range(len(others) + 1):
                    weight = 1 / (len(features) * math.comb(len(others), n))
                    for known in combinations(others, n):
                        mean = mean + weight * math.prod(reaches[k] if k in known else shares[k] for k in others)
                out[:, j] += value * (reaches[j] - shares[j]) * mean
    return baseline, out


def dumps(model: dict) -> str:
    return json.dumps(model, separators=(",", ":"))


def loads(text: str) -> dict:
    return json.loads(text)
