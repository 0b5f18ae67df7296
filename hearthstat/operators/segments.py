"""Cutting a series into phases of steady level."""

from __future__ import annotations

import numpy as np


def best_phases(values: np.ndarray, phases: int, least: int) -> tuple[list[int], float] | None:
    """First positions of exactly ``phases`` stretches of at least ``least`` values each, and their squared deviations.

    No other such division has a smaller sum of squared deviations from the
    stretches' means. None if the series is too short.
    """
    n = len(values)
    if n < phases * least:
        return None
    x = np.asarray(values, np.float64) - np.mean(values)
    total, squares = np.concatenate([[0.0], np.cumsum(x)]), np.concatenate([[0.0], np.cumsum(x * x)])
    at = np.arange(n + 1)
    length = np.maximum(at[None, :] - at[:, None], 1)
    cost = np.maximum(squares[None, :] - squares[:, None] - (total[None, :] - total[:, None]) ** 2 / length, 0.0)
    cost[at[None, :] - at[:, None] < least] = np.inf  # cost[i, j]: the stretch from i up to, not including, j
    best, starts = cost[0], []
    for _ in range(phases - 1):
        through = best[:, None] + cost
        starts.append(np.argmin(through, axis=0))
        best = np.min(through, axis=0)
    cuts, end = [], n
    for step in reversed(starts):
        end = int(step[end])
        cuts.append(end)
    return [0, *reversed(cuts)], float(best[n])
