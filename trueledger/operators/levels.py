"""Lasting changes of a series' level."""

from __future__ import annotations

import numpy as np


def level_changes(values: np.ndarray, shortest: int = 4, strictness: float = 3.0) -> list[int]:
    """Where a series moves to a new level: the places at which runs after the first begin.

    The runs, of at least ``shortest`` values each, are those with the least sum of squared
    differences from their means, plus ``strictness * noise * ln(n)`` for each cut. ``noise`` is half
    the mean squared difference between neighbours, which a change of level hardly raises. Of equally
    good divisions the one with fewer cuts counts, then the one with earlier cuts.
    """
    values = np.asarray(values, float)
    n = len(values)
    if n < 2 * shortest:
        return []
    centred = values - values.mean()
    total = np.concatenate([[0.0], np.cumsum(centred)])
    squares = np.concatenate([[0.0], np.cumsum(centred**2)])
    price = strictness * np.mean(np.diff(values) ** 2) / 2 * np.log(n)
    alike = 1e-9 * squares[-1] + 1e-12 * np.abs(values).max() ** 2
    # best division of the first `end` values: its cost and its cuts
    cost, cuts = np.full(n + 1, np.inf), [()] * (n + 1)
    cost[0] = -price
    for end in range(shortest, n + 1):
        begin = np.arange(end - shortest + 1)
        spread = squares[end] - squares[begin] - (total[end] - total[begin]) ** 2 / (end - begin)
        costs = cost[begin] + price + np.maximum(spread, 0)
        best = costs.min()
        chosen = min(((*cuts[i], int(i)) for i in np.flatnonzero(costs <= best + alike)), key=lambda c: (len(c), c))
        cost[end], cuts[end] = costs[chosen[-1]], chosen
    return list(cuts[n][1:])
