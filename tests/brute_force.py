"""Brute-force reference implementations of the metrics and calibrators, for a few hundred rows."""

import numpy as np


def auc(y, p):
    y, p = np.asarray(y), np.asarray(p)
    negatives = np.sort(p[y == 0])
    n_below, n_at_or_below = (
        np.searchsorted(negatives, p[y == 1], side) for side in ("left", "right")
    )
    return (n_below + n_at_or_below).mean() / 2 / len(negatives)


def average_precision(y, p):
    y, p = np.asarray(y), np.asarray(p)
    return np.mean([y[p >= score].mean() for score in p[y == 1]])


def ks(y, p):
    y, p = np.asarray(y), np.asarray(p)
    cdfs = [
        np.searchsorted(np.sort(p[y == label]), p, "right") / (y == label).sum()
        for label in (0, 1)
    ]
    return np.abs(cdfs[0] - cdfs[1]).max()


def fit_isotonic(y, p):
    """Return the distinct scores and their fitted values, using the max-min formula."""
    y, p = np.asarray(y), np.asarray(p)
    scores = np.unique(p)
    fitted = [
        max(
            min(y[(p >= low) & (p <= high)].mean() for high in scores[i:])
            for low in scores[: i + 1]
        )
        for i in range(len(scores))
    ]
    return scores, np.array(fitted)


def platt_gradient(y, p, slope, intercept):
    y, p = np.asarray(y), np.asarray(p)
    residual = 1 / (1 + np.exp(-(slope * p + intercept))) - y
    return np.array([residual @ p + slope, residual.sum()])
