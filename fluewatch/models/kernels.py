"""NumPy kernels for the hourly time series calculations that are inherently sequential or use matrix products."""

import sys

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def detect_cusum_alarms(
    values: np.ndarray, baseline_length: int, slack: float, threshold: float
) -> list[dict]:
    """Run a two-sided CUSUM (Page, 1954) with the initial values as the baseline, resetting after each alarm."""
    baseline = values[:baseline_length]
    if len(baseline) < baseline_length or baseline.min() == baseline.max():
        return []
    z_scores = (values[baseline_length:] - baseline.mean()) / baseline.std(ddof=1)
    alarms, upper, lower = [], 0.0, 0.0
    for position, z in enumerate(z_scores.tolist(), baseline_length):
        upper = max(0.0, upper + z - slack)
        lower = max(0.0, lower - z - slack)
        if max(upper, lower) > threshold:
            alarms.append(
                {
                    "position": position,
                    "is_up": upper > threshold,
                    "score": max(upper, lower),
                }
            )
            upper = lower = 0.0
    return alarms


def steady_segments(values: np.ndarray) -> list[dict]:
    """Return the minimum-cost piecewise-constant segmentation, using PELT (Killick et al., 2012).

    The cost of a segment is its squared error plus a penalty of 2 * variance * ln(length) of the series.
    Iterating backwards breaks ties by fewest segments, then by earliest change points.
    """
    n = len(values)
    next_start = np.full(n + 1, n)
    if values.min() < values.max():
        z = (values - values.mean()) / values.std()
        cum_sum = np.append(0, z.cumsum())
        cum_sq = np.append(0, (z * z).cumsum())
        penalty = 2 * np.log(n)
        min_cost = np.zeros(n + 1)
        n_segments = np.zeros(n + 1, dtype=int)
        stops = np.array([n])
        for start in range(n - 1, -1, -1):
            errors = (
                cum_sq[stops]
                - cum_sq[start]
                - (cum_sum[stops] - cum_sum[start]) ** 2 / (stops - start)
            )
            costs = errors + penalty + min_cost[stops]
            min_cost[start] = costs.min()
            tied_stops = stops[costs <= min_cost[start] * (1 + 1e-9)]
            next_start[start] = tied_stops[n_segments[tied_stops].argmin()]
            n_segments[start] = n_segments[next_start[start]] + 1
            stops = np.append(
                start, stops[costs - penalty <= min_cost[start] + 1e-6 * n]
            )
    segments, start = [], 0
    while start < n:
        stop = int(next_start[start])
        segments.append(
            {
                "first": start,
                "last": stop - 1,
                "level": float(values[start:stop].mean()),
            }
        )
        start = stop
    return segments


def fit_lad_line(x: np.ndarray, y: np.ndarray) -> dict:
    """Fit a least absolute deviations (LAD) line. `x` must have at least two distinct values.

    For any slope, the optimal intercept is the median residual. The remaining error is convex in the
    slope, so bisection on the sign of its derivative finds the minimum.
    """
    offset = np.median(x)
    x, half = x - offset, len(x) // 2
    # Bound the slope: any steeper line has a larger error than a horizontal one.
    high = 2 * np.abs(y - np.median(y)).sum() / np.abs(x).sum()
    low = -high
    for _ in range(60):
        slope = (low + high) / 2
        x_by_residual = x[np.argsort(y - slope * x)]
        low, high = (
            (slope, high)
            if x_by_residual[-half:].sum() > x_by_residual[:half].sum()
            else (low, slope)
        )
    residuals = y - slope * x
    median = np.median(residuals)
    return {
        "intercept": median - slope * offset,
        "slope": slope,
        "mean_abs_error": np.abs(residuals - median).mean(),
    }


def score_multivariate_outliers(
    values: np.ndarray, is_running: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hour's outlier score and the index of its top contributing metric.

    `values` is an hours-by-metrics matrix with NaN for missing values. The score is the Mahalanobis
    distance, normalised by the number of observed metrics, to the nearer of two baseline states:
    running (a robust fit to the `is_running` hours) or stopped (all metrics near zero).
    """
    baseline = np.ma.masked_invalid(values[is_running])
    centre = np.ma.median(baseline, axis=0).filled(0)
    scale = np.maximum(
        1.4826 * np.ma.median(abs(baseline - centre), axis=0).filled(np.inf),
        0.01 * abs(centre) + 1e-6,
    )
    inliers = np.ma.masked_outside((baseline - centre) / scale, -4, 4)
    is_inlier = (~np.ma.getmaskarray(inliers)).astype(float)
    eigvals, eigvecs = np.linalg.eigh(
        inliers.filled(0).T @ inliers.filled(0) / np.maximum(is_inlier.T @ is_inlier, 1)
    )
    covariance = eigvecs * np.maximum(eigvals, 0.05) @ eigvecs.T

    scores = np.full(len(values), np.inf)
    top_metrics = np.zeros(len(values), dtype=int)
    is_observed = ~np.isnan(values)
    for pattern in np.unique(is_observed, axis=0):
        hours = np.flatnonzero((is_observed == pattern).all(axis=1))
        metrics = np.flatnonzero(pattern)
        precision = np.linalg.inv(covariance[np.ix_(metrics, metrics)])
        for state in (centre, 0):
            z = ((values[hours] - state) / scale)[:, metrics]
            gradient = z @ precision
            score = np.sqrt((gradient * z).mean(axis=1))
            nearer = score < scores[hours]
            scores[hours[nearer]] = score[nearer]
            top_metrics[hours[nearer]] = metrics[
                (abs(gradient) / np.sqrt(precision.diagonal())).argmax(axis=1)
            ][nearer]
    return scores, top_metrics


def compute_cross_correlations(
    left: list[tuple], right: list[tuple], min_hours: int
) -> np.ndarray:
    """Correlate each left series (rows) with each right series (columns) over their overlapping hours.

    Each series is an (hours, integer values) tuple, or (None, None). Results are rounded to six decimals,
    and are NaN for an overlap below `min_hours` or a constant series. The sums are exact, so identical
    series always tie.
    """
    hours_by_side = (
        np.concatenate([[], *(h for h, _ in side if h is not None)])
        for side in (left, right)
    )
    hours = np.intersect1d(*hours_by_side)

    def build_matrices(side: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
        present, values = np.zeros((2, len(side), len(hours)))
        for row, (series_hours, series_values) in enumerate(side):
            if series_hours is not None:
                _, columns, indices = np.intersect1d(
                    hours, series_hours, assume_unique=True, return_indices=True
                )
                present[row, columns], values[row, columns] = 1, series_values[indices]
        return present, values

    (has_x, x), (has_y, y) = build_matrices(left), build_matrices(right)
    factors = (
        (has_x, has_y),
        (x, has_y),
        (has_x, y),
        (x * x, has_y),
        (has_x, y * y),
        (x, y),
    )
    n, sum_x, sum_y, sum_xx, sum_yy, sum_xy = (
        (a @ b.T).astype(np.int64) for a, b in factors
    )
    denom = np.sqrt(n * sum_xx - sum_x**2) * np.sqrt(n * sum_yy - sum_y**2)
    return np.round(
        (n * sum_xy - sum_x * sum_y)
        / np.where((n >= min_hours) & (denom > 0), denom, np.nan),
        6,
    )


def find_shared_stems(left: list[list[str]], right: list[list[str]]) -> np.ndarray:
    """Return the lexicographically greatest stem shared by each left (row) and right (column) list, or None."""
    columns_by_stem = {}
    shared = np.full((len(left), len(right)), None)
    for column, stems in enumerate(right):
        for stem in stems:
            columns_by_stem.setdefault(stem, []).append(column)
    for row, stems in enumerate(left):
        for stem in sorted(columns_by_stem.keys() & stems):
            shared[row, columns_by_stem[stem]] = stem
    return shared


def find_top_two_matches(
    stems: np.ndarray, correlations: np.ndarray
) -> tuple[np.ndarray, np.ndarray, dict]:
    """Return the indices and match details of each row's top two positive scores. Ties go to the first column."""
    scores = (stems.astype(bool) + np.fmax(correlations, 0)) / 2
    top_columns = (-scores).argsort(axis=1, kind="stable")[:, :2]
    rows, ranks = np.nonzero(np.take_along_axis(scores, top_columns, axis=1))
    indices = rows, top_columns[rows, ranks]
    return *indices, {
        "name_stem": stems[indices],
        "correlation": correlations[indices],
        "score": scores[indices],
    }
