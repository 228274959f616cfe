"""Cut series of points into runs that straight lines fit best."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def line_fits(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the points from i to j - 1, the squared error and the slope of their line, at [i, j]."""
    n = len(x)
    errors, slopes = np.full((n + 1, n + 1), np.inf), np.full((n + 1, n + 1), np.nan)
    for i in range(n):
        for j in range(i + 1, n + 1):
            dx, dy = x[i:j] - x[i:j].mean(), y[i:j] - y[i:j].mean()
            if dx.any():
                slopes[i, j] = dx @ dy / (dx @ dx)
            errors[i, j] = ((dy - np.nan_to_num(slopes[i, j]) * dx) ** 2).sum()
    return errors, slopes


def best_cuts(errors: np.ndarray, parts: int, least: int) -> list[int]:
    """The borders of ``parts`` runs of at least ``least`` points with the smallest sum of errors.

    Sums equal to nine decimals tie, and the earliest first border wins, then the earliest second one.
    """
    n = len(errors) - 1
    rest = np.full((parts + 1, n + 1), np.inf)  # the smallest error from a point on, in so many runs
    rest[0, n] = 0
    for p in range(1, parts + 1):
        for i in range(n - least * p + 1):
            rest[p, i] = min(errors[i, j] + rest[p - 1, j] for j in range(i + least, n + 1))
    borders, so_far, best = [0], 0.0, round(float(rest[parts, 0]), 9)
    for p in range(parts, 0, -1):
        i = borders[-1]
        j = next(j for j in range(i + least, n + 1)
                 if round(float(so_far + errors[i, j] + rest[p - 1, j]), 9) <= best)
        so_far += errors[i, j]
        borders.append(j)
    return borders


def segment_lines(points: DataFrame, series: str, x: str, y: str, parts: int = 3, least: int = 5) -> DataFrame:
    """(series, first, last, slope): the runs of each series, with their lines' slopes.

    A series with too few points has as many runs as fit, and at least one. A single point has a NULL
    slope. ``x`` holds whole numbers, each once in a series. All points of a series are in one
    task, so it suits series that time bounds, such as years.
    """
    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(x)
        at, value = rows[x].to_numpy(), rows[y].to_numpy(float)
        errors, slopes = line_fits(at.astype(float), value)
        count = min(parts, max(1, len(at) // least))
        borders = best_cuts(errors, count, least) if count > 1 else [0, len(at)]
        runs = list(zip(borders, borders[1:]))
        return pd.DataFrame({series: rows[series].iloc[0], "first": [at[i] for i, _ in runs],
                             "last": [at[j - 1] for _, j in runs],
                             "slope": pd.array([None if np.isnan(slopes[r]) else slopes[r] for r in runs], "Float64")})

    return points.groupBy(series).applyInPandas(cut, f"{series} string, first int, last int, slope double")
