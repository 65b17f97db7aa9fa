"""Deterministic fitting of small models on data of any size.

Spark aggregates the rows to exact sums over a bounded grid, the model is fitted to that grid on the
driver, and the result is applied as a column expression. Unlike the floating-point sums of
``pyspark.ml``, exact sums don't depend on the partitioning, so a rerun gives an identical model.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRID_CELLS_PER_AXIS = 256
KMEANS_STARTS = 10
MAX_ITERATIONS = 1_000

Point = tuple[float, float]


class NotConvergedError(ArithmeticError):
    """Raised when a fit does not converge within the iteration limit."""


def nearest_centre(centres: Sequence[Point]) -> Column:
    """Return a struct of the ``distance`` and ``cluster`` index of the centre nearest ``x, y``."""
    candidates = (
        F.struct(
            F.hypot(F.col("x") - x, F.col("y") - y).alias("distance"),
            F.lit(index).alias("cluster"),
        )
        for index, (x, y) in enumerate(centres)
    )
    return F.array_min(F.array(*candidates))


def kmeans(
    points: DataFrame, k: int, max_iterations: int = MAX_ITERATIONS
) -> list[Point]:
    """Return the centres of ``k`` non-empty clusters of ``x, y, weight``, sorted by y, then x.

    Fewer are returned only if there are fewer than ``k`` distinct points. The best of several fits
    on a grid initializes Lloyd's algorithm, which then needs few passes over the full data. Raises
    ``NotConvergedError`` if the centres have not converged after ``max_iterations`` such passes.
    """
    ((extent,),) = points.agg(
        F.greatest(*(F.max(axis) - F.min(axis) for axis in "xy"))
    ).collect()
    if extent is None:
        return []
    cell_width = (extent or 1.0) / GRID_CELLS_PER_AXIS
    grid = points.groupBy(*(F.floor(F.col(axis) / cell_width) for axis in "xy"))
    cells = grid.agg(*_weighted_centroid(), F.sum("weight").alias("weight"))
    cells = np.array(sorted(cells.select("x", "y", "weight").collect()))

    centres = _fit_local_kmeans(cells[:, :2], cells[:, 2], min(k, len(cells)))
    for _ in range(max_iterations):
        previous = centres
        centres = _update_centres(points, centres, k)
        if len(previous) == len(centres) and np.allclose(
            previous, centres, rtol=0, atol=cell_width / 1e4
        ):
            return centres
    raise NotConvergedError(f"The centres still move after {max_iterations} iterations")


def _weighted_centroid() -> list[Column]:
    def weighted_mean(axis: str) -> Column:
        weighted_sum = F.sum(F.col(axis).cast("decimal(18, 12)") * F.col("weight"))
        return (weighted_sum.cast("double") / F.sum("weight")).alias(axis)

    return [weighted_mean("x"), weighted_mean("y")]


def _update_centres(points: DataFrame, centres: Sequence[Point], k: int) -> list[Point]:
    """Run one step of Lloyd's algorithm, reseeding missing centres from the farthest points."""
    clusters = (
        points.withColumn("nearest", nearest_centre(centres))
        .groupBy("nearest.cluster")
        .agg(
            *_weighted_centroid(),
            F.max(F.struct("nearest.distance", "x", "y")).alias("farthest"),
            (F.min(F.struct("x", "y")) < F.max(F.struct("x", "y"))).alias("divisible"),
        )
        .collect()
    )
    farthest = sorted(
        (cluster.farthest for cluster in clusters if cluster.divisible), reverse=True
    )
    return _sort_centres([(point.x, point.y) for point in [*clusters, *farthest][:k]])


def _sort_centres(centres: list[Point]) -> list[Point]:
    return sorted(centres, key=lambda centre: (round(centre[1], 10), centre[0]))


def _fit_local_kmeans(points: np.ndarray, weights: np.ndarray, k: int) -> list[Point]:
    """Fit weighted k-means with k-means++ initialization on distinct, in-memory points."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)

    def fit_once(rng: np.random.Generator) -> np.ndarray:
        centres = rng.choice(points, 1, p=weights / weights.sum())
        while len(centres) < k:
            costs = weights * squared_distances(centres).min(axis=1)
            centres = np.vstack([centres, rng.choice(points, p=costs / costs.sum())])
        for _ in range(MAX_ITERATIONS):
            membership = (
                np.eye(k)[squared_distances(centres).argmin(axis=1)] * weights[:, None]
            )
            sizes = membership.sum(axis=0)[:, None]
            new_centres = np.divide(
                membership.T @ points, sizes, out=centres.copy(), where=sizes > 0
            )
            if np.array_equal(new_centres, centres):
                break
            centres = new_centres
        return centres

    solutions = (fit_once(np.random.default_rng(seed)) for seed in range(KMEANS_STARTS))
    best = min(
        solutions, key=lambda centres: weights @ squared_distances(centres).min(axis=1)
    )
    return _sort_centres([tuple(centre) for centre in best.tolist()])


class Factor(NamedTuple):
    """An integer-coded categorical feature, clamped to the range 0 to ``levels`` - 1."""

    value: Column
    levels: int

    def level(self) -> Column:
        return F.least(F.greatest(self.value, F.lit(0)), F.lit(self.levels - 1)).cast(
            "int"
        )


def fit_logistic(
    df: DataFrame,
    label_col: str,
    factors: Sequence[Factor],
    penalty: float = 1.0,
    max_iterations: int = MAX_ITERATIONS,
) -> Column:
    """Fit an L2-regularized logistic regression and return the probability of ``label_col``.

    The number of rows collected is at most the product of the factors' levels. Raises
    ``NotConvergedError`` if the weights have not converged after ``max_iterations``.
    """
    levels = [factor.level() for factor in factors]
    cells = df.groupBy(F.array(*levels)).agg(F.count("*"), F.count_if(label_col))
    cells = sorted(cells.toDF("levels", "trials", "positives").collect())

    offsets = np.cumsum([1, *(factor.levels for factor in factors)])
    design = np.zeros((len(cells), offsets[-1]))
    for index, cell in enumerate(cells):
        design[index, [0, *(offsets[:-1] + cell.levels)]] = 1
    trials = np.array([cell.trials for cell in cells], dtype=float)
    positives = np.array([cell.positives for cell in cells], dtype=float)
    weights = _fit_newton(design, trials, positives, penalty, max_iterations).tolist()

    effects = (
        F.get(F.lit(weights[start:end]), level)
        for level, start, end in zip(levels, offsets, offsets[1:])
    )
    return 1 / (1 + F.exp(-sum(effects, F.lit(weights[0]))))


def _fit_newton(
    design: np.ndarray,
    trials: np.ndarray,
    positives: np.ndarray,
    penalty: float,
    max_iterations: int,
) -> np.ndarray:
    """Minimize the penalized binomial loss. The intercept comes first and is barely penalized."""
    ridge = np.full(design.shape[1], penalty)
    ridge[0] = 1e-3
    weights = np.zeros(design.shape[1])
    for _ in range(max_iterations):
        probability = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (trials * probability - positives) + ridge * weights
        hessian = (
            design.T * (trials * probability * (1 - probability))
        ) @ design + np.diag(ridge)
        step = np.linalg.solve(hessian, gradient)
        step_norm = np.abs(step).max()
        weights -= step / max(1.0, step_norm)
        if step_norm < 1e-9:
            return weights
    raise NotConvergedError(f"The weights still move after {max_iterations} iterations")
