"""Per-group geometric medians with a guaranteed error bound, for groups of any size.

Spark aggregates each group into the cells of a polar grid around an estimate of its median. Cell size
grows with distance, so a group has at most a few thousand cells regardless of its point count.
Weiszfeld's algorithm then runs on the cells. They also give lower and upper bounds on the true sum of
distances: the distance to a cell's centroid never exceeds the mean distance to its points, and the
difference is bounded by the cell's spread. Groups whose bounds are not within tolerance are aggregated
again on a finer grid around the updated estimate.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstrata.operators.frames import union_all
from marketstrata.operators.joins import lookup_join
from marketstrata.storage.scratch import materialize, materialize_with_metrics

# Pickle the solver by value, so executors need numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A median has converged once its sum of distances is within these tolerances of the optimum.
RELATIVE_TOLERANCE = 0.009
ABSOLUTE_TOLERANCE_PER_POINT = 5e-7

_FIRST_SECTORS = 128
_INNERMOST_RADIUS = 1e-7
_CELLS_PER_CALL = 50_000
_SOLVER_TOLERANCE = 5e-4
_MAX_SOLVER_ITERATIONS = 20_000


def _sum_by(group: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    if np.iscomplexobj(values):
        return np.bincount(group, values.real, size) + 1j * np.bincount(
            group, values.imag, size
        )
    return np.bincount(group, values, size)


def _weiszfeld(
    group: np.ndarray, cell: np.ndarray, weight: np.ndarray, smoothing: np.ndarray
) -> np.ndarray:
    """Estimate each group's median as a complex number, iterating from 0 until the gradient is near zero.

    ``smoothing`` keeps the distance positive near a cell, where the plain iteration would divide by zero.
    """
    size = len(smoothing)
    median = np.zeros(size, complex)
    gradient_tolerance = _SOLVER_TOLERANCE * _sum_by(group, weight, size)
    for _ in range(_MAX_SOLVER_ITERATIONS):
        offset = cell - median[group]
        inverse_distance_weight = weight / np.hypot(np.abs(offset), smoothing[group])
        neg_gradient = _sum_by(group, inverse_distance_weight * offset, size)
        is_active = np.abs(neg_gradient) > gradient_tolerance
        if not is_active.any():
            break
        median[is_active] += (
            neg_gradient[is_active]
            / _sum_by(group, inverse_distance_weight, size)[is_active]
        )
        group, cell, weight = (
            values[is_active[group]] for values in (group, cell, weight)
        )
    return median


def _solve_medians(cells: pd.DataFrame) -> pd.DataFrame:
    """Return the best median estimate for each group in ``cells`` and whether it is provably within tolerance."""
    keys, first_index, group = np.unique(
        cells["key"].to_numpy(), return_index=True, return_inverse=True
    )
    cell = cells["dx"].to_numpy() + 1j * cells["dy"].to_numpy()
    weight = cells["points"].to_numpy(float)
    spread = np.sqrt(np.maximum(cells["mean_square"].to_numpy() - np.abs(cell) ** 2, 0))
    point_counts = _sum_by(group, weight, len(keys))

    def group_mean(values: np.ndarray) -> np.ndarray:
        return _sum_by(group, weight * values, len(keys)) / point_counts

    centre_cost = group_mean(np.hypot(np.abs(cell), spread))
    smoothing = _SOLVER_TOLERANCE * centre_cost + 1e-12
    median = _weiszfeld(group, cell, weight, smoothing)
    offset = cell - median[group]
    median_cost = group_mean(np.hypot(np.abs(offset), spread))

    # Vectors of at most unit length with a zero weighted sum give a lower bound on the mean distance from any point.
    direction = offset / np.hypot(np.abs(offset), smoothing[group])
    mean_direction = group_mean(direction)
    lower_bound = group_mean(
        ((direction - mean_direction[group]).conj() * offset).real
    ) / (1 + np.abs(mean_direction))

    converged = (
        np.minimum(centre_cost, median_cost)
        <= (1 + RELATIVE_TOLERANCE) * lower_bound + ABSOLUTE_TOLERANCE_PER_POINT
    )
    median[converged & (centre_cost < median_cost)] = 0
    return pd.DataFrame(
        {
            "key": keys,
            "points": point_counts.astype("int64"),
            "centre_x": cells["centre_x"].to_numpy()[first_index] + median.real,
            "centre_y": cells["centre_y"].to_numpy()[first_index] + median.imag,
            "settled": converged,
        }
    )


def _solve_sorted_batches(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compute medians from batches sorted by key, buffering about ``_CELLS_PER_CALL`` cells plus one group."""
    buffer: list[pd.DataFrame] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _CELLS_PER_CALL:
            cells = pd.concat(buffer)
            is_complete = cells["key"] != cells["key"].iat[-1]
            yield _solve_medians(cells[is_complete])
            buffer = [cells[~is_complete]]
    if buffer:
        yield _solve_medians(pd.concat(buffer))


def _aggregate_polar_cells(
    points: DataFrame, centres: DataFrame, num_sectors: int
) -> DataFrame:
    dx = F.col("x") - F.col("centre_x")
    dy = F.col("y") - F.col("centre_y")
    squared_distance = dx * dx + dy * dy
    sectors_per_radian = num_sectors / (2 * math.pi)
    ring = F.floor(
        F.log(F.greatest(squared_distance, F.lit(_INNERMOST_RADIUS**2)))
        / 2
        * sectors_per_radian
    )
    sector = F.floor(F.atan2(dy, dx) * sectors_per_radian)
    return (
        lookup_join(points, centres, "key", "inner")
        .groupBy(
            "key", "centre_x", "centre_y", ring.alias("ring"), sector.alias("sector")
        )
        .agg(
            F.count("*").alias("points"),
            F.avg(dx).alias("dx"),
            F.avg(dy).alias("dy"),
            F.avg(squared_distance).alias("mean_square"),
        )
        .drop("ring", "sector")
    )


def geometric_medians(rows: DataFrame, key: str, x: str, y: str) -> DataFrame:
    """Return the number of ``points`` and their geometric median (``x``, ``y``) for each integer ``key``."""
    points = materialize(
        rows.select(key, F.col(x).cast("double"), F.col(y).cast("double")).toDF(
            "key", "x", "y"
        )
    )
    centres = materialize(
        points.groupBy("key").agg(
            F.avg("x").alias("centre_x"), F.avg("y").alias("centre_y")
        )
    )
    schema = f"key {dict(points.dtypes)['key']}, points bigint, centre_x double, centre_y double, settled boolean"

    converged_dfs: list[DataFrame] = []
    has_unconverged = True
    while has_unconverged:
        cells = _aggregate_polar_cells(
            points, centres, _FIRST_SECTORS << len(converged_dfs)
        )
        estimates = (
            cells.repartition("key")
            .sortWithinPartitions("key")
            .mapInPandas(_solve_sorted_batches, schema)
        )
        medians, metrics = materialize_with_metrics(
            estimates, left=F.count_if(~F.col("settled"))
        )
        converged_dfs.append(medians.where("settled"))
        centres = medians.where("NOT settled").select("key", "centre_x", "centre_y")
        has_unconverged = metrics["left"] > 0
    return union_all(converged_dfs).drop("settled").toDF(key, "points", x, y)
