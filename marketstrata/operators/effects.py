"""Estimate member effects on a measure while controlling for setting effects.

The model is ``value = member effect + setting effect``, fitted by least squares with a ridge penalty on
the member effects only. Given the setting effects, each member's effect has a closed form. Substituting
it leaves a positive definite system in the setting effects, which the conjugate gradient method solves
in a few iterations. Both sets of effects remain DataFrames, so neither has to fit on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstrata.operators.joins import lookup_join
from marketstrata.storage.scratch import materialize, materialize_with_metrics

_RESIDUAL_TOLERANCE = 1e-10
_MAX_ITERATIONS = 1000


def _compute_member_means(
    cell_stats: DataFrame, total: Column, penalty: float
) -> DataFrame:
    """Compute each member's mean of ``total``, shrunk as if it had ``penalty`` extra observations of zero."""
    return cell_stats.groupBy("member").agg(
        (F.sum(total) / (F.sum("count") + penalty)).alias("effect")
    )


def _compute_setting_residuals(
    cell_stats: DataFrame, total: Column, penalty: float, *extra_cols: str
) -> DataFrame:
    """Compute each setting's ``size`` and the residual (``rest``) of ``total`` after removing member effects."""
    return (
        lookup_join(
            cell_stats,
            _compute_member_means(cell_stats, total, penalty),
            "member",
            "inner",
        )
        .groupBy("setting", *extra_cols)
        .agg(
            F.sum("count").alias("size"),
            F.sum(total - F.col("count") * F.col("effect")).alias("rest"),
        )
    )


def _fit_setting_effects(cell_stats: DataFrame, penalty: float) -> DataFrame:
    level, residual, direction, rest, size = map(
        F.col, ("level", "residual", "direction", "rest", "size")
    )
    settings = materialize(
        _compute_setting_residuals(cell_stats, F.col("total"), penalty)
    ).select(
        "setting",
        F.lit(0.0).alias("level"),
        rest.alias("residual"),
        (rest / size).alias("direction"),
    )
    initial_error = None
    for _ in range(_MAX_ITERATIONS):
        joined = lookup_join(cell_stats, settings, "setting", "inner")
        settings, dot_products = materialize_with_metrics(
            _compute_setting_residuals(
                joined,
                F.col("count") * direction,
                penalty,
                "level",
                "residual",
                "direction",
            ),
            error=F.sum(residual * residual / size),
            curvature=F.sum(direction * rest),
            overlap=F.sum(residual * rest / size),
            response=F.sum(rest * rest / size),
        )
        error = dot_products["error"]
        if not error:
            return settings
        initial_error = initial_error or error
        step = error / dot_products["curvature"]
        next_error = max(
            error
            - 2 * step * dot_products["overlap"]
            + step**2 * dot_products["response"],
            0.0,
        )
        next_residual = residual - step * rest
        settings = settings.select(
            "setting",
            (level + step * direction).alias("level"),
            next_residual.alias("residual"),
            (next_residual / size + next_error / error * direction).alias("direction"),
        )
        if next_error <= _RESIDUAL_TOLERANCE**2 * initial_error:
            return settings
    raise ArithmeticError(f"The effects did not settle within {_MAX_ITERATIONS} passes")


def fit_member_effects(cell_stats: DataFrame, penalty: float) -> DataFrame:
    """Fit the model and return each ``member`` with its ``effect``.

    ``cell_stats`` has one row per ``member`` and ``setting``, with the ``count`` and ``total`` of its observations.
    It is read in every iteration, so it should be materialized.
    """
    setting_effects = _fit_setting_effects(cell_stats, penalty).select(
        "setting", "level"
    )
    residual = F.col("total") - F.col("count") * F.col("level")
    return _compute_member_means(
        lookup_join(cell_stats, setting_effects, "setting", "inner"), residual, penalty
    )
