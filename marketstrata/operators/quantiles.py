"""Exact quantiles for groups of any size, using histogram refinement instead of a full sort."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketstrata.operators.joins import lookup_join
from marketstrata.operators.ranking import add_running_totals
from marketstrata.storage.scratch import materialize

# Buckets per factor of e. A coarse bucket spans 0.8% of its values' magnitude and contains 4,096 fine buckets.
_COARSE, _FINE = 1 << 7, 1 << 19


def _band(value_col: str, resolution: int) -> Column:
    value = F.col(value_col).cast("double")
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * resolution)


def _quantile_rank(fraction: Fraction) -> Column:
    return F.expr(
        f"(value_count * {fraction.numerator} + {fraction.denominator - 1}) DIV {fraction.denominator}"
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Compute each named quantile per group as the value at rank ceil(fraction * n) in ascending order.

    ``value_col`` must not contain nulls. The result also includes each group's ``value_count`` and ``value_sum``.

    The first pass builds a log-scale histogram and finds the buckets that contain the target ranks.
    The second pass ranks the distinct values in those buckets only. Both aggregate before shuffling.
    """
    bucketed = df.select(*keys, value_col, _band(value_col, _COARSE).alias("_coarse"))
    group_window = Window.partitionBy(*keys)
    histogram = (
        bucketed.groupBy(*keys, "_coarse")
        .agg(F.count("*").alias("_size"), F.sum(value_col).alias("_sum"))
        .withColumns(
            {
                "_below": F.sum("_size").over(group_window.orderBy("_coarse"))
                - F.col("_size"),
                "value_count": F.sum("_size").over(group_window),
                "value_sum": F.sum("_sum").over(group_window),
            }
        )
    )
    contains_rank = (
        (_quantile_rank(fraction) - F.col("_below")).between(1, F.col("_size"))
        for fraction in quantiles.values()
    )
    target_buckets = materialize(
        histogram.filter(reduce(or_, contains_rank)).drop("_size", "_sum")
    )

    bucket_keys = [*keys, "_coarse"]
    candidates = (
        lookup_join(bucketed, target_buckets, bucket_keys, "inner", nulls_match=True)
        .groupBy(*target_buckets.columns, value_col)
        .agg(F.count("*").alias("_size"))
    )
    ranked = add_running_totals(
        candidates,
        _band(value_col, _FINE),
        [value_col],
        {"_through": F.col("_size")},
        bucket_keys,
    )
    return ranked.groupBy(*keys, "value_count", "value_sum").agg(
        *(
            F.min(
                F.when(
                    F.col("_below") + F.col("_through") >= _quantile_rank(fraction),
                    F.col(value_col),
                )
            ).alias(name)
            for name, fraction in quantiles.items()
        )
    )
