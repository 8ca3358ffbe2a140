"""Shared arithmetic and aggregate expressions that keep metrics consistent across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(38,2)"

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def to_column(value: Column | str) -> Column:
    """Convert a column or column name to a Column, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def money(total: Column | str) -> Column:
    """Cast a total to the decimal type used for all reported amounts, replacing null with 0."""
    return F.coalesce(
        to_column(total).cast(MONEY_TOTAL_TYPE), F.lit(0).cast(MONEY_TOTAL_TYPE)
    )


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or 0 if there are none."""
    return money(F.sum(amount))


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide as doubles, returning null if the divisor is 0. Decimal division would round to six places."""
    return F.try_divide(
        to_column(dividend).cast("double"), to_column(divisor).cast("double")
    )


def weighted_mean(value: Column | str, weight: Column | str) -> Column:
    """Return the weighted mean of the non-null values, or null if there are none."""
    value = to_column(value)
    weight = to_column(weight)
    return safe_divide(
        F.sum(value.cast("double") * weight), F.sum(F.when(value.isNotNull(), weight))
    )


def distinct_sketch(value: Column | str) -> Column:
    """Build a mergeable HyperLogLog sketch of the non-null values, hashing them first so that '' is not skipped."""
    return F.hll_sketch_agg(
        F.when(F.isnotnull(value), F.xxhash64(value)), _HLL_LG_CONFIG_K
    )
