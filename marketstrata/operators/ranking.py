"""Row numbers and running totals that avoid shuffling a whole group or table to a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketstrata.functions.measures import zero_if_null
from marketstrata.operators.joins import lookup_join
from marketstrata.storage.scratch import materialize


def top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows, numbered in ``position``. Each task emits at most ``n`` rows."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("position", F.row_number().over(Window.orderBy(*order_by)))
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered in ``position``.

    Spark applies the limit in each task before the shuffle, so skewed groups are reduced on the map side.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def add_running_totals(
    df: DataFrame,
    bucket: Column,
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add a running total along ``order_by`` and a group total ``<name>_overall`` for each of ``totals``.

    ``bucket`` must be non-decreasing along ``order_by``. It splits each group of ``keys`` into buckets that
    are summed in parallel; only their subtotals, one row per bucket, share a single window partition.
    """
    bucketed = df.withColumn("_band", bucket)
    group_window = Window.partitionBy(*keys).orderBy("_band")
    preceding_buckets = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_buckets = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        bucketed.groupBy(*keys, "_band")
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .select(
            *keys,
            "_band",
            *(
                zero_if_null(F.sum(name).over(preceding_buckets)).alias(
                    f"_{name}_before"
                )
                for name in totals
            ),
            *(
                F.sum(name).over(all_buckets).alias(f"{name}_overall")
                for name in totals
            ),
        )
    )
    bucket_window = (
        Window.partitionBy(*keys, "_band")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: F.col(f"_{name}_before") + F.sum(value).over(bucket_window)
        for name, value in totals.items()
    }
    return (
        lookup_join(bucketed, offsets, [*keys, "_band"], "inner", nulls_match=True)
        .withColumns(running_totals)
        .drop("_band", *(f"_{name}_before" for name in totals))
    )


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    keys: Sequence[str] = (),
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add a per-group row number in ``position``, with optional running ``totals``.

    The buckets are Spark's range partitions, which are balanced regardless of the value distribution. Their
    boundaries come from sampling, so the bucketed rows are materialized before being read twice.
    """
    bucketed = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    totals = {"position": F.lit(1), **(totals or {})}
    return add_running_totals(bucketed, F.col("_range"), order_by, totals, keys).drop(
        "_range", "position_overall"
    )
