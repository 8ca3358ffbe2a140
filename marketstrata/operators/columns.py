"""Profile string columns across multiple tables with one scan per table and a single shuffle."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstrata.operators.frames import create_literal_df, named, union_all


def _list_table_columns(tables: Mapping[str, DataFrame]) -> list[tuple[str, str]]:
    return [
        (name, column) for name, table in tables.items() for column in table.columns
    ]


def unpivot_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot ``tables`` to one row per cell, with ``column_id``, ``value`` and ``rows`` = 1.

    Each column also gets a null placeholder with ``rows`` = 0, so empty tables still appear in summaries.
    """
    table_columns = _list_table_columns(tables)
    spark = next(iter(tables.values())).sparkSession
    placeholders = ((column_id, None, 0) for column_id in range(len(table_columns)))
    dfs = [
        create_literal_df(spark, placeholders, "column_id int, value string, rows int")
    ]
    for name, table in tables.items():
        if stack_args := [
            f"{table_columns.index((name, column))}, `{column}`"
            for column in table.columns
        ]:
            stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_id, value)"
            dfs.append(table.selectExpr(stack_expr, "1 AS rows"))
    return union_all(dfs)


def with_column_names(summary: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Replace the ``column_id`` from :func:`unpivot_tables` with ``table_name`` and ``column_name``."""
    labels = _list_table_columns(tables)
    table_names, column_names = (
        F.lit([label[i] for label in labels]).cast("array<string>") for i in (0, 1)
    )
    return summary.select(
        table_names[F.col("column_id")].alias("table_name"),
        column_names[F.col("column_id")].alias("column_name"),
        "*",
    ).drop("column_id")


def value_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the ``rows`` for each ``column_id`` and ``value``, including nulls."""
    return (
        unpivot_tables(tables)
        .groupBy("column_id", "value")
        .agg(F.sum("rows").alias("rows"))
    )


def summarise_values(tables: Mapping[str, DataFrame], **measures: Column) -> DataFrame:
    """Return one row per column, with ``measures`` aggregated over its :func:`value_counts`.

    This gives exact distinct counts for all columns without expanding each full row once per column,
    as multiple ``count(DISTINCT)`` aggregates in one query would.
    """
    return with_column_names(
        value_counts(tables).groupBy("column_id").agg(*named(measures)), tables
    )
