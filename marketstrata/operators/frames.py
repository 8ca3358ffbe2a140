"""Small helpers for building DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def named(columns: Mapping[str, Any]) -> list[Column]:
    """Alias each column or literal with its key in the mapping."""
    return [F.lit(value).alias(name) for name, value in columns.items()]


def explode_rows(rows: Iterable[Mapping[str, Any]]) -> Column:
    """Build a ``select`` expression that expands each input row into ``rows``, which must share a schema.

    Values may be literals or columns. If they are aggregates, the whole table is reduced to the given rows.
    """
    rows = list(rows)
    names = list(rows[0])
    return F.stack(
        F.lit(len(rows)), *(F.lit(row[name]) for row in rows for name in names)
    ).alias(*names)


def pushdown_barrier(**columns: Column) -> Column:
    """Wrap expensive ``columns`` in a ``select`` expression that blocks predicate pushdown on them.

    Spark pushes filters below a plain projection and recomputes a column for each reference in the filter.
    """
    return explode_rows([columns])


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so its size is known and no Python worker starts."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def aggregate_grouping_sets(
    df: DataFrame, grouping_sets: Mapping[str, Sequence[str]], *measures: Column
) -> DataFrame:
    """Aggregate by named grouping sets in one pass. ``level`` distinguishes null values from rolled-up columns."""
    dimensions = list(
        dict.fromkeys(
            column for columns in grouping_sets.values() for column in columns
        )
    )
    names_by_grouping_id = []
    for name, columns in grouping_sets.items():
        grouping_id = sum(
            1 << bit
            for bit, column in enumerate(reversed(dimensions))
            if column not in columns
        )
        names_by_grouping_id += [F.lit(grouping_id).cast("long"), F.lit(name)]
    return (
        df.groupingSets(
            [list(columns) for columns in grouping_sets.values()], *dimensions
        )
        .agg(F.grouping_id().alias("_grouping"), *measures)
        .select(
            F.create_map(*names_by_grouping_id)[F.col("_grouping")].alias("level"), "*"
        )
        .drop("_grouping")
    )
