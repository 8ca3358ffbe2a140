"""Profile duplicate keys in the staging layer and the join fan-out they would cause during a build."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstrata.functions.measures import zero_if_null, safe_divide
from marketstrata.jobs import job
from marketstrata.models.access import open_models
from marketstrata.operators.frames import named, explode_rows, union_all
from marketstrata.operators.joins import lookup_join
from marketstrata.quality.rules import Tables, count_by_model
from marketstrata.sources.declarations import (
    CATEGORY_TRANSLATION,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
    ORDERS,
    PRODUCTS,
    SELLERS,
    SOURCES,
)

# For each join key, the left-side source followed by the right-side sources it is joined to.
_SOURCES_BY_JOIN_KEY = {
    "customer_id": (ORDERS, CUSTOMERS),
    "order_id": (ORDERS, ORDER_ITEMS, ORDER_PAYMENTS, ORDER_REVIEWS),
    "product_id": (ORDER_ITEMS, PRODUCTS),
    "seller_id": (ORDER_ITEMS, SELLERS),
    "product_category_name": (PRODUCTS, CATEGORY_TRANSLATION),
}


def compute_join_fanout(tables: Tables, join_key: str) -> DataFrame:
    """Compute fan-out metrics for a left join from the first of ``tables`` to each of the others.

    Uses key counts instead of running the join, so it is safe even when the join itself would never finish.
    """
    left_model, *right_models = tables
    left_rows = F.col(left_model)

    def build_join_metrics(right_model: str) -> dict[str, Column | str]:
        matches = F.when(
            F.isnotnull(join_key) & (left_rows > 0), F.col(right_model)
        ).otherwise(0)
        return {
            "left_model": left_model,
            "right_model": right_model,
            "column_name": join_key,
            "left_rows": zero_if_null(F.sum(left_rows)),
            "unmatched_rows": zero_if_null(F.sum(F.when(matches == 0, left_rows))),
            "multiplied_rows": zero_if_null(F.sum(F.when(matches > 1, left_rows))),
            "most_matches": zero_if_null(F.max(matches)),
            "joined_rows": zero_if_null(
                F.sum(left_rows.cast("decimal(18,0)") * F.greatest(matches, F.lit(1)))
            ),
        }

    metrics_df = count_by_model(tables, [join_key]).select(
        explode_rows(map(build_join_metrics, right_models))
    )
    return metrics_df.withColumn("fanout", safe_divide("joined_rows", "left_rows"))


def find_key_conflicts(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its ``row_count`` and the ``conflicting_columns`` in which its rows differ.

    ``conflicting_columns`` is empty for exact duplicates, which are safe to drop. Only the key columns are
    shuffled to find duplicates; the other columns are compared for duplicate keys only.
    """

    def has_conflict(column: str) -> Column:
        return F.min(F.struct(column)) != F.max(F.struct(column))

    non_null_key_df = df.dropna(subset=list(key_columns))
    duplicate_keys_df = (
        non_null_key_df.groupBy(*key_columns)
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("row_count") > 1)
    )
    conflicts = F.concat_ws(
        ",",
        *(
            F.when(has_conflict(column), column)
            for column in df.columns
            if column not in key_columns
        ),
    )
    return (
        lookup_join(non_null_key_df, duplicate_keys_df, key_columns, "inner")
        .groupBy(*duplicate_keys_df.columns)
        .agg(conflicts.alias("conflicting_columns"))
    )


@job
def profile_join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows each join between sources would leave unmatched or fan out, before a build runs it."""
    models = open_models(spark, data_dir)
    return union_all(
        compute_join_fanout(
            {source.staging_view: models.staged(source) for source in join_sources},
            join_key,
        )
        for join_key, join_sources in _SOURCES_BY_JOIN_KEY.items()
    )


@job
def profile_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's duplicate keys, distinguishing exact duplicates from conflicting rows."""
    models = open_models(spark, data_dir)
    return union_all(
        find_key_conflicts(models.staged(source), source.key).select(
            *named(
                {
                    "model": source.staging_view,
                    "key_value": F.concat_ws(",", *source.key),
                }
            ),
            "row_count",
            "conflicting_columns",
        )
        for source in SOURCES
        if source.key
    )
