"""Approximate profiling for loads that are too large to profile exactly every night.

Each task aggregates its rows into a fixed-size sketch, and only the sketches are shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstrata.functions.measures import distinct_sketch
from marketstrata.jobs import job
from marketstrata.operators.frames import explode_rows, union_all
from marketstrata.sources.declarations import (
    CUSTOMERS,
    GEOLOCATION,
    ORDER_ITEMS,
    ORDER_REVIEWS,
    ORDERS,
)
from marketstrata.sources.inputs import create_raw_reader

_KEY_COLUMNS = {
    ORDERS: ("order_id",),
    CUSTOMERS: ("customer_id", "customer_unique_id"),
    ORDER_ITEMS: ("order_id", "product_id", "seller_id"),
    ORDER_REVIEWS: ("review_id",),
    GEOLOCATION: ("geolocation_zip_code_prefix",),
}
_SKEW_PRONE_KEYS = {
    GEOLOCATION: ("geolocation_zip_code_prefix",),
    ORDER_ITEMS: ("seller_id", "product_id"),
    CUSTOMERS: ("customer_unique_id",),
}

HEAVY_HITTER_THRESHOLD = 0.002

# A frequent-items sketch takes up to 0.5 MB, so the per-task sketches are first merged into this many groups.
_MERGE_GROUPS = 256


def estimate_cardinalities(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each column."""
    return df.select(
        explode_rows(
            {
                "column_name": column,
                "filled_rows": F.count(column),
                "approx_distinct": F.hll_sketch_estimate(distinct_sketch(column)),
            }
            for column in columns
        )
    )


def find_heavy_hitters(
    df: DataFrame, column: str, threshold: float = HEAVY_HITTER_THRESHOLD
) -> DataFrame:
    """Return all values whose fraction of non-null rows is at least ``threshold``, and none below half of it.

    The frequent-items sketch has a maximum error of 3.5 / num_counters of the rows. It is sized to keep
    that error below a quarter of ``threshold``, and the cutoff lies halfway between the two bounds.
    """
    num_counters = math.ceil(16 / threshold)
    max_heavy_hitters = math.ceil(2 / threshold)
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {max_heavy_hitters})"
    )
    top_k_df = (
        df.dropna(subset=column)
        .select(column, (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .groupBy("merge_group")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate({column}, {num_counters})").alias(
                "sketch"
            ),
        )
        .groupBy(F.lit(column).alias("column_name"))
        .agg(F.sum("rows").alias("filled_rows"), top_k.alias("top"))
    )
    return (
        top_k_df.select(
            "column_name",
            "filled_rows",
            F.inline("top").alias("key_value", "approx_rows"),
        )
        .filter(F.col("approx_rows") >= F.col("filled_rows") * (0.75 * threshold))
        .select("column_name", "key_value", "filled_rows", "approx_rows")
    )


@job
def approx_key_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of the raw key columns as a quick check of uniqueness and grain."""
    read_raw = create_raw_reader(spark, data_dir)
    return union_all(
        estimate_cardinalities(read_raw(source), columns).select(
            F.lit(source.raw_table).alias("table_name"), "*"
        )
        for source, columns in _KEY_COLUMNS.items()
    )


@job
def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the heavy hitters among zip prefixes, sellers, products and customers, with estimated counts."""
    read_raw = create_raw_reader(spark, data_dir)
    return union_all(
        find_heavy_hitters(read_raw(source), column)
        for source, columns in _SKEW_PRONE_KEYS.items()
        for column in columns
    )
