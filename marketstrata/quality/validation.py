"""Reconcile each layer with its upstream layer to verify that no data was silently lost or duplicated."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstrata.functions.measures import zero_if_null, safe_divide
from marketstrata.functions.orders import APPROVED_AT, DELIVERED, SHIPPED_AT
from marketstrata.jobs import job
from marketstrata.models.access import open_models
from marketstrata.models.staging import is_in_country, clean_and_cast_geolocation
from marketstrata.operators.frames import named, explode_rows, union_all
from marketstrata.operators.joins import get_row_weight, weighted_count
from marketstrata.quality.core_tests import get_core_tables
from marketstrata.sources import declarations as sources
from marketstrata.sources.declarations import GEOLOCATION, SOURCES, Source
from marketstrata.sources.inputs import create_raw_reader

# The marketplace serves 26 states and a federal district.
EXPECTED_STATE_COUNT = 27

# Maps each core model to the staging model whose rows it should match one-to-one.
_ROW_SOURCES = {
    "dim_customers": "stg_customers",
    "dim_sellers": "stg_sellers",
    "dim_products": "stg_products",
    "fct_order_items": "stg_order_items",
    "fct_orders": "stg_orders",
}

# Columns where null is meaningful: an order stage not reached, no review comment, or no category assigned.
_NULLABLE_COLUMNS = {
    sources.ORDERS: (APPROVED_AT, SHIPPED_AT, DELIVERED),
    sources.ORDER_REVIEWS: ("review_comment_title", "review_comment_message"),
    sources.PRODUCTS: ("product_category_name",),
}


def _combine_counts(*count_dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with differently named count columns into one row."""
    combined_df = union_all(count_dfs)
    return combined_df.agg(
        *(zero_if_null(F.sum(column)).alias(column) for column in combined_df.columns)
    )


def check_row_parity(
    tables: Mapping[str, DataFrame], source_by_target: Mapping[str, str]
) -> DataFrame:
    """Compare the row count of each target in ``source_by_target`` with that of its source."""
    counts_df = _combine_counts(
        *(df.agg(weighted_count(df).alias(name)) for name, df in tables.items())
    )
    comparisons = explode_rows(
        {
            "source_name": source,
            "target_name": target,
            "source_rows": F.col(source),
            "target_rows": F.col(target),
        }
        for target, source in source_by_target.items()
    )
    row_count_diff = F.col("target_rows") - F.col("source_rows")
    allows_fewer_rows = F.col("target_name") == GEOLOCATION.staging_view
    return counts_df.select(comparisons).withColumn(
        "passed",
        F.when(allows_fewer_rows, row_count_diff <= 0).otherwise(row_count_diff == 0),
    )


def count_cast_failures(source: Source, raw_df: DataFrame) -> DataFrame:
    """Count the non-blank values that staging can and cannot cast in each typed column of a source."""
    counts = explode_rows(
        {
            "table_name": source.raw_table,
            "column_name": field.name,
            "raw_filled": F.count_if(F.trim(field.name) != ""),
            "typed_filled": F.count(field.staged()),
        }
        for field in source.typed_fields
    )
    failure_count = F.col("raw_filled") - F.col("typed_filled")
    return raw_df.select(counts).withColumns(
        {"lost": failure_count, "passed": failure_count == 0}
    )


def check_null_parity(
    source: Source, raw_df: DataFrame, columns: tuple[str, ...]
) -> DataFrame:
    """Compare null counts in ``columns`` before and after staging, in a single pass."""
    counts = explode_rows(
        {
            "table_name": source.raw_table,
            "column_name": column,
            "total_rows": F.count("*"),
            "raw_nulls": F.count_if(F.isnull(column)),
            "staged_nulls": F.count_if(F.isnull(source.field(column).staged())),
        }
        for column in columns
    )
    return raw_df.select(counts).withColumns(
        {
            "raw_null_share": safe_divide("raw_nulls", "total_rows"),
            "staged_null_share": safe_divide("staged_nulls", "total_rows"),
            "passed": F.col("raw_nulls") == F.col("staged_nulls"),
        }
    )


def summarise_dropped_points(raw_geolocation_df: DataFrame) -> DataFrame:
    """Count each zip prefix's raw points by staging outcome, and flag whether any valid point remains.

    A dropped point counts as swapped if it would lie in the country with latitude and longitude exchanged.
    """
    point_status = (
        F.when(F.isnull("lat") | F.isnull("lng"), "unreadable")
        .when(F.expr(is_in_country("lat", "lng")), "kept")
        .when(F.expr(is_in_country("lng", "lat")), "swapped")
        .otherwise("abroad")
    )
    counts = {
        f"{status}_points": F.count_if(point_status == status)
        for status in ("kept", "unreadable", "swapped", "abroad")
    }
    return (
        clean_and_cast_geolocation(raw_geolocation_df)
        .groupBy("zip_code_prefix")
        .agg(F.count("*").alias("raw_points"), *named(counts))
        .withColumn(
            "is_located", F.isnotnull("zip_code_prefix") & (F.col("kept_points") > 0)
        )
    )


def reconcile_bi_totals(
    fct_orders: DataFrame,
    bi_orders: DataFrame,
    bi_delivery_satisfaction: DataFrame,
    bi_reviews_by_state: DataFrame,
) -> DataFrame:
    """Check each BI view's order count against the fact table, and that the state view has full state coverage."""
    total_orders = F.col("total_orders")
    state = F.col("customer_state")
    totals_df = _combine_counts(
        fct_orders.agg(weighted_count(fct_orders).alias("fact_rows")),
        bi_orders.agg(weighted_count(bi_orders).alias("bi_orders_rows")),
        bi_delivery_satisfaction.agg(F.sum(total_orders).alias("delivery_total")),
        bi_reviews_by_state.agg(
            F.sum(total_orders).alias("state_total"),
            F.count(state).alias("state_count"),
            F.sum(F.when(state.isNull(), total_orders)).alias("orders_without_state"),
        ),
    )
    expectations: dict[str, Column] = {
        "bi_orders_rows": F.col("fact_rows"),
        "delivery_total": F.col("fact_rows"),
        "state_total": F.col("fact_rows"),
        "state_count": F.lit(EXPECTED_STATE_COUNT),
        "orders_without_state": F.lit(0),
    }
    checks = explode_rows(
        {"check_name": name, "expected": expected.cast("long"), "actual": F.col(name)}
        for name, expected in expectations.items()
    )
    return totals_df.select(checks).withColumn(
        "passed", F.col("actual") == F.col("expected")
    )


def find_bi_order_mismatches(fct_orders: DataFrame, bi_orders: DataFrame) -> DataFrame:
    """Return orders whose row counts or values differ between the base BI view and the fact table."""
    compared_columns = [
        "order_id",
        "order_status",
        "order_value",
        "is_late_delivery",
        "avg_review_score",
    ]
    tables = {"fact_rows": fct_orders, "view_rows": bi_orders}
    combined_df = union_all(
        df.select(*compared_columns, get_row_weight(df).alias(name))
        for name, df in tables.items()
    )
    counts = {name: zero_if_null(F.sum(name)) for name in tables}
    return (
        combined_df.groupBy(*compared_columns)
        .agg(*named(counts))
        .filter(F.col("fact_rows") != F.col("view_rows"))
    )


@job
def validate_row_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts from raw to staging and from staging to core. Only geolocation may lose rows."""
    models = open_models(spark, data_dir)
    tables = {
        **{source.raw_table: models.raw(source) for source in SOURCES},
        **{source.staging_view: models.staged(source) for source in SOURCES},
        **get_core_tables(models),
    }
    return check_row_parity(
        tables,
        {source.staging_view: source.raw_table for source in SOURCES} | _ROW_SOURCES,
    )


@job
def validate_cast_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-blank raw values that become null after a failed cast in each of the 25 typed columns."""
    read_raw = create_raw_reader(spark, data_dir)
    return union_all(
        count_cast_failures(source, read_raw(source))
        for source in SOURCES
        if source.typed_fields
    )


@job
def validate_null_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that staging preserves the counts of meaningful nulls in delivery dates, comments and categories."""
    read_raw = create_raw_reader(spark, data_dir)
    return union_all(
        check_null_parity(source, read_raw(source), columns)
        for source, columns in _NULLABLE_COLUMNS.items()
    )


@job
def validate_geolocation_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unparseable, swapped and out-of-country points per zip prefix. These are the only rows staging drops."""
    return summarise_dropped_points(create_raw_reader(spark, data_dir)(GEOLOCATION))


@job
def validate_bi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the totals of the three BI views with the orders fact table."""
    models = open_models(spark, data_dir)
    views = (
        models.bi_orders(counted=True),
        models.bi_delivery_satisfaction(),
        models.bi_reviews_by_state(),
    )
    return reconcile_bi_totals(models.counted_orders(totals_of=[]), *views)


@job
def validate_bi_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the base BI view with the fact table row by row to identify the orders behind a mismatched total."""
    models = open_models(spark, data_dir)
    orders_df = models.counted_orders(
        totals_of=[sources.ORDER_ITEMS, sources.ORDER_REVIEWS]
    )
    return find_bi_order_mismatches(orders_df, models.bi_orders(counted=True))
