"""Profile the raw layer across six data quality dimensions, before any cleaning.

Each profile returns one row of named metrics computed on untrimmed strings, where only null counts as
missing. The report groups the key metrics by dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstrata.functions.casts import as_number, as_time
from marketstrata.functions.measures import zero_if_null, safe_divide
from marketstrata.functions.orders import (
    APPROVED_AT,
    DELIVERED,
    PURCHASED_AT,
    SHIPPED_AT,
)
from marketstrata.jobs import job
from marketstrata.operators.frames import named, explode_rows, union_all
from marketstrata.quality.profiling import profile_untranslated_categories
from marketstrata.quality.rules import NotNull, References, compute_rule_counts
from marketstrata.sources.declarations import (
    CUSTOMERS,
    GEOLOCATION,
    ORDER_ITEMS,
    ORDER_REVIEWS,
    ORDERS,
    PRODUCTS,
    Source,
)
from marketstrata.sources.inputs import read_input
from marketstrata.storage.warehouse import AUDIT, Warehouse

REPORT_TABLE = "raw_quality_report"

# Mainland bounding box in whole degrees. Staging uses its own, more precise box that includes the islands.
_VALID_LAT_RANGE = (-34, 5)
_VALID_LNG_RANGE = (-74, -34)


def _compute_metrics(
    spark: SparkSession, data_dir: str, source: Source, **metrics: Column
) -> DataFrame:
    return read_input(spark, data_dir, source.raw_table).agg(*named(metrics))


def _count_nulls(
    spark: SparkSession, data_dir: str, source: Source, **columns: str
) -> DataFrame:
    null_counts = {
        metric: F.count_if(F.isnull(column)) for metric, column in columns.items()
    }
    return _compute_metrics(
        spark, data_dir, source, total_rows=F.count("*"), **null_counts
    )


@job
def profile_orders_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness: count orders missing an approval, shipping or delivery timestamp."""
    return _count_nulls(
        spark,
        data_dir,
        ORDERS,
        missing_approved=APPROVED_AT,
        missing_shipped=SHIPPED_AT,
        missing_delivered=DELIVERED,
    )


@job
def profile_products_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness: count products missing a category or weight."""
    return _count_nulls(
        spark,
        data_dir,
        PRODUCTS,
        missing_category="product_category_name",
        missing_weight="product_weight_g",
    )


@job
def profile_reviews_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness: count reviews missing a title or message."""
    columns = {
        "missing_title": "review_comment_title",
        "missing_message": "review_comment_message",
    }
    return _count_nulls(spark, data_dir, ORDER_REVIEWS, **columns)


@job
def profile_geo_dups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniqueness: measure the average geolocation rows per zip prefix, which indicates join fan-out."""
    zip_count = F.count_distinct("geolocation_zip_code_prefix")
    counts = _compute_metrics(
        spark,
        data_dir,
        GEOLOCATION,
        geolocation_rows=F.count("*"),
        unique_zips=zip_count,
    )
    return counts.withColumn(
        "avg_rows_per_zip", safe_divide("geolocation_rows", "unique_zips")
    )


@job
def profile_customer_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Granularity: count customer rows, distinct per-order customer ids and unique customers."""
    return _compute_metrics(
        spark,
        data_dir,
        CUSTOMERS,
        customer_rows=F.count("*"),
        customer_id_distinct=F.count_distinct("customer_id"),
        real_customers=F.count_distinct("customer_unique_id"),
    )


@job
def profile_coords_outside(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity: count points with a parseable latitude or longitude outside the mainland bounding box."""
    lat, lng = (
        F.expr(as_number(column)) for column in ("geolocation_lat", "geolocation_lng")
    )
    is_outside = ~lat.between(*_VALID_LAT_RANGE) | ~lng.between(*_VALID_LNG_RANGE)
    return _compute_metrics(
        spark,
        data_dir,
        GEOLOCATION,
        total_rows=F.count("*"),
        coords_outside=F.count_if(is_outside),
    )


@job
def profile_orphan_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integrity: order lines that name no order, or one that does not exist."""
    lines = ORDER_ITEMS.raw_table
    orders = ORDERS.raw_table
    rules = [NotNull(lines, "order_id"), References(lines, "order_id", parent=orders)]
    key_counts = compute_rule_counts(
        {name: read_input(spark, data_dir, name) for name in (lines, orders)}, rules
    )
    orphan_count = F.coalesce(*(rule.failures() for rule in rules))
    return key_counts.agg(
        zero_if_null(F.sum(lines)).alias("total_rows"),
        zero_if_null(F.sum(orphan_count)).alias("items_without_order"),
    )


@job
def profile_ts_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Types: count non-null purchase timestamps and how many of them parse successfully."""
    return _compute_metrics(
        spark,
        data_dir,
        ORDERS,
        total_rows=F.count("*"),
        purchase_non_null=F.count(PURCHASED_AT),
        purchase_parses_ok=F.count(F.expr(as_time(PURCHASED_AT))),
    )


@job
def profile_price_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Types: count prices and freight values that parse as numbers, regardless of magnitude."""
    return _compute_metrics(
        spark,
        data_dir,
        ORDER_ITEMS,
        total_rows=F.count("*"),
        price_ok=F.count(F.expr(as_number("price"))),
        freight_ok=F.count(F.expr(as_number("freight_value"))),
    )


def _count_untranslated_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_untranslated_categories(spark, data_dir).agg(
        F.count("*").alias("untranslated_categories")
    )


_DIMENSIONS = {
    "completeness": (
        profile_orders_missing,
        profile_products_missing,
        profile_reviews_missing,
    ),
    "uniqueness": (profile_geo_dups,),
    "granularity": (profile_customer_grain,),
    "validity": (profile_coords_outside,),
    "integrity": (profile_orphan_items, _count_untranslated_categories),
    "types": (profile_ts_parse, profile_price_parse),
}


def _unpivot_metrics(dimension: str, metrics: DataFrame) -> DataFrame:
    return metrics.select(
        explode_rows(
            {
                "dimension": dimension,
                "metric": name,
                "value": F.col(name).cast("double"),
            }
            for name in metrics.columns
            if name != "total_rows"
        )
    )


@job
def raw_quality_report(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write and return the twenty key metrics across all six quality dimensions."""
    report = union_all(
        _unpivot_metrics(dimension, profiler(spark, data_dir))
        for dimension, profilers in _DIMENSIONS.items()
        for profiler in profilers
    )
    by_dimension = report.repartition("dimension").sortWithinPartitions(
        "dimension", "metric"
    )
    return (warehouse or Warehouse.trial(spark)).replace_table(
        AUDIT, REPORT_TABLE, by_dimension
    )
