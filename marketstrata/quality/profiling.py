"""Profile the values in the raw tables to determine what staging must clean."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstrata.functions.casts import as_decimal
from marketstrata.functions.measures import zero_if_null
from marketstrata.functions.orders import APPROVED_AT, DELIVERED, SHIPPED_AT
from marketstrata.jobs import job
from marketstrata.operators.columns import summarise_values
from marketstrata.operators.frames import named, explode_rows, union_all
from marketstrata.operators.joins import lookup_join
from marketstrata.operators.ranking import add_row_numbers, top_n
from marketstrata.sources import declarations as sources
from marketstrata.sources.declarations import SOURCES, Source
from marketstrata.sources.inputs import create_raw_reader

TOP_KEYS_LIMIT = 10

# Profile name -> (source, key column, minimum row count for a key to be reported).
_DUPLICATE_KEY_CHECKS = {
    "zip_prefixes": (sources.GEOLOCATION, "geolocation_zip_code_prefix", 1),
    "review_ids": (sources.ORDER_REVIEWS, "review_id", 2),
    "lines_per_order": (sources.ORDER_ITEMS, "order_id", 1),
    "payments_per_order": (sources.ORDER_PAYMENTS, "order_id", 2),
}


def find_most_frequent_keys(
    raw_df: DataFrame, key_column: str, min_count: int = 1, limit: int = TOP_KEYS_LIMIT
) -> DataFrame:
    """Return the most frequent values of ``key_column``, counting null as a value."""
    counts_df = raw_df.groupBy(F.col(key_column).alias("key_value")).agg(
        F.count("*").alias("row_count")
    )
    sort_order = [F.desc("row_count"), F.asc_nulls_last("key_value")]
    return top_n(counts_df.filter(F.col("row_count") >= min_count), sort_order, limit)


def find_cast_failures(source: Source, raw_df: DataFrame) -> DataFrame:
    """Return each non-blank raw value in a source's typed columns that staging casts to null, with its row count."""
    failed_values = explode_rows(
        {
            "column_name": field.name,
            "raw_value": F.when(F.isnull(field.staged()), F.col(field.name)),
        }
        for field in source.typed_fields
    )
    return (
        raw_df.select(failed_values)
        .filter(F.trim("raw_value") != "")
        .groupBy(
            F.lit(source.raw_table).alias("table_name"), "column_name", "raw_value"
        )
        .agg(F.count("*").alias("row_count"))
    )


def summarise_by_format(cast_failures_df: DataFrame) -> DataFrame:
    """Aggregate :func:`find_cast_failures` output by ``format``, masking digit runs as 9 and letter runs as a."""
    format_mask = F.regexp_replace(
        F.regexp_replace("raw_value", "[0-9]+", "9"), "[A-Za-z]+", "a"
    )
    return cast_failures_df.groupBy(
        "table_name", "column_name", format_mask.alias("format")
    ).agg(
        F.sum("row_count").alias("row_count"),
        F.count("*").alias("spellings"),
        F.min("raw_value").alias("example"),
    )


@job
def profile_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count of each raw table, largest first, as an initial check after a load."""
    read_raw = create_raw_reader(spark, data_dir)
    counts_df = union_all(
        read_raw(source).agg(
            F.lit(source.raw_table).alias("table_name"), F.count("*").alias("row_count")
        )
        for source in SOURCES
    )
    return top_n(counts_df, [F.desc("row_count"), "table_name"], len(SOURCES))


@job
def profile_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null, blank, padded and exact distinct counts, and the maximum length, for every source column."""
    read_raw = create_raw_reader(spark, data_dir)
    value, trimmed = F.col("value"), F.trim("value")
    conditions = {
        "null_count": value.isNull(),
        "blank_count": trimmed == "",
        "padded_count": (trimmed != "") & (trimmed != value),
    }
    return summarise_values(
        {
            source.raw_table: read_raw(source).select(*source.columns)
            for source in SOURCES
        },
        total_rows=F.sum("rows"),
        **{
            name: zero_if_null(F.sum(F.when(condition, F.col("rows"))))
            for name, condition in conditions.items()
        },
        distinct_count=F.count(value),
        max_length=F.max(F.length(value)),
    )


@job
def profile_missing_dates_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders and null timestamps per raw status, to distinguish expected nulls from data loss."""
    timestamp_columns = {
        "missing_approved": APPROVED_AT,
        "missing_shipped": SHIPPED_AT,
        "missing_delivered": DELIVERED,
    }
    null_counts = {
        name: F.count_if(F.isnull(column)) for name, column in timestamp_columns.items()
    }
    orders_df = create_raw_reader(spark, data_dir)(sources.ORDERS)
    status_counts_df = orders_df.groupBy("order_status").agg(
        F.count("*").alias("row_count"), *named(null_counts)
    )
    ranked_df = add_row_numbers(
        status_counts_df, [F.desc("row_count"), F.asc_nulls_last("order_status")]
    )
    return ranked_df.withColumn("position", F.col("position").cast("int"))


@job
def profile_payment_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank raw payment types by frequency and installment counts by value, to expose undefined types and zeros."""
    counts_df = (
        create_raw_reader(spark, data_dir)(sources.ORDER_PAYMENTS)
        .unpivot(
            [], ["payment_type", "payment_installments"], "column_name", "raw_value"
        )
        .groupBy("column_name", "raw_value")
        .agg(F.count("*").alias("row_count"))
    )
    is_payment_type = F.col("column_name") == "payment_type"
    sort_key = F.when(is_payment_type, -F.col("row_count")).otherwise(
        F.expr(as_decimal("raw_value", 38, 0))
    )
    sort_order = [F.asc_nulls_last("sort_key"), F.asc_nulls_last("raw_value")]
    ranked_df = add_row_numbers(
        counts_df.withColumn("sort_key", sort_key), sort_order, keys=["column_name"]
    )
    return ranked_df.select(*counts_df.columns, F.col("position").cast("int"))


@job
def profile_top_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten most frequent zip prefixes and review IDs, and the top ten orders by line and payment count."""
    read_raw = create_raw_reader(spark, data_dir)
    top_keys_df = union_all(
        find_most_frequent_keys(read_raw(source), key_column, min_count).withColumn(
            "profile", F.lit(name)
        )
        for name, (source, key_column, min_count) in _DUPLICATE_KEY_CHECKS.items()
    )
    return top_keys_df.select("profile", "position", "key_value", "row_count")


@job
def profile_untranslated_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw product categories missing from the translation table, with their product row counts."""
    read_raw = create_raw_reader(spark, data_dir)
    category_column = "product_category_name"
    category_counts_df = (
        read_raw(sources.PRODUCTS)
        .dropna(subset=category_column)
        .groupBy(category_column)
        .agg(F.count("*").alias("product_rows"))
    )
    translated_df = read_raw(sources.CATEGORY_TRANSLATION).select(
        F.col("_product_category_name").alias(category_column)
    )
    return lookup_join(category_counts_df, translated_df, category_column, "left_anti")


@job
def profile_unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw values in timestamp and numeric columns that staging cannot parse, with their frequencies."""
    read_raw = create_raw_reader(spark, data_dir)
    return union_all(
        find_cast_failures(source, read_raw(source))
        for source in SOURCES
        if source.typed_fields
    )


@job
def profile_unreadable_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the formats of unparseable values, such as 9/9/9 or 9,9, to decide which ones staging should support."""
    return summarise_by_format(profile_unreadable_values(spark, data_dir))
