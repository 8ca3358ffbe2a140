"""The 19 data tests for the star schema, with summary results and detailed violation reports."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstrata.jobs import job
from marketstrata.models.access import Models, open_models
from marketstrata.operators.frames import named, union_all
from marketstrata.quality.rules import (
    NotNull,
    References,
    Tables,
    Unique,
    UniqueGrain,
    evaluate,
)
from marketstrata.sources.declarations import ORDER_ITEMS
from marketstrata.storage.warehouse import AUDIT, Warehouse

log = logging.getLogger(__name__)

RESULTS_TABLE = "core_test_results"

ORDER_LINE_GRAIN = UniqueGrain("fct_order_items", "order_id", "order_item_id")

CORE_RULES = (
    Unique("dim_customers", "customer_id"),
    NotNull("dim_customers", "customer_id"),
    Unique("dim_products", "product_id"),
    NotNull("dim_products", "product_id"),
    Unique("dim_sellers", "seller_id"),
    NotNull("dim_sellers", "seller_id"),
    NotNull("fct_order_items", "order_id"),
    References("fct_order_items", "order_id", parent="fct_orders"),
    NotNull("fct_order_items", "order_item_id"),
    NotNull("fct_order_items", "product_id"),
    References("fct_order_items", "product_id", parent="dim_products"),
    NotNull("fct_order_items", "seller_id"),
    References("fct_order_items", "seller_id", parent="dim_sellers"),
    ORDER_LINE_GRAIN,
    Unique("fct_orders", "order_id"),
    NotNull("fct_orders", "order_id"),
    NotNull("fct_orders", "customer_id"),
    References("fct_orders", "customer_id", parent="dim_customers"),
    NotNull("fct_orders", "order_value"),
)

# Included with each not-null violation so the row can be traced back to its source.
_ID_COLUMNS = (
    "order_id",
    "order_item_id",
    "customer_id",
    "customer_unique_id",
    "product_id",
    "seller_id",
)


@dataclass(frozen=True)
class DataTestReport:
    """The stored result of each test, and whether all of them passed."""

    results: DataFrame
    passed: bool


def get_core_tables(models: Models) -> Tables:
    """Return the five core models with at least the columns under test, using count-weighted orders."""
    return {
        "dim_customers": models.dim_customers(coordinates=False),
        "dim_sellers": models.dim_sellers(coordinates=False),
        "dim_products": models.dim_products(),
        "fct_order_items": models.fct_order_items(),
        "fct_orders": models.counted_orders([ORDER_ITEMS]),
    }


def run_and_record(
    warehouse: Warehouse, tables: Tables, report: str = RESULTS_TABLE
) -> DataTestReport:
    """Run all core tests, write the results to the audit layer and log any failures."""
    results = warehouse.replace_table(AUDIT, report, evaluate(tables, CORE_RULES))
    failed_tests = [
        f"{result.test} on {result.model}.{result.column_name} ({result.failures})"
        for result in results.filter("NOT passed").collect()
    ]
    if failed_tests:
        log.warning(
            "%d of %d data tests failed: %s",
            len(failed_tests),
            len(CORE_RULES),
            "; ".join(failed_tests),
        )
    return DataTestReport(results, passed=not failed_tests)


@job
def run_core_tests(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the 19 data tests and return the failure count for each."""
    return run_and_record(
        warehouse or Warehouse.trial(spark),
        get_core_tables(open_models(spark, data_dir)),
    ).results


@job
def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate primary key values in the core models."""
    tables = get_core_tables(open_models(spark, data_dir))
    return union_all(
        rule.violations(tables).select(
            *named({"model": rule.model, "key_value": F.col(*rule.columns)}),
            "row_count",
        )
        for rule in CORE_RULES
        if isinstance(rule, Unique)
    )


@job
def rows_with_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the not-null violations in the core models, one per row and column, with the row's available ids."""
    models = open_models(spark, data_dir)
    tables = {**get_core_tables(models), "fct_orders": models.fct_orders([ORDER_ITEMS])}

    def find_null_rows(rule: NotNull) -> DataFrame:
        table = tables[rule.model]
        return table.filter(F.isnull(*rule.columns)).select(
            *named({"model": rule.model, "column_name": rule.columns[0]}),
            *(column for column in _ID_COLUMNS if column in table.columns),
        )

    violations = union_all(
        find_null_rows(rule) for rule in CORE_RULES if isinstance(rule, NotNull)
    )
    return violations.select("model", "column_name", *_ID_COLUMNS)


@job
def orphaned_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orphaned foreign key values in the fact tables, with their child row counts."""
    tables = get_core_tables(open_models(spark, data_dir))
    return union_all(
        rule.violations(tables).select(
            *named(
                {
                    "child_model": rule.model,
                    "column_name": rule.columns[0],
                    "parent_model": rule.parent,
                }
            ),
            F.col(*rule.columns).alias("missing_value"),
            F.col("row_count").alias("child_rows"),
        )
        for rule in CORE_RULES
        if isinstance(rule, References)
    )


@job
def repeated_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate ``(order_id, order_item_id)`` pairs in the order line fact table."""
    tables = {"fct_order_items": open_models(spark, data_dir).fct_order_items()}
    return ORDER_LINE_GRAIN.violations(tables).withColumnRenamed(
        "row_count", "duplicate_count"
    )
