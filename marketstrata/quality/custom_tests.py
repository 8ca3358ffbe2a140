"""Custom data tests that extend the core tests: queries that return failing rows, and additional rules.

A query is SQL with model placeholders, such as ``SELECT * FROM {fct_orders} WHERE order_value < 0``, or a
function of :class:`Models`. It passes if it returns no rows. Rows are weighted by ``copies`` if present, so a
query can read ``{counted_orders}`` instead of the order fact to stay cheap when a customer id is heavily duplicated.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from pathlib import Path
from string import Formatter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstrata.functions.orders import DELIVERED, PURCHASED_AT, is_delivered
from marketstrata.jobs import job
from marketstrata.models.access import Models, open_models
from marketstrata.operators.frames import named, union_all
from marketstrata.operators.joins import weighted_count, lookup_join
from marketstrata.quality.core_tests import DataTestReport
from marketstrata.quality.rules import References, Rule, evaluate
from marketstrata.sources.declarations import ORDER_ITEMS
from marketstrata.storage.warehouse import AUDIT, Warehouse

log = logging.getLogger(__name__)

RESULTS_TABLE = "custom_test_results"

DataTest = Rule | str | Callable[[Models], DataFrame]


def _find_delivered_without_lines(models: Models) -> DataFrame:
    order_ids = models.fct_order_items().select("order_id").distinct()
    return lookup_join(
        models.counted_orders(totals_of=[]).filter(is_delivered()),
        order_ids,
        "order_id",
        "left_anti",
    )


def _find_order_value_mismatches(models: Models) -> DataFrame:
    return models.counted_orders([ORDER_ITEMS]).filter(
        "order_value <> items_value + freight_value"
    )


CUSTOM_TESTS: Mapping[str, DataTest] = {
    "delivered_before_purchase": f"SELECT * FROM {{counted_orders}} WHERE {DELIVERED} < {PURCHASED_AT}",
    "order_value_mismatch": _find_order_value_mismatches,
    "delivered_without_lines": _find_delivered_without_lines,
    "invalid_payment": (
        "SELECT * FROM {stg_order_payments} WHERE payment_type = 'not_defined' OR payment_installments = 0"
    ),
    "unknown_customer_zip": References(
        "dim_customers",
        "customer_zip_code_prefix",
        "stg_geolocation",
        "zip_code_prefix",
    ),
    "unknown_seller_zip": References(
        "dim_sellers", "seller_zip_code_prefix", "stg_geolocation", "zip_code_prefix"
    ),
}


def read_sql_tests(directory: str) -> dict[str, DataTest]:
    """Load one test per ``.sql`` file in a local directory, keyed by file stem."""
    tests = {
        path.stem: path.read_text("utf-8")
        for path in sorted(Path(directory).glob("*.sql"))
    }
    if not tests:
        raise FileNotFoundError(f"There are no .sql files in {directory}")
    return tests


def _evaluate_test(models: Models, test: DataTest) -> DataFrame:
    if isinstance(test, Rule):
        tables = {model: models.named(model) for model, _ in test.counts.values()}
        return evaluate(tables, [test]).select(F.col("test").alias("kind"), "failures")
    if isinstance(test, str):
        tables = {
            name: models.named(name)
            for _, name, _, _ in Formatter().parse(test)
            if name
        }
        if not tables:
            raise ValueError(
                f"A test must name a model in braces, as in {{fct_orders}}: {test}"
            )
        violations = next(iter(tables.values())).sparkSession.sql(test, **tables)
    else:
        violations = test(models)
    return violations.agg(
        *named({"kind": "singular", "failures": weighted_count(violations)})
    )


def run_tests(
    warehouse: Warehouse, models: Models, tests: Mapping[str, DataTest]
) -> DataTestReport:
    """Run all ``tests`` even if some fail, write the results to the audit layer and log any failures."""
    failure_counts = union_all(
        _evaluate_test(models, test).select(F.lit(name).alias("test_name"), "*")
        for name, test in tests.items()
    )
    results = warehouse.replace_table(
        AUDIT,
        RESULTS_TABLE,
        failure_counts.withColumn("passed", F.col("failures") == 0),
    )
    failed_tests = [
        f"{result.test_name} ({result.failures})"
        for result in results.filter("NOT passed").collect()
    ]
    if failed_tests:
        log.warning(
            "%d of %d custom tests failed: %s",
            len(failed_tests),
            len(tests),
            "; ".join(failed_tests),
        )
    return DataTestReport(results, passed=not failed_tests)


@job
def run_custom_tests(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    tests: Mapping[str, DataTest] = CUSTOM_TESTS,
) -> DataFrame:
    """Run custom tests (by default, six on timestamps, values, payments and zip prefixes) and count failures."""
    return run_tests(
        warehouse or Warehouse.trial(spark), open_models(spark, data_dir), tests
    ).results
