"""End-to-end nightly pipeline: load the files, build and test all models, and compute the dashboard metrics."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marketstrata.analytics.dashboard import build_dashboard_metrics
from marketstrata.concurrency import run_concurrently
from marketstrata.jobs import job
from marketstrata.plans.build import build, read_counted
from marketstrata.plans.graph import list_layer_models
from marketstrata.quality.core_tests import run_and_record
from marketstrata.quality.validation import reconcile_bi_totals
from marketstrata.sources.delivery import Delivery
from marketstrata.sources.landing import open_landing
from marketstrata.sources.raw_load import replace_raw_tables
from marketstrata.storage.warehouse import AUDIT, BI, CORE, Warehouse

log = logging.getLogger(__name__)

BI_CHECKS_TABLE = "bi_total_checks"


@dataclass(frozen=True)
class NightlyRunResult:
    """The dashboard metrics of a run, with the status of its data tests and BI reconciliation."""

    figures: DataFrame
    tests_passed: bool
    totals_agree: bool


def _read_layer(warehouse: Warehouse, layer: str) -> dict[str, DataFrame]:
    return {name: read_counted(warehouse, name) for name in list_layer_models(layer)}


def _check_bi_totals(warehouse: Warehouse) -> bool:
    checks = reconcile_bi_totals(
        warehouse.read(CORE, "fct_orders"), **_read_layer(warehouse, BI)
    )
    failed_checks = (
        warehouse.replace_table(AUDIT, BI_CHECKS_TABLE, checks)
        .filter("NOT passed")
        .collect()
    )
    for check in failed_checks:
        log.warning(
            "BI check %s expected %d but found %d",
            check.check_name,
            check.expected,
            check.actual,
        )
    return not failed_checks


def run_nightly(
    warehouse: Warehouse, delivery: Delivery, strict: bool = False
) -> NightlyRunResult:
    """Process a delivery through all four layers. Failed checks are recorded and do not stop the run."""
    replace_raw_tables(warehouse, delivery, strict=strict)
    build(warehouse)
    test_report, totals_agree = run_concurrently(
        warehouse.spark,
        partial(run_and_record, warehouse, _read_layer(warehouse, CORE)),
        partial(_check_bi_totals, warehouse),
    )
    return NightlyRunResult(
        build_dashboard_metrics(**_read_layer(warehouse, BI)),
        test_report.passed,
        totals_agree,
    )


@job
def csv_to_dashboard(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the full pipeline on the files in a landing directory and return all dashboard metrics."""
    delivery = open_landing(spark, data_dir).delivery()
    return run_nightly(warehouse or Warehouse.trial(spark), delivery).figures
