"""Measure how late-arriving data changes previously reported dashboard KPIs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstrata.analytics.dashboard import KPI_CARDS, compute_kpis
from marketstrata.functions.measures import safe_divide
from marketstrata.incremental.loads import get_load_range, get_raw_layer_as_of
from marketstrata.incremental.order_fact import ORDER_SOURCES
from marketstrata.jobs import job
from marketstrata.models.access import Models
from marketstrata.operators.frames import explode_rows, union_all
from marketstrata.sources.inputs import create_raw_reader

# Data can arrive up to three months late, so older KPIs no longer change.
DEFAULT_LOOKBACK = timedelta(days=90)

_MEASURES = ("total_orders", *KPI_CARDS)


def compute_monthly_changes(
    previous_bi_orders: DataFrame, current_bi_orders: DataFrame
) -> DataFrame:
    """Compare previous and current values for each month and measure present in the previous snapshot."""

    def unpivot_monthly_kpis(bi_orders: DataFrame, value_col: str) -> DataFrame:
        measure_rows = explode_rows(
            {"measure": measure, value_col: F.col(measure).cast("double")}
            for measure in _MEASURES
        )
        return compute_kpis(bi_orders, "purchase_month").select(
            "purchase_month", measure_rows
        )

    change = F.col("current_value") - F.col("earlier_value")
    return (
        union_all(
            [
                unpivot_monthly_kpis(previous_bi_orders, "earlier_value"),
                unpivot_monthly_kpis(current_bi_orders, "current_value"),
            ]
        )
        .groupBy("purchase_month", "measure")
        .agg(
            F.max("earlier_value").alias("earlier_value"),
            F.max("current_value").alias("current_value"),
        )
        .dropna(subset="earlier_value")
        .withColumn("relative_change", safe_divide(change, F.abs("earlier_value")))
    )


@job
def kpi_restatements(
    spark: SparkSession, data_dir: str, age: timedelta = DEFAULT_LOOKBACK
) -> DataFrame:
    """Compare current monthly KPIs with their values as of ``age`` (default 90 days) before the latest load."""
    raw = create_raw_reader(spark, data_dir)
    _, load_range_end = get_load_range(map(raw, ORDER_SOURCES))
    read_snapshot = get_raw_layer_as_of(
        raw, load_range_end - age // timedelta(microseconds=1)
    )
    return compute_monthly_changes(
        Models(read_snapshot).bi_orders(counted=True),
        Models(raw).bi_orders(counted=True),
    )
