"""Payment method analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstrata.functions.measures import money_sum, safe_divide, weighted_mean
from marketstrata.functions.orders import PURCHASED_AT
from marketstrata.functions.times import truncate_to_month
from marketstrata.jobs import job
from marketstrata.models.access import open_models
from marketstrata.operators.frames import pushdown_barrier
from marketstrata.operators.joins import lookup_join, deduplicate_with_counts
from marketstrata.sources.declarations import ORDER_PAYMENTS, ORDERS
from marketstrata.storage.scratch import materialize


def compute_payment_mix(stg_payments: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Aggregate payments by purchase month and payment type.

    Returns payment and order counts, paid value, share of the monthly value and average installments.
    """
    order_months = stg_orders.select(
        "order_id", pushdown_barrier(purchase_month=truncate_to_month(PURCHASED_AT))
    ).dropna()
    payment_mix = materialize(
        lookup_join(
            stg_payments,
            deduplicate_with_counts(order_months, "copies"),
            "order_id",
            "inner",
        )
        .groupBy("purchase_month", "payment_type")
        .agg(
            F.sum("copies").alias("payments"),
            F.count_distinct("order_id").alias("orders"),
            money_sum(F.col("payment_value") * F.col("copies")).alias("paid_value"),
            weighted_mean("payment_installments", "copies").alias("avg_installments"),
        )
    )
    month_totals = payment_mix.groupBy("purchase_month").agg(
        F.sum("paid_value").alias("month_value")
    )
    return lookup_join(payment_mix, month_totals, "purchase_month").select(
        "purchase_month",
        "payment_type",
        "payments",
        "orders",
        "paid_value",
        safe_divide("paid_value", "month_value").alias("value_share"),
        "avg_installments",
    )


@job
def payment_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly paid value, value share and average installments per payment type."""
    models = open_models(spark, data_dir)
    return compute_payment_mix(models.staged(ORDER_PAYMENTS), models.staged(ORDERS))
