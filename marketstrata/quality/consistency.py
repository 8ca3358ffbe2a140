"""Row-level and cross-table consistency checks for records that parse correctly and have valid keys."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstrata.functions.measures import money
from marketstrata.functions.orders import (
    APPROVED_AT,
    DELIVERED,
    PURCHASED_AT,
    SHIPPED_AT,
    is_delivered,
)
from marketstrata.functions.text import normalize_name
from marketstrata.functions.times import seconds_to_hours, seconds_between
from marketstrata.jobs import job
from marketstrata.models.access import open_models
from marketstrata.operators.frames import pushdown_barrier, explode_rows, union_all
from marketstrata.operators.joins import lookup_join, deduplicate_with_counts
from marketstrata.operators.quantiles import exact_quantiles
from marketstrata.sources.declarations import (
    CUSTOMERS,
    GEOLOCATION,
    ORDER_PAYMENTS,
    ORDERS,
    SELLERS,
)

# Maps each rule to its (earlier, later) timestamp columns, in the expected order.
_SEQUENCE_RULES = {
    "approved_before_purchase": (PURCHASED_AT, APPROVED_AT),
    "shipped_before_approval": (APPROVED_AT, SHIPPED_AT),
    "delivered_before_shipping": (SHIPPED_AT, DELIVERED),
    "delivered_before_purchase": (PURCHASED_AT, DELIVERED),
}

# A price is an outlier if it differs from its product's median by more than this factor, given enough order lines.
PRICE_OUTLIER_FACTOR = 3
_MIN_LINES_FOR_MEDIAN = 3


def find_timeline_violations(stg_orders: DataFrame) -> DataFrame:
    """Return one row per order and violated rule, with the gap in hours between out-of-order timestamps."""
    checks = [
        {
            "rule": rule,
            "broken": F.col(later) < F.col(earlier),
            "start": F.col(later),
            "end": F.col(earlier),
        }
        for rule, (earlier, later) in _SEQUENCE_RULES.items()
    ]
    has_delivered_status = is_delivered().eqNullSafe(True)
    has_date = F.isnotnull(DELIVERED)
    checks += [
        {
            "rule": "delivered_without_date",
            "broken": has_delivered_status & ~has_date,
            "start": None,
            "end": None,
        },
        {
            "rule": "date_without_delivered",
            "broken": has_date & ~has_delivered_status,
            "start": None,
            "end": None,
        },
    ]
    return (
        stg_orders.select("order_id", "order_status", explode_rows(checks))
        .filter("broken")
        .select(
            "order_id",
            "order_status",
            "rule",
            seconds_to_hours(seconds_between("start", "end")).alias("gap_hours"),
        )
    )


def reconcile_payments(
    stg_orders: DataFrame, fct_order_items: DataFrame, stg_payments: DataFrame
) -> DataFrame:
    """Reconcile order value against payments for every order id found in any of the three tables.

    The tables are unioned and aggregated once, which takes one shuffle instead of three for full outer joins.
    """
    entries = union_all(
        [
            stg_orders.select("order_id", F.lit("order").alias("kind")),
            fct_order_items.select(
                "order_id",
                F.lit("line").alias("kind"),
                F.col("item_total_value").alias("amount"),
            ),
            stg_payments.select(
                "order_id",
                F.lit("payment").alias("kind"),
                F.col("payment_value").alias("amount"),
            ),
        ]
    )
    kind, amount = F.col("kind"), F.col("amount")
    order_totals = (
        entries.dropna(subset="order_id")
        .groupBy("order_id")
        .agg(
            F.sum(F.when(kind == "line", amount)).alias("order_value"),
            F.sum(F.when(kind == "payment", amount)).alias("paid_value"),
            *(
                F.bool_or(kind == name).alias(f"has_{name}")
                for name in ("order", "line", "payment")
            ),
            F.bool_or((kind != "order") & amount.isNull()).alias("has_gap"),
        )
    )
    difference = money(money("paid_value") - money("order_value"))
    outcome = (
        F.when(~F.col("has_order"), "no_order")
        .when(~F.col("has_line"), "no_lines")
        .when(~F.col("has_payment"), "no_payment")
        .when(F.col("has_gap"), "unreadable_amount")
        .when(difference == 0, "matched")
        .when(difference > 0, "overpaid")
        .otherwise("underpaid")
    )
    return order_totals.select(
        "order_id",
        money("order_value").alias("order_value"),
        money("paid_value").alias("paid_value"),
        difference.alias("difference"),
        outcome.alias("outcome"),
    )


def _names_differ(actual: str, expected: str) -> Column:
    """Check whether two names differ after normalization. Exact matches, the common case, skip normalization."""
    return (F.col(actual) != F.col(expected)) & (
        normalize_name(actual) != normalize_name(expected)
    )


def find_address_mismatches(
    stg_customers: DataFrame, stg_geolocation: DataFrame
) -> DataFrame:
    """Return customers whose zip prefix is invalid, unknown, or most often maps to another state or city."""
    join_key = "customer_zip_code_prefix"
    zip_lookup = stg_geolocation.select(
        F.col("zip_code_prefix").alias(join_key),
        F.col("city").alias("expected_city"),
        F.col("state").alias("expected_state"),
        F.lit(True).alias("is_located"),
    )
    problem = (
        F.when(F.isnull(join_key), "bad_zip")
        .when(F.isnull("is_located"), "unknown_zip")
        .when(_names_differ("customer_state", "expected_state"), "other_state")
        .when(_names_differ("customer_city", "expected_city"), "other_city")
    )
    columns = [
        join_key,
        "customer_city",
        "customer_state",
        "expected_city",
        "expected_state",
    ]
    joined = lookup_join(stg_customers, zip_lookup, join_key).select(
        "customer_id", *columns, problem.alias("problem")
    )
    return joined.filter(F.isnotnull("problem"))


def find_price_outliers(fct_order_items: DataFrame) -> DataFrame:
    """Return order lines whose price is not positive or is far from the product's ``usual_price``.

    ``usual_price`` is the exact median of the product's positive prices, which is robust to outliers.
    """
    price = F.col("price")
    median_price = F.col("usual_price")
    lines = fct_order_items.select(
        "order_id", "order_item_id", "product_id", pushdown_barrier(price=price)
    )
    medians = exact_quantiles(
        lines.filter(price > 0),
        ["product_id"],
        "price",
        {"usual_price": Fraction(1, 2)},
    )
    problem = (
        F.when(price <= 0, "not_positive")
        .when(price > median_price * PRICE_OUTLIER_FACTOR, "too_high")
        .when(price * PRICE_OUTLIER_FACTOR < median_price, "too_low")
    )
    return (
        lookup_join(
            lines,
            medians.filter(F.col("value_count") >= _MIN_LINES_FOR_MEDIAN),
            "product_id",
        )
        .select(*lines.columns, median_price, problem.alias("problem"))
        .dropna(subset="problem")
    )


def find_spelling_variants(addresses: DataFrame) -> DataFrame:
    """Return each variant ``city`` spelling with the most frequent spelling in its ``state`` as ``usual_city``.

    Spellings are grouped if they differ only in case, accents, punctuation and whitespace.
    """
    spellings = (
        deduplicate_with_counts(addresses.select("state", "city").dropna(), "row_count")
        .select("*", pushdown_barrier(name=normalize_name("city")))
        .filter(F.col("name") != "")
    )
    most_frequent = F.min_by("city", F.struct(-F.col("row_count"), "city")).alias(
        "usual_city"
    )
    return (
        lookup_join(
            spellings,
            spellings.groupBy("state", "name").agg(most_frequent),
            ["state", "name"],
            "inner",
        )
        .filter(F.col("city") != F.col("usual_city"))
        .select("state", "city", "usual_city", "row_count")
    )


@job
def order_timeline_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose timestamps are out of sequence or whose delivery timestamp contradicts their status."""
    return find_timeline_violations(open_models(spark, data_dir).staged(ORDERS))


@job
def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's value against its payments and classify any mismatch."""
    models = open_models(spark, data_dir)
    return reconcile_payments(
        models.staged(ORDERS), models.fct_order_items(), models.staged(ORDER_PAYMENTS)
    )


@job
def customer_address_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer addresses whose zip prefix has no geolocation match or maps to another state or city."""
    models = open_models(spark, data_dir)
    return find_address_mismatches(models.staged(CUSTOMERS), models.staged(GEOLOCATION))


@job
def order_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with a parseable but implausible price that would otherwise silently distort revenue."""
    return find_price_outliers(open_models(spark, data_dir).fct_order_items())


@job
def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return variant city spellings across customers and sellers, each with the most frequent spelling."""
    models = open_models(spark, data_dir)
    addresses = (
        models.staged(source)
        .select(f"{entity}_state", f"{entity}_city")
        .toDF("state", "city")
        for entity, source in (("customer", CUSTOMERS), ("seller", SELLERS))
    )
    return find_spelling_variants(union_all(addresses))
