"""Consolidate customers into one record per person. Each order has a new customer id and possibly a new address."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstrata.analytics.customers import PERSON_KEY
from marketstrata.functions.measures import zero_if_null
from marketstrata.functions.orders import PURCHASED_AT
from marketstrata.jobs import job
from marketstrata.models.access import open_models
from marketstrata.operators.frames import union_all
from marketstrata.operators.joins import lookup_join, many_to_many_join
from marketstrata.sources.declarations import ORDERS
from marketstrata.storage.scratch import materialize
from marketstrata.storage.warehouse import CORE, Warehouse

REAL_CUSTOMERS = "real_customers"

_ZIP_PREFIX_COL = "customer_zip_code_prefix"
_ADDRESS_COLUMNS = (
    _ZIP_PREFIX_COL,
    "customer_city",
    "customer_state",
    "customer_lat",
    "customer_lng",
)


def _count_orders_per_person(stg_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Count distinct orders per person. Only orders with multiple customer ids need the many-to-many join."""
    order_customers = materialize(
        stg_orders.select("order_id", "customer_id").dropna().distinct()
    )
    id_mapping = materialize(
        customers.select("customer_id", PERSON_KEY).dropna().distinct()
    )
    orders = order_customers.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"), F.count("*").alias("ids")
    )
    single_id_counts = (
        orders.filter("ids = 1")
        .groupBy("customer_id")
        .agg(F.count("*").alias("orders"))
    )
    multi_id_orders = materialize(
        lookup_join(order_customers, orders.filter("ids > 1"), "order_id", "left_semi")
    )
    person_orders = many_to_many_join(
        multi_id_orders, id_mapping, "customer_id", "inner"
    )
    multi_id_counts = person_orders.groupBy(PERSON_KEY).agg(
        F.count_distinct("order_id").alias("orders")
    )
    counts = union_all(
        [
            lookup_join(id_mapping, single_id_counts, "customer_id", "inner"),
            multi_id_counts,
        ]
    )
    return counts.groupBy(PERSON_KEY).agg(F.sum("orders").alias("orders"))


def real_customers(dim_customers: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Build one record per person with id, zip prefix and order counts, first and last purchase times, and address.

    The address comes from the customer row with the latest purchase. Rows without a purchase sort last, and ties are
    broken by ascending id, prefix, state and city, nulls last. Duplicate customers or orders do not affect the result.
    """
    customers = dim_customers.dropna(subset=PERSON_KEY)
    purchases = stg_orders.groupBy("customer_id").agg(
        F.min(PURCHASED_AT).alias("first"), F.max(PURCHASED_AT).alias("last")
    )
    latest_first = F.expr("TIMESTAMP_NTZ '1970-01-01' - last")
    sort_cols = [
        latest_first,
        *map(
            F.col, ("customer_id", _ZIP_PREFIX_COL, "customer_state", "customer_city")
        ),
    ]
    sort_key = F.struct(
        *(field for column in sort_cols for field in (column.isNull(), column))
    )
    people = (
        lookup_join(customers, purchases, "customer_id")
        .groupBy(PERSON_KEY)
        .agg(
            F.count_distinct("customer_id").alias("customer_ids"),
            F.count_distinct(_ZIP_PREFIX_COL).alias("zip_prefixes"),
            F.min("first").alias("first_purchase_at"),
            F.max("last").alias("last_purchase_at"),
            F.min_by(F.struct(*_ADDRESS_COLUMNS), sort_key).alias("address"),
        )
    )
    return people.join(
        _count_orders_per_person(stg_orders, customers), PERSON_KEY, "left"
    ).select(
        PERSON_KEY,
        "customer_ids",
        "zip_prefixes",
        zero_if_null("orders").alias("orders"),
        "first_purchase_at",
        "last_purchase_at",
        "address.*",
    )


@job
def resolve_real_customers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write and return one record per person, with the address from their latest purchase."""
    models = open_models(spark, data_dir)
    records = real_customers(models.dim_customers(), models.staged(ORDERS))
    return (warehouse or Warehouse.trial(spark)).replace_table(
        CORE, REAL_CUSTOMERS, records, f"One row per {PERSON_KEY}."
    )
