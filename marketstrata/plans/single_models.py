"""Single-model builds: a core table directly from the raw tables, or a BI view over its core tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketstrata.jobs import job
from marketstrata.models.access import Models
from marketstrata.models.bi import COUNTED_ORDERS
from marketstrata.plans.build import build, publish_view, store_table
from marketstrata.plans.graph import MODELS
from marketstrata.sources.inputs import create_raw_reader
from marketstrata.storage.warehouse import BI, CORE, Warehouse


def _build_table(
    name: str, spark: SparkSession, data_dir: str, warehouse: Warehouse | None
) -> DataFrame:
    df = Models(create_raw_reader(spark, data_dir)).named(name)
    return store_table(warehouse or Warehouse.trial(spark), MODELS[name], df)


def _publish_bi_view(
    name: str, spark: SparkSession, data_dir: str, warehouse: Warehouse | None
) -> Warehouse:
    """Publish a BI view. Its core tables are built first, unless ``data_dir`` is a warehouse that has them."""
    warehouse = warehouse or Warehouse.trial(spark)
    input_tables = [
        Warehouse(spark, data_dir).table(CORE, dep) for dep in MODELS[name].inputs
    ]
    if all(table.exists() for table in input_tables):
        for table in input_tables:
            warehouse.publish_table(table, MODELS[table.name].description)
        publish_view(warehouse, MODELS[name])
    else:
        build(warehouse, data_dir, [name])
    return warehouse


def _publish_and_read_bi_view(
    name: str, spark: SparkSession, data_dir: str, warehouse: Warehouse | None
) -> DataFrame:
    return _publish_bi_view(name, spark, data_dir, warehouse).read(BI, name)


def read_dashboard_orders(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Read the count-weighted BI orders view, publishing it first unless ``warehouse`` already has it."""
    if warehouse is None or not warehouse.is_published(BI, COUNTED_ORDERS):
        warehouse = _publish_bi_view("bi_orders", spark, data_dir, warehouse)
    return warehouse.read(BI, COUNTED_ORDERS)


@job
def dim_customers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the customer dimension table: customers with the coordinates of their zip prefix."""
    return _build_table("dim_customers", spark, data_dir, warehouse)


@job
def dim_sellers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the seller dimension table: sellers with the coordinates of their zip prefix."""
    return _build_table("dim_sellers", spark, data_dir, warehouse)


@job
def dim_products(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the product dimension table: products with their English category name."""
    return _build_table("dim_products", spark, data_dir, warehouse)


@job
def fct_order_items(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the order line fact table: order lines with their total value."""
    return _build_table("fct_order_items", spark, data_dir, warehouse)


@job
def fct_orders(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the order fact table: orders with their totals, delivery days and late flag."""
    return _build_table("fct_orders", spark, data_dir, warehouse)


@job
def bi_orders(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the dashboard's base view: orders with customer address and purchase month."""
    return _publish_and_read_bi_view("bi_orders", spark, data_dir, warehouse)


@job
def bi_delivery_satisfaction(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the view that shows how late or missing deliveries affect review scores."""
    return _publish_and_read_bi_view(
        "bi_delivery_satisfaction", spark, data_dir, warehouse
    )


@job
def bi_reviews_by_state(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the view behind the map of review scores by state."""
    return _publish_and_read_bi_view("bi_reviews_by_state", spark, data_dir, warehouse)
