"""DataFrame access to the models in a data directory, for data quality checks and analyses."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstrata.models import bi, core, staging
from marketstrata.operators.joins import lookup_join, deduplicate_with_counts
from marketstrata.sources import declarations as sources
from marketstrata.sources.declarations import (
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
    Source,
)
from marketstrata.sources.inputs import RawTableReader, create_raw_reader
from marketstrata.storage.scratch import materialize
from marketstrata.storage.warehouse import CORE, Warehouse

CORE_TABLES = (
    "dim_customers",
    "dim_sellers",
    "dim_products",
    "fct_order_items",
    "fct_orders",
)
ORDER_DETAIL_SOURCES = (ORDER_ITEMS, ORDER_PAYMENTS, ORDER_REVIEWS)

_DERIVED_MODELS = (
    *CORE_TABLES,
    "counted_orders",
    "bi_orders",
    "bi_delivery_satisfaction",
    "bi_reviews_by_state",
)


class Models:
    """Computes each model from the raw tables on demand, without requiring a warehouse build."""

    def __init__(self, raw: RawTableReader) -> None:
        self.raw = raw

    def named(self, name: str) -> DataFrame:
        """Look up a staging, core or BI model by name and return it with all its columns."""
        for source in sources.SOURCES:
            if source.staging_view == name:
                return self.staged(source)
        if name not in _DERIVED_MODELS:
            raise ValueError(f"There is no model named {name}")
        return getattr(self, name)()

    def staged(self, source: Source) -> DataFrame:
        """Return the staging model for ``source``."""
        return staging.stage(source, self.raw(source))

    @cached_property
    def _mean_points(self) -> DataFrame:
        """Zip prefix centroids.

        Materialized once because they come from the largest table, feed two dimensions and are usually small.
        """
        return materialize(staging.compute_zip_centroids(self.raw(sources.GEOLOCATION)))

    def dim_customers(self, coordinates: bool = True) -> DataFrame:
        """Return the customer dimension. Pass ``coordinates=False`` to skip the geolocation scan."""
        return core.dim_customers(
            self.staged(sources.CUSTOMERS), self._mean_points if coordinates else None
        )

    def dim_sellers(self, coordinates: bool = True) -> DataFrame:
        """Return the seller dimension. Pass ``coordinates=False`` to skip the geolocation scan."""
        return core.dim_sellers(
            self.staged(sources.SELLERS), self._mean_points if coordinates else None
        )

    def dim_products(self) -> DataFrame:
        """Return the product dimension with English category names."""
        return core.dim_products(
            self.staged(sources.PRODUCTS), self.staged(sources.CATEGORY_TRANSLATION)
        )

    def fct_order_items(self) -> DataFrame:
        """Return order lines with their total value."""
        return core.fct_order_items(self.staged(ORDER_ITEMS))

    def order_facts(
        self, totals_of: Sequence[Source] = ORDER_DETAIL_SOURCES
    ) -> DataFrame:
        """Return one row per staged order, before the customer join, with totals from the ``totals_of`` sources."""
        details = {source.staging_view: self.staged(source) for source in totals_of}
        return core.order_facts(self.staged(sources.ORDERS), **details)

    def buyers(self) -> DataFrame:
        """Each different ``customer_id`` and ``customer_unique_id`` of the customers, with its ``copies``."""
        return deduplicate_with_counts(
            self.dim_customers(coordinates=False).select(
                "customer_id", "customer_unique_id"
            ),
            "copies",
        )

    def fct_orders(
        self, totals_of: Sequence[Source] = ORDER_DETAIL_SOURCES, counted: bool = False
    ) -> DataFrame:
        """Return one row per order and matching customer row.

        If ``counted``, duplicate customer rows may be collapsed, with their row count in ``copies``.
        """
        customers = self.dim_customers(coordinates=False).select(
            "customer_id", "customer_unique_id"
        )
        return core.join_order_customers(
            self.order_facts(totals_of), self.buyers() if counted else customers
        )

    def counted_orders(
        self, totals_of: Sequence[Source] = ORDER_DETAIL_SOURCES
    ) -> DataFrame:
        """Return order facts for aggregation only, without ``customer_unique_id`` and weighted by ``copies``."""
        customers = deduplicate_with_counts(
            self.dim_customers(coordinates=False).select("customer_id"), "copies"
        )
        return lookup_join(
            self.order_facts(totals_of), customers, "customer_id"
        ).fillna({"copies": 1})

    def bi_orders(self, counted: bool = False) -> DataFrame:
        """Return the base BI view. When only aggregating, set ``counted`` to collapse duplicates into ``copies``."""
        orders = (self.counted_orders if counted else self.fct_orders)(
            [ORDER_ITEMS, ORDER_REVIEWS]
        )
        return bi.bi_orders(orders, self.dim_customers(coordinates=False), counted)

    def bi_delivery_satisfaction(self) -> DataFrame:
        """Return the order count and mean review score per delivery status."""
        return bi.bi_delivery_satisfaction(self.counted_orders([ORDER_REVIEWS]))

    def bi_reviews_by_state(self) -> DataFrame:
        """Return the order count and mean review score per customer state."""
        return bi.bi_reviews_by_state(
            self.counted_orders([ORDER_REVIEWS]), self.dim_customers(coordinates=False)
        )


class MaterializedModels(Models):
    """Reads the star schema from the warehouse tables written by the latest build."""

    def __init__(self, raw: RawTableReader, warehouse: Warehouse) -> None:
        super().__init__(raw)
        self._warehouse = warehouse

    def _stored(self, name: str) -> DataFrame:
        return self._warehouse.table(CORE, name).read()

    def dim_customers(self, coordinates: bool = True) -> DataFrame:
        return self._stored("dim_customers")

    def dim_sellers(self, coordinates: bool = True) -> DataFrame:
        return self._stored("dim_sellers")

    def dim_products(self) -> DataFrame:
        return self._stored("dim_products")

    def fct_order_items(self) -> DataFrame:
        return self._stored("fct_order_items")

    def fct_orders(
        self, totals_of: Sequence[Source] = ORDER_DETAIL_SOURCES, counted: bool = False
    ) -> DataFrame:
        return self._stored("fct_orders")

    def counted_orders(
        self, totals_of: Sequence[Source] = ORDER_DETAIL_SOURCES
    ) -> DataFrame:
        return (
            self._stored("fct_orders")
            .drop("customer_unique_id")
            .withColumn("copies", F.lit(1).cast("long"))
        )


def open_models(spark: SparkSession, data_dir: str) -> Models:
    """Return materialized models if ``data_dir`` is a fully built warehouse, otherwise models computed on demand."""
    raw = create_raw_reader(spark, data_dir)
    warehouse = Warehouse(spark, data_dir)
    if all(warehouse.table(CORE, name).exists() for name in CORE_TABLES):
        return MaterializedModels(raw, warehouse)
    return Models(raw)
