"""Declarations of the nine marketplace sources: file names, columns and staging casts.

The load, the staging views, the profiles and the validations are all derived from these
declarations, so a new column only needs to be added here.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketstrata.functions.casts import (
    as_coordinate,
    as_integer,
    as_is,
    as_money,
    as_time,
    as_trimmed,
)

LOADED_AT = "_loaded_at"
SOURCE_FILE = "_source_file"


@dataclass(frozen=True)
class Field:
    """A string column of a source. ``renamed`` optionally overrides its name in staging and downstream layers."""

    name: str
    reader: Callable[[str], str] = as_is
    renamed: str | None = None

    @property
    def staged_name(self) -> str:
        return self.renamed or self.name

    @property
    def is_typed(self) -> bool:
        """Whether staging casts the string to a number or timestamp, which can fail."""
        return self.reader not in (as_is, as_trimmed)

    @property
    def sql(self) -> str:
        """The SQL expression that derives the staged value from the raw table."""
        return self.reader(self.name)

    def staged(self) -> Column:
        """Return the column expression that derives the staged value from the raw table."""
        return F.expr(self.sql)


@dataclass(frozen=True)
class Source:
    """A source delivered as ``<name>_dataset.csv``, stored as ``raw_<name>`` and exposed as ``stg_<name>``.

    ``key`` lists the staged columns that form the natural key, if there is one. Uniqueness is not enforced.
    """

    name: str
    description: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()

    @property
    def file_name(self) -> str:
        return f"{self.name}_dataset.csv"

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def staging_view(self) -> str:
        return f"stg_{self.name}"

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def typed_fields(self) -> list[Field]:
        return [field for field in self.fields if field.is_typed]

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


ORDERS = Source(
    "orders",
    "An order with the times of its steps. A step that was not reached has no time.",
    (
        Field("order_id"),
        Field("customer_id"),
        Field("order_status", as_trimmed),
        Field("order_purchase_timestamp", as_time),
        Field("order_approved_at", as_time),
        Field("order_delivered_carrier_date", as_time),
        Field("order_delivered_customer_date", as_time),
        Field("order_estimated_delivery_date", as_time),
    ),
    key=("order_id",),
)
CUSTOMERS = Source(
    "customers",
    "The buyer of one order. customer_id changes with every order; customer_unique_id is the person.",
    (
        Field("customer_id"),
        Field("customer_unique_id"),
        Field("customer_zip_code_prefix", as_integer),
        Field("customer_city", as_trimmed),
        Field("customer_state", as_trimmed),
    ),
    key=("customer_id",),
)
ORDER_ITEMS = Source(
    "order_items",
    "An order line: one unit sold, with its price, its freight and the time it is due at the carrier.",
    (
        Field("order_id"),
        Field("order_item_id"),
        Field("product_id"),
        Field("seller_id"),
        Field("shipping_limit_date", as_time),
        Field("price", as_money),
        Field("freight_value", as_money),
    ),
    key=("order_id", "order_item_id"),
)
ORDER_PAYMENTS = Source(
    "order_payments",
    "A payment. An order can have any number of them.",
    (
        Field("order_id"),
        Field("payment_sequential"),
        Field("payment_type", as_trimmed),
        Field("payment_installments", as_integer),
        Field("payment_value", as_money),
    ),
    key=("order_id", "payment_sequential"),
)
ORDER_REVIEWS = Source(
    "order_reviews",
    "A customer's score for an order, mostly without a comment. review_id is not unique.",
    (
        Field("review_id"),
        Field("order_id"),
        Field("review_score", as_integer),
        Field("review_comment_title", as_trimmed),
        Field("review_comment_message", as_trimmed),
        Field("review_creation_date", as_time),
        Field("review_answer_timestamp", as_time),
    ),
    key=("review_id", "order_id"),
)
PRODUCTS = Source(
    "products",
    "A product with its category and measures. The export misspells two column names.",
    (
        Field("product_id"),
        Field("product_category_name", as_trimmed),
        Field("product_name_lenght", as_integer, renamed="product_name_length"),
        Field(
            "product_description_lenght",
            as_integer,
            renamed="product_description_length",
        ),
        Field("product_photos_qty", as_integer),
        Field("product_weight_g", as_integer),
        Field("product_length_cm", as_integer),
        Field("product_height_cm", as_integer),
        Field("product_width_cm", as_integer),
    ),
    key=("product_id",),
)
SELLERS = Source(
    "sellers",
    "A seller with its address.",
    (
        Field("seller_id"),
        Field("seller_zip_code_prefix", as_integer),
        Field("seller_city", as_trimmed),
        Field("seller_state", as_trimmed),
    ),
    key=("seller_id",),
)
GEOLOCATION = Source(
    "geolocation",
    "A point seen in a zip prefix. Prefixes have many points, and some points lie abroad.",
    (
        Field("geolocation_zip_code_prefix", as_integer, renamed="zip_code_prefix"),
        Field("geolocation_lat", as_coordinate, renamed="lat"),
        Field("geolocation_lng", as_coordinate, renamed="lng"),
        Field("geolocation_city", as_trimmed, renamed="city"),
        Field("geolocation_state", as_trimmed, renamed="state"),
    ),
)
CATEGORY_TRANSLATION = Source(
    "category_translation",
    "A category's English name. The file's byte-order mark leaves an underscore before the first column.",
    (
        Field("_product_category_name", as_trimmed, renamed="product_category_name"),
        Field("product_category_name_english", as_trimmed),
    ),
    key=("product_category_name",),
)

SOURCES = (
    ORDERS,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
    PRODUCTS,
    SELLERS,
    GEOLOCATION,
    CATEGORY_TRANSLATION,
)
