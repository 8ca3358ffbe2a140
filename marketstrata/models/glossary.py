"""Column descriptions for the star schema, shown in the catalog as column comments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType


def _describe_address_columns(entity: str) -> dict[str, str]:
    return {
        f"{entity}_city": f"The city as the {entity} spelt it, without surrounding blanks.",
        f"{entity}_state": f"The {entity}'s state code, without surrounding blanks.",
        f"{entity}_zip_code_prefix": "The first five digits of the zip code, as a number.",
        f"{entity}_lat": "Mean latitude of the zip prefix; null if no point inside the country is known for it.",
        f"{entity}_lng": "Mean longitude of the zip prefix; null if no point inside the country is known for it.",
    }


GLOSSARY = {
    "customer_id": "The buyer of one order. A person gets a new one with every order.",
    "customer_unique_id": "The person behind the customer_id. Count these to count customers.",
    **_describe_address_columns("customer"),
    "seller_id": "The seller.",
    **_describe_address_columns("seller"),
    "product_id": "The product.",
    "product_category_name": "The category in Portuguese; null if the product has none.",
    "product_category_name_english": "The category in English; 'unknown' without a category or a translation.",
    "product_name_length": "Characters in the listing's name.",
    "product_description_length": "Characters in the listing's description.",
    "product_photos_qty": "Photos in the listing.",
    "product_weight_g": "Weight in grams.",
    "product_length_cm": "Length in centimetres.",
    "product_height_cm": "Height in centimetres.",
    "product_width_cm": "Width in centimetres.",
    "order_id": "The order.",
    "order_item_id": "The line's number within its order, as text.",
    "shipping_limit_date": "When the seller had to hand the line to the carrier.",
    "price": "What the unit cost, without freight.",
    "freight_value": "The freight charged for a line, or for all lines of an order.",
    "item_total_value": "Price plus freight; null if either is unknown.",
    "order_status": "How far the order has come. Only 'delivered' orders count as revenue.",
    "order_purchase_timestamp": "When the order was placed, in wall-clock time like all times of an order.",
    "order_approved_at": "When the payment was approved.",
    "order_delivered_carrier_date": "When the carrier took the order over.",
    "order_delivered_customer_date": "When the order reached the customer.",
    "order_estimated_delivery_date": "The start of the day by which delivery was promised.",
    "items_value": "The sum of the lines' known prices.",
    "order_value": "The sum of price and freight over the lines where both are known.",
    "total_items_quantity": "The number of numbered lines.",
    "total_payment_value": "The sum of the payments, which need not equal the order's value.",
    "total_payments_count": "The number of numbered payments.",
    "avg_review_score": "The mean score of the order's reviews; null if it has none.",
    "delivery_days": "Calendar days from purchase to arrival; null until the order has arrived.",
    "is_late_delivery": "1 if the order arrived after the estimate, 0 if it arrived otherwise, null until it has.",
}


def add_column_comments(df: DataFrame) -> DataFrame:
    """Add the glossary description to each column's metadata. The comments persist in written files."""
    fields = [
        StructField(field.name, field.dataType, True, {"comment": GLOSSARY[field.name]})
        for field in df.schema
    ]
    return df.to(StructType(fields))
