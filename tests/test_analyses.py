"""Boundary tests for the business rules in the analyses and consistency checks."""

from datetime import date, datetime
from decimal import Decimal

from marketstrata.analytics import promises
from marketstrata.functions.orders import (
    DELIVERED,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    SHIPPED_AT,
)
from marketstrata.operators.frames import create_literal_df
from marketstrata.quality import consistency
from tests.support.comparing import to_sorted_rows
from tests.support.inputs import write_inputs


def order(order_id, shipped_day, delivered_day, estimated_day=10):
    days_by_column = {
        PURCHASED_AT: 1,
        SHIPPED_AT: shipped_day,
        DELIVERED: delivered_day,
        ESTIMATED_DELIVERY_AT: estimated_day,
    }
    timestamps = {
        column: str(datetime(2018, 3, day))
        for column, day in days_by_column.items()
        if day
    }
    return {"order_id": order_id, "customer_id": "c", **timestamps}


def test_seller_is_sole_cause_only_if_shipping_delay_covers_delivery_delay(
    spark, tmp_path
):
    orders = [
        order("a", 4, 12),
        order("b", 5, 12),
        order("c", 6, 12),
        order("d", None, 12),
        order("e", 9, 10),
    ]
    order_items = [
        {"order_id": order_id, "shipping_limit_date": f"2018-03-0{day}"}
        for order_id in "abcde"
        for day in (2, 4)
    ]
    causes_df = promises.late_delivery_causes(
        spark, write_inputs(tmp_path, raw_orders=orders, raw_order_items=order_items)
    )
    expected_rows = [
        (date(2018, 3, 1), cause, 1, 48.0, None)
        for cause in ("both", "carrier", "seller", "unknown")
    ]
    assert to_sorted_rows(causes_df) == expected_rows


def test_safe_delivery_promise_uses_95th_percentile(spark, tmp_path):
    orders = [order("o", 2, delivered_day) for delivered_day in range(2, 22)]
    data_dir = write_inputs(
        tmp_path,
        raw_orders=orders,
        raw_customers=[{"customer_id": "c", "customer_state": "VQ"}],
    )
    assert to_sorted_rows(promises.delivery_promise_calibration(spark, data_dir)) == [
        ("VQ", 20, 0.55, 9.0, 10, 20)
    ]


def test_price_outliers_use_product_median_with_minimum_sample_size(spark):
    prices = {
        "often": ["9", "9", "9", "27", "27.01", "3", "2.99", "0"],
        "twice": ["1", "100"],
        None: ["1", "1", "100"],
    }
    order_items = [
        ("o", "1", product_id, Decimal(price))
        for product_id in prices
        for price in prices[product_id]
    ]
    schema = (
        "order_id string, order_item_id string, product_id string, price decimal(10,2)"
    )
    outliers_df = consistency.find_price_outliers(
        create_literal_df(spark, order_items, schema)
    )
    problems_by_price = {str(row.price): row.problem for row in outliers_df.collect()}
    assert problems_by_price == {
        "27.01": "too_high",
        "2.99": "too_low",
        "0.00": "not_positive",
    }
