"""Business rules for order outcomes, as column expressions over the staged orders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketstrata.functions.times import calendar_days_between

PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
SHIPPED_AT = "order_delivered_carrier_date"
DELIVERED = "order_delivered_customer_date"
ESTIMATED_DELIVERY_AT = "order_estimated_delivery_date"

# Dashboard labels for the three values of the late flag.
DELIVERY_STATUS_SQL = "CASE is_late_delivery WHEN 1 THEN 'late' WHEN 0 THEN 'on_time' ELSE 'not_delivered' END"


def is_delivered() -> Column:
    """Return whether the order has the 'delivered' status and therefore counts towards revenue."""
    return F.col("order_status") == "delivered"


def late_flag() -> Column:
    """Return 1 if the order was delivered after the estimate, 0 if on time, or null if it is undelivered.

    Compares full timestamps, so a delivery during the estimated day is late. Deliveries with no estimate are on time.
    """
    delivered_at = F.col(DELIVERED)
    return F.when(
        delivered_at.isNotNull(),
        (delivered_at > F.col(ESTIMATED_DELIVERY_AT)).eqNullSafe(True).cast("int"),
    )


def delivery_days() -> Column:
    """Return the calendar days from purchase to delivery, or null if either timestamp is null."""
    return calendar_days_between(PURCHASED_AT, DELIVERED)


def delivery_status() -> Column:
    """Map ``is_late_delivery`` to its status label."""
    return F.expr(DELIVERY_STATUS_SQL)
