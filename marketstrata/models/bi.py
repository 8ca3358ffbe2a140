"""The BI layer: the three views that dashboards read instead of the star schema.

Review scores are averaged per order first, so each order has the same weight regardless of its
review count. Queries reference their inputs through ``{model}`` placeholders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketstrata.functions.orders import DELIVERY_STATUS_SQL, PURCHASED_AT
from marketstrata.operators.joins import SKEW_SPLIT_HINT

# Aggregation-only variant of the base view, with duplicate customer rows collapsed into a ``copies`` count.
COUNTED_ORDERS = "bi_orders_counted"

# Customer ids with more rows than this are salted, spreading their orders over at least this many buckets.
_CUSTOMER_SKEW_THRESHOLD = 64

_ORDER_COLUMNS = f"""
    order_id, order_status, customer_state, customer_city,
    CAST(trunc(CAST({PURCHASED_AT} AS DATE), 'month') AS TIMESTAMP_NTZ) AS purchase_month,
    order_value, is_late_delivery, avg_review_score
"""
_MEAN_SCORE_SQL = "sum(avg_review_score * copies) / sum(copies) FILTER (WHERE avg_review_score IS NOT NULL)"

ORDERS_QUERY = f"SELECT {_ORDER_COLUMNS} FROM {{fct_orders}} LEFT JOIN {{dim_customers}} USING (customer_id)"

_SKEWED_IDS_QUERY = f"""
    SELECT customer_id, greatest({_CUSTOMER_SKEW_THRESHOLD}, int(sqrt(count(*)))) AS salts
    FROM {{dim_customers}} GROUP BY customer_id HAVING count(customer_id) > {_CUSTOMER_SKEW_THRESHOLD}
"""
_SALTED_ORDERS_QUERY = f"""
    WITH crowded AS ({_SKEWED_IDS_QUERY}), orders AS (
        SELECT *, pmod(hash(order_id, customer_unique_id, {PURCHASED_AT}), coalesce(salts, 1)) AS salt
        FROM {{fct_orders}} LEFT JOIN crowded USING (customer_id)
    ), customers AS (
        SELECT customer_id, customer_state, customer_city, explode(sequence(0, coalesce(salts, 1) - 1)) AS salt
        FROM {{dim_customers}} LEFT JOIN crowded USING (customer_id)
    )
    SELECT /*+ MERGE(customers) */ {_ORDER_COLUMNS} FROM orders LEFT JOIN customers USING (customer_id, salt)
"""


def build_orders_query(dim_customers: DataFrame) -> str:
    """Build the base view's query, using the equivalent but costlier salted join only if a customer id is skewed."""
    skewed_ids = dim_customers.sparkSession.sql(
        _SKEWED_IDS_QUERY, dim_customers=dim_customers
    )
    return ORDERS_QUERY if skewed_ids.isEmpty() else _SALTED_ORDERS_QUERY


def build_counted_orders_query(
    weight_sql: str = "1",
    columns: str = _ORDER_COLUMNS,
    address: str = "customer_state, customer_city",
) -> str:
    """Build a query that joins orders, weighted by ``weight_sql``, to the customer's ``address`` columns.

    Customers are pre-aggregated so that duplicate rows do not fan out the join.
    """
    return f"""
        SELECT {columns}, {weight_sql} * coalesce(customer_rows, 1) AS copies
        FROM {{fct_orders}} LEFT JOIN (
            SELECT {SKEW_SPLIT_HINT} customer_id, {address}, count(*) AS customer_rows FROM {{dim_customers}} GROUP BY ALL
        ) AS addresses USING (customer_id)
    """


def build_delivery_satisfaction_query(weight_sql: str = "1") -> str:
    """Build the query for order count and mean score per delivery status, weighting fact rows by ``weight_sql``."""
    return f"""
        SELECT {DELIVERY_STATUS_SQL} AS delivery_status,
               sum(if(order_id IS NULL, 0, copies)) AS total_orders, {_MEAN_SCORE_SQL} AS avg_review_score
        FROM (SELECT order_id, is_late_delivery, avg_review_score, {weight_sql} AS copies FROM {{fct_orders}})
        GROUP BY is_late_delivery
    """


def build_reviews_by_state_query(weight_sql: str = "1") -> str:
    """Build the query for order count and mean score per customer state, weighting fact rows by ``weight_sql``."""
    return f"""
        SELECT customer_state, sum(copies) AS total_orders, {_MEAN_SCORE_SQL} AS avg_review_score
        FROM ({build_counted_orders_query(weight_sql, "customer_state, avg_review_score", address="customer_state")})
        GROUP BY customer_state
    """


def _row_weight_sql(fct_orders: DataFrame) -> str:
    return "copies" if "copies" in fct_orders.columns else "1"


def bi_orders(
    fct_orders: DataFrame, dim_customers: DataFrame, counted: bool = False
) -> DataFrame:
    """Return orders with the customer's address and the purchase month, ready for aggregation.

    If ``counted``, an extra ``copies`` column holds the number of rows that each output row represents.
    """
    query = (
        build_counted_orders_query(_row_weight_sql(fct_orders))
        if counted
        else build_orders_query(dim_customers)
    )
    return fct_orders.sparkSession.sql(
        query, fct_orders=fct_orders, dim_customers=dim_customers
    )


def bi_delivery_satisfaction(fct_orders: DataFrame) -> DataFrame:
    """Return the order count and mean review score for late, on-time and undelivered orders."""
    return fct_orders.sparkSession.sql(
        build_delivery_satisfaction_query(_row_weight_sql(fct_orders)),
        fct_orders=fct_orders,
    )


def bi_reviews_by_state(fct_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Return the order count and mean review score per customer state. Null states form their own group."""
    query = build_reviews_by_state_query(_row_weight_sql(fct_orders))
    return fct_orders.sparkSession.sql(
        query, fct_orders=fct_orders, dim_customers=dim_customers
    )
