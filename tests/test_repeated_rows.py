"""Tests on heavily duplicated rows, where join fan-out must be counted because it is too large to materialize."""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest

from marketstrata.analytics import customers, dashboard, logistics, payments, products
from marketstrata.jobs import all_jobs
from marketstrata.plans import build, single_models
from marketstrata.quality import validation
from tests.support.comparing import expected
from tests.support.inputs import LOADED_AT, write_inputs

COPIES = 200_000

ROWS = {
    "raw_orders": {
        "order_id": "o",
        "customer_id": "c",
        "order_status": "delivered",
        "order_purchase_timestamp": "2018-01-01",
    },
    "raw_customers": {
        "customer_id": "c",
        "customer_unique_id": "u",
        "customer_state": "VQ",
    },
    "raw_order_items": {
        "order_id": "o",
        "product_id": "p",
        "seller_id": "s",
        "price": "1.50",
        "freight_value": "0.5",
    },
    "raw_order_payments": {"order_id": "o", "payment_value": "2"},
    "raw_products": {"product_id": "p"},
    "raw_sellers": {"seller_id": "s"},
}


def write_duplicated_inputs(input_dir, *tables):
    return write_inputs(
        input_dir,
        **{
            name: [row] * (COPIES if name in tables else 1)
            for name, row in ROWS.items()
        },
    )


def test_dashboard_and_validation_handle_heavily_duplicated_customer(spark, tmp_path):
    input_dir = write_duplicated_inputs(tmp_path, "raw_customers")
    row_count = COPIES**2
    assert dashboard.kpi_headline(spark, input_dir).first() == (
        row_count,
        row_count,
        2 * row_count,
        2.0,
        None,
        None,
    )
    assert single_models.bi_reviews_by_state(spark, input_dir).first() == (
        "VQ",
        row_count,
        None,
    )
    assert dashboard.approx_order_value_percentiles(spark, input_dir).first() == (
        "VQ",
        row_count,
        2,
        2,
        2,
    )
    assert (
        "bi_orders_rows",
        COPIES,
        row_count,
        False,
    ) in validation.validate_bi_totals(spark, input_dir).collect()
    assert ("bi_orders", "bi", "view", row_count) in build.build_all_models(
        spark, input_dir
    ).collect()


# Maps each job that only aggregates the order fact table to a value that its result must contain.
EXPECTED_TOTALS = {
    "approx_order_value_percentiles": COPIES**3,
    "category_satisfaction": COPIES**2,
    "customer_cohort_retention": COPIES // 2,
    "customer_repurchase_rate": COPIES // 2,
    "customer_rfm_scores": 2 * COPIES,
    "kpi_restatements": COPIES**3,
    "late_delivery_causes": COPIES**2,
    "orphaned_keys": "unlisted",
    "recommend_products": "unlisted",
    "repeated_keys": COPIES**2,
    "resolve_real_customers": "u0",
    "review_score_by_delay": COPIES**2,
    "review_weighting_comparison": COPIES**2,
    "run_core_tests": 1,
    "run_custom_tests": 0,
    "stream_delivery_satisfaction": COPIES**2,
    "validate_bi_orders": COPIES**3,
    "validate_bi_totals": COPIES**3 + 1,
    "validate_row_parity": COPIES**2 + 1,
}


def test_reports_handle_customer_id_shared_by_many_orders_and_customers(
    spark, tmp_path
):
    late_delivery = {
        "order_estimated_delivery_date": "2018-01-05",
        "order_delivered_customer_date": "2018-01-09",
    }
    other_order = {
        "order_id": "o2",
        "customer_id": "c2",
        "_loaded_at": LOADED_AT + timedelta(days=100),
    }
    input_dir = write_inputs(
        tmp_path,
        raw_orders=[ROWS["raw_orders"] | late_delivery] * COPIES
        + [other_order | {"order_purchase_timestamp": "2018-02-01"}],
        raw_customers=[
            *(
                ROWS["raw_customers"] | {"customer_unique_id": f"u{i // 2}"}
                for i in range(COPIES)
            ),
            other_order | {"customer_unique_id": "other"},
        ],
        raw_order_items=[
            ROWS["raw_order_items"],
            other_order | {"product_id": "unlisted"},
        ],
        raw_order_reviews=[{"order_id": "o", "review_score": "2"}],
        raw_products=[{"product_id": "p", "product_category_name": "cestos"}],
        raw_category_translation=[
            {
                "_product_category_name": "cestos",
                "product_category_name_english": "baskets",
            }
        ],
    )
    jobs = all_jobs()

    def has_expected_value(name):
        return any(
            EXPECTED_TOTALS[name] in column.to_pylist()
            for column in jobs[name](spark, input_dir).toArrow().columns
        )

    with ThreadPoolExecutor(max_workers=4) as pool:
        assert dict(
            zip(EXPECTED_TOTALS, pool.map(has_expected_value, EXPECTED_TOTALS))
        ) == dict.fromkeys(EXPECTED_TOTALS, True)


@pytest.mark.parametrize(
    ("job", "other_table", "count"),
    [
        (customers.approx_active_customers, "raw_customers", "orders"),
        (logistics.shipping_lane_performance, "raw_sellers", "lines"),
        (payments.payment_mix_by_month, "raw_order_payments", "payments"),
        (products.category_monthly_revenue, "raw_order_items", "lines"),
    ],
)
def test_reports_count_fanout_when_orders_and_joined_table_have_duplicates(
    spark, tmp_path, job, other_table, count
):
    assert (
        job(
            spark, write_duplicated_inputs(tmp_path, "raw_orders", other_table)
        ).first()[count]
        == COPIES**2
    )
