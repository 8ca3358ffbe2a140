"""Tests of each job's edge cases against hand-calculated results. All input rows are synthetic."""

from datetime import UTC, date, datetime

import pytest

from marketstrata.jobs import all_jobs
from tests.support.comparing import assert_same_rows
from tests.support.inputs import write_inputs

PURCHASED = "order_purchase_timestamp"
APPROVED = "order_approved_at"
SHIPPED = "order_delivered_carrier_date"
DELIVERED = "order_delivered_customer_date"
ESTIMATED_DELIVERY_COLUMN = "order_estimated_delivery_date"


def table(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


def people(*customer_ids):
    return table(
        "customer_id customer_unique_id",
        *((customer_id, customer_id[0]) for customer_id in customer_ids),
    )


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: all_jobs()[job_name](
        spark, write_inputs(tmp_path / job_name, **tables)
    )


def test_status_history_merges_only_consecutive_equal_statuses_across_hours(run):
    def at(hour, minute=0):
        return datetime(2018, 1, 1, hour, minute, tzinfo=UTC)

    updates = [
        (5, "a", at(9, 59)),
        (1, " a ", at(10, 1)),
        (2, "lost", at(11)),
        (3, None, at(11)),
        (4, "a", at(12)),
    ]
    feed = table(
        "order_id update_id order_status updated_at",
        *(("o", *row) for row in updates),
        (None, 6, "a", at(1)),
    )
    assert_same_rows(
        run("order_status_history", raw_order_updates=feed),
        [
            ("o", 1, "a", at(9, 59), at(11), False),
            ("o", 2, None, at(11), at(12), False),
            ("o", 3, "a", at(12), None, True),
        ],
    )


def test_order_is_overdue_from_day_after_estimate_until_delivery_date(run):
    orders = table(
        f"{PURCHASED} {ESTIMATED_DELIVERY_COLUMN} {DELIVERED} order_status",
        ("2018-01-01", "2018-01-02", "2018-01-04 23:00"),
        ("2018-01-02 12:00", None, "2018-01-02 08:00"),
        ("2018-01-02", None, "2018-01-01"),
        ("2018-01-04", "2018-01-01"),
        ("2018-01-09", None, None, "canceled"),
    )
    expected = [(1, 0, 1, 0), (1, 1, 1, 0), (0, 0, 1, 1), (1, 1, 1, 1)]
    assert_same_rows(
        run("open_order_backlog", raw_orders=orders),
        [(date(2018, 1, n), *row) for n, row in enumerate(expected, 1)],
    )


def test_payment_reconciliation_assigns_first_matching_outcome(run):
    items = [
        ("stray", "x", "1"),
        ("unpaid", "x", "1"),
        ("odd", "x", "1"),
        ("even", "2", "1"),
        ("over", "2", "1"),
    ]
    payments = [
        ("bare", "x"),
        ("odd", "0"),
        ("even", "1.5"),
        ("even", "1.5"),
        ("over", "4"),
        ("under", "3"),
    ]
    reconciled_df = run(
        "payment_reconciliation",
        raw_orders=[
            {"order_id": key}
            for key in ("bare", "unpaid", "odd", "even", "even", "over", "under")
        ],
        raw_order_items=table(
            "order_id price freight_value", *items, *[("under", "2", "1")] * 2
        ),
        raw_order_payments=table("order_id payment_value", *payments),
    )
    assert {
        row.order_id: (row.difference, row.outcome) for row in reconciled_df.collect()
    } == {
        "stray": (0, "no_order"),
        "bare": (0, "no_lines"),
        "unpaid": (0, "no_payment"),
        "odd": (0, "unreadable_amount"),
        "even": (0, "matched"),
        "over": (1, "overpaid"),
        "under": (-3, "underpaid"),
    }


def test_timeline_violations_flag_out_of_order_but_not_equal_timestamps(run):
    orders = table(
        f"order_id order_status {PURCHASED} {APPROVED} {SHIPPED} {DELIVERED}",
        ("equal", "delivered", *["2018-01-02"] * 4),
        (
            "backwards",
            None,
            "2018-01-02",
            "2018-01-01 23:30",
            "2018-01-01 22:30",
            "2018-01-01",
        ),
        ("undated", " delivered", "2018-01-02", None, "2018-01-01", "2018-02-30"),
    )
    assert_same_rows(
        run("order_timeline_violations", raw_orders=orders).drop("order_status"),
        [
            ("backwards", "approved_before_purchase", 0.5),
            ("backwards", "shipped_before_approval", 1.0),
            ("backwards", "delivered_before_shipping", 22.5),
            ("backwards", "delivered_before_purchase", 24.0),
            ("backwards", "date_without_delivered", None),
            ("undated", "delivered_without_date", None),
        ],
    )


def test_scorecard_counts_order_once_per_seller_and_customer_row(run):
    scorecard_df = run(
        "seller_scorecard",
        raw_orders=table(
            f"order_id customer_id order_status {PURCHASED} {SHIPPED} {DELIVERED} {ESTIMATED_DELIVERY_COLUMN}",
            (
                "late",
                "twice",
                "delivered",
                "2018-01-01",
                "2018-01-03",
                "2018-01-11",
                "2018-01-10",
            ),
            (
                "prompt",
                "once",
                "shipped",
                "2018-01-01",
                "2018-01-02",
                "2018-01-05",
                "2018-01-10",
            ),
        ),
        raw_customers=people("twice", "twice", "once"),
        raw_order_items=table(
            "seller_id order_id product_id price freight_value shipping_limit_date",
            ("s", "late", "p", "10", "1", "2018-01-02"),
            ("s", "late", "p", "10", "1", "2018-01-03"),
            ("s", "prompt", "q", "50", "1", "2018-01-02"),
            ("t", "unknown", None, "5", "1"),
        ),
        raw_order_reviews=table(
            "order_id review_score", ("late", "1"), ("late", "3"), ("prompt", "5")
        ),
    )
    assert_same_rows(
        scorecard_df,
        [
            ("s", 3, 2, 22, 1, 3, 2 / 3, 8.0, 3.0),
            ("t", 1, 0, 0, 0, 0, None, None, None),
        ],
    )


def test_rolling_late_rate_uses_30_day_window(run):
    rates_df = run(
        "seller_rolling_late_rate",
        raw_orders=table(
            f"order_id {DELIVERED} {ESTIMATED_DELIVERY_COLUMN}",
            ("a", "2018-01-01 00:01", "2018-01-01"),
            ("b", "2018-01-30"),
            ("c", "2018-01-31"),
        ),
        raw_order_items=table(
            "seller_id order_id", *(("s", order_id) for order_id in "aabc")
        ),
    )
    expected = [(1, 1, 1, 1, 1.0), (30, 1, 2, 1, 0.5), (31, 1, 2, 0, 0.0)]
    assert_same_rows(
        rates_df, [("s", date(2018, 1, day), *metrics) for day, *metrics in expected]
    )


def test_complaint_terms_count_once_per_review_ignoring_accents(run):
    reviews = [
        ("1", "Péssimo, PESSIMO!"),
        ("2", "péssimo prazo"),
        ("2", "?!"),
        ("3", "prazo"),
        ("5", "bom prazo"),
    ]
    terms_df = run(
        "complaint_terms",
        raw_order_reviews=table("review_score review_comment_message", *reviews),
    )
    assert_same_rows(
        terms_df,
        [("pessimo", 2, 0, (3 / 4) / (1 / 3)), ("prazo", 1, 1, (2 / 4) / (2 / 3))],
    )


def test_repurchase_requires_distinct_order_and_retention_uses_calendar_months(run):
    tables = {
        "raw_orders": table(
            f"order_id customer_id {PURCHASED} {DELIVERED} {ESTIMATED_DELIVERY_COLUMN}",
            ("o1", "a1", "2017-12-31 23:59", "2018-01-09", "2018-01-05"),
            ("o2", "a2", "2018-01-01"),
            ("o3", "b1", "2017-12-01"),
            ("o3", "b1", "2017-12-01", "2017-12-03"),
            (None, "b1", "2018-03-01"),
        ),
        "raw_customers": people("a1", "a2", "b1", "b1"),
    }
    assert_same_rows(
        run("customer_repurchase_rate", **tables),
        [("all", 2, 1, 0.5), ("late", 1, 1, 1.0), ("on_time", 1, 0, 0.0)],
    )
    expected = [(0, 2, 2, 1.0), (1, 1, 2, 0.5), (3, 1, 2, 0.5)]
    assert_same_rows(
        run("customer_cohort_retention", **tables),
        [(date(2017, 12, 1), *row) for row in expected],
    )


def test_tied_metrics_get_equal_rfm_scores(run):
    purchases = [
        ("a", 1, "1"),
        ("b", 1, "2"),
        ("c", 2, "2"),
        ("d", 3, "2"),
        ("e", 5, "3"),
    ]
    scores_df = run(
        "customer_rfm_scores",
        raw_orders=table(
            f"order_id customer_id order_status {PURCHASED}",
            *((key, key, "delivered", f"2018-01-0{day}") for key, day, _ in purchases),
        ),
        raw_order_items=table(
            "order_id price freight_value",
            *((key, price, "0") for key, _, price in purchases),
        ),
        raw_customers=people(*"abcdee"),
    )
    expected = [
        (4, 1, 1, 1, 1, 1),
        (4, 1, 2, 1, 1, 2),
        (3, 1, 2, 3, 1, 2),
        (2, 1, 2, 4, 1, 2),
        (0, 2, 6, 5, 5, 5),
    ]
    assert_same_rows(
        scores_df, [(key, *metrics) for key, metrics in zip("abcde", expected)]
    )


def test_resolved_customer_takes_all_address_fields_from_latest_purchase(run):
    resolved_df = run(
        "resolve_real_customers",
        raw_customers=table(
            "customer_unique_id customer_id customer_zip_code_prefix customer_city",
            *[
                ("a", "a0", "1", "idle"),
                ("a", "a1", "01", "old"),
                ("a", "a2", None, "new"),
                ("a", "a3", "3", "tied"),
            ],
            *[
                ("b", None, "1", "nameless"),
                ("b", "b1", "2", None),
                ("b", "b1", "2", "named"),
            ],
        ),
        raw_orders=table(
            f"order_id customer_id {PURCHASED}",
            ("o1", "a1", "2018-01-01"),
            ("o2", "a2", "2018-02-01"),
            ("o2", "a3", "2018-02-01"),
        ),
    )
    assert_same_rows(
        resolved_df.drop("customer_state", "customer_lat", "customer_lng"),
        [
            ("a", 4, 2, 2, datetime(2018, 1, 1), datetime(2018, 2, 1), None, "new"),
            ("b", 1, 2, 0, None, None, 2, "named"),
        ],
    )


def test_address_mismatches_report_first_problem_after_normalizing_text(run):
    addresses = [
        ("fine", "1", "SAO-JOAO", "vq"),
        ("open", "1", None, None),
        ("bad", "x", "", ""),
        ("new", "2", "", ""),
    ]
    mismatches_df = run(
        "customer_address_mismatches",
        raw_customers=table(
            "customer_id customer_zip_code_prefix customer_city customer_state",
            *addresses,
            ("both", "1", "x", "x"),
            ("blank", "1", "", "VQ"),
        ),
        raw_geolocation=table(
            "geolocation_zip_code_prefix geolocation_lat geolocation_lng geolocation_city geolocation_state",
            ("00001", "-20", "-50", "São João", "VQ"),
        ),
    )
    problems = dict(mismatches_df.select("customer_id", "problem").collect())
    assert problems == {
        "bad": "bad_zip",
        "new": "unknown_zip",
        "both": "other_state",
        "blank": "other_city",
    }


def test_top_ten_breaks_ties_by_ascending_key(run):
    keys = [*"kjihgfedcbZ", "k", None]
    tables = {
        "raw_order_items": table(
            "order_id product_id price freight_value",
            *((key, key, "1", "0") for key in keys),
        ),
        "raw_orders": table(
            "order_id order_status", *((key, "delivered") for key in keys)
        ),
        "raw_order_payments": [{"order_id": key} for key in (*keys, None)],
    }
    top_ten = [
        (position, key, 1 + (key == "k"))
        for position, key in enumerate("kZbcdefghi", 1)
    ]
    duplicates = [("payments_per_order", 1, "k", 2), ("payments_per_order", 2, None, 2)]
    assert_same_rows(
        run("profile_top_repeated_keys", **tables),
        [("lines_per_order", *row) for row in top_ten] + duplicates,
    )
    assert_same_rows(
        run("top_products_per_category", **tables),
        [("unknown", *row, row[-1]) for row in top_ten],
    )


def test_profiles_do_not_normalize_raw_strings(run):
    values = [("b", "10"), ("b", "9.5"), ("a", " 2 "), (None, "n/d"), ("  ", None)]
    payments = table("payment_type payment_installments", *values)
    profile_df = (
        run("profile_completeness", raw_order_payments=payments)
        .filter("max_length > 0")
        .drop("table_name")
    )
    assert_same_rows(
        profile_df,
        [
            ("payment_type", 5, 1, 1, 0, 3, 2),
            ("payment_installments", 5, 1, 0, 1, 4, 3),
        ],
    )
    ranked_rows = (
        run("profile_payment_values", raw_order_payments=payments)
        .orderBy("column_name", "position")
        .collect()
    )
    assert [row.raw_value for row in ranked_rows] == [
        " 2 ",
        "10",
        "9.5",
        "n/d",
        None,
        "b",
        "  ",
        "a",
        None,
    ]
    unparseable_df = run("profile_unreadable_values", raw_order_payments=payments)
    assert_same_rows(
        unparseable_df, [("raw_order_payments", "payment_installments", "n/d", 1)]
    )


def test_only_null_counts_as_missing_and_translation_requires_exact_match(run):
    orders = table(
        f"order_status {APPROVED} {SHIPPED}",
        ("a ", "", "n/d"),
        (None,),
        ("b", "2018-01-01"),
        ("b",),
    )
    assert_same_rows(
        run("profile_missing_dates_by_status", raw_orders=orders),
        [("b", 2, 1, 2, 2, 1), ("a ", 1, 0, 0, 1, 2), (None, 1, 1, 1, 1, 3)],
    )
    untranslated_df = run(
        "profile_untranslated_categories",
        raw_products=[
            {"product_category_name": name}
            for name in ("cestos", "Cestos", "", "", None)
        ],
        raw_category_translation=[
            {"_product_category_name": name} for name in ("cestos", None)
        ],
    )
    assert_same_rows(untranslated_df, [("", 2), ("Cestos", 1)])


def test_data_quality_failures_include_duplicates_introduced_by_model_build(run):
    tables = {
        "raw_customers": people("c", "c"),
        "raw_orders": table(
            "order_id customer_id", ("o", "c"), (None, "c"), ("o2", "c ")
        ),
        "raw_products": [{"product_id": "p"}],
        "raw_sellers": [{"seller_id": "s"}],
        "raw_order_items": table(
            "order_id order_item_id product_id seller_id",
            ("o", "1", "p", "s"),
            ("o", "01", "p", "s"),
            *[("x", None, "p", "s")] * 2,
        ),
    }
    assert_same_rows(
        run("repeated_keys", **tables),
        [("dim_customers", "c", 2), ("fct_orders", "o", 2)],
    )
    assert_same_rows(run("repeated_order_lines", **tables), [("x", None, 2)])
    assert_same_rows(
        run("orphaned_keys", **tables),
        [
            ("fct_order_items", "order_id", "fct_orders", "x", 2),
            ("fct_orders", "customer_id", "dim_customers", "c ", 1),
        ],
    )
    missing_df = run("rows_with_missing_values", **tables).select(
        "model", "column_name"
    )
    assert_same_rows(
        missing_df,
        [("fct_order_items", "order_item_id"), ("fct_orders", "order_id")] * 2,
    )
