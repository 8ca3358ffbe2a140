"""Tests for the ML models: held-out metrics, label leakage and model persistence."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from marketstrata.crosscheck import build_crosscheck_sql
from marketstrata.functions.text import fold_case_and_accents
from marketstrata.learning import (
    categories,
    delivery,
    demand,
    evaluation,
    recommendations,
    review_text,
)
from marketstrata.learning.topics import (
    TOPIC_COUNTS,
    TOPIC_SUMMARY_TABLE,
    complaint_topics,
    discover_complaint_topics,
)
from marketstrata.models.staging import stg_order_reviews
from marketstrata.operators.frames import create_literal_df
from marketstrata.session import temporary_settings
from marketstrata.storage.warehouse import AUDIT, BI
from tests.support.comparing import (
    assert_same_rows,
    connect_duckdb,
    expected,
    to_sorted_rows,
)
from tests.support.inputs import write_inputs
from tests.support.odd_marketplace import generate_edge_case_tables

CUTOFF = datetime(2018, 10, 1)
REVIEWS_WITH_MESSAGE_SQL = "SELECT review_id, order_id, review_score FROM result WHERE review_comment_message <> ''"


def area_under_roc(scores, labels):
    is_positive = np.asarray(labels, bool)
    return (
        pd.Series(scores).rank()[is_positive].mean() - (is_positive.sum() + 1) / 2
    ) / (~is_positive).sum()


def read_quality_metrics(warehouse):
    return dict(
        warehouse.table(AUDIT, evaluation.MODEL_QUALITY_TABLE)
        .read()
        .select("metric", "value")
        .collect()
    )


def is_held_out(timestamp_str):
    return (timestamp_str or "").startswith(("2018-1", "2019"))


def is_held_out_product(row):
    return (row["product_id"] or "").endswith(("0", "1", "2"))


def write_modified_inputs(input_dir, table, predicate, **overrides):
    tables = generate_edge_case_tables()
    modified_rows = [
        {**row, **overrides} if predicate(row) else row for row in tables[table]
    ]
    assert modified_rows != tables[table]
    return write_inputs(input_dir, **{**tables, table: modified_rows})


@pytest.fixture(scope="module")
def outcomes(large_sample_dir):
    return expected(large_sample_dir, "order_outcomes").to_pandas()


def join_outcomes_with_predictions(outcomes, predictions):
    held_out = outcomes[outcomes.order_purchase_timestamp >= CUTOFF].dropna(
        subset="order_id"
    )
    assert sorted(predictions.order_id) == sorted(set(held_out.order_id))
    return held_out.dropna(subset="delivery_days").merge(predictions)


@pytest.mark.parametrize(
    ("job", "most"),
    [(delivery.predict_late_delivery, 1), (delivery.predict_delivery_days, 1000)],
)
def test_delivery_models_ignore_future_events_and_can_be_reloaded(
    spark, odd_dir, tmp_path, warehouse, job, most
):
    predictions_df = job(spark, odd_dir, warehouse)
    assert all(0 <= prediction <= most for _, prediction in predictions_df.collect())
    outcome_overrides = {
        "order_status": "x",
        "order_approved_at": None,
        "order_delivered_customer_date": "2018-09-01",
    }
    modified_dir = write_modified_inputs(
        tmp_path,
        "raw_orders",
        lambda row: is_held_out(row["order_purchase_timestamp"]),
        **outcome_overrides,
    )
    assert_same_rows(job(spark, modified_dir), predictions_df)
    assert_same_rows(job(spark, odd_dir, warehouse, retrain=False), predictions_df)


def test_loading_untrained_model_raises(warehouse):
    with pytest.raises(FileNotFoundError, match="late_delivery"):
        delivery.LatenessModel.latest(warehouse)


def test_review_classifier_meets_auc_threshold(spark, large_sample_dir, warehouse):
    scored_pdf = review_text.classify_review_text(
        spark, large_sample_dir, warehouse
    ).toPandas()
    labelled_pdf = scored_pdf[scored_pdf.review_score.between(1, 5)]
    auc = area_under_roc(
        labelled_pdf.complaint_probability, labelled_pdf.review_score <= 2
    )
    assert auc >= 0.8 and read_quality_metrics(warehouse)[
        "area_under_roc"
    ] == pytest.approx(auc)


def test_review_classifier_ignores_held_out_scores_and_can_be_reloaded(
    spark, odd_dir, tmp_path, warehouse
):
    scored_df = review_text.classify_review_text(spark, odd_dir, warehouse)
    expected_rows = expected(
        odd_dir,
        "stg_order_reviews",
        f"{REVIEWS_WITH_MESSAGE_SQL} AND review_answer_timestamp >= '2018-10-01'",
    )
    assert_same_rows(scored_df.drop("complaint_probability"), expected_rows)

    modified_dir = write_modified_inputs(
        tmp_path,
        "raw_order_reviews",
        lambda row: is_held_out(row["review_answer_timestamp"]),
        review_score="5",
    )
    assert_same_rows(
        review_text.classify_review_text(spark, modified_dir).drop("review_score"),
        scored_df.drop("review_score"),
    )
    assert_same_rows(
        review_text.classify_review_text(spark, odd_dir, warehouse, retrain=False),
        scored_df,
    )


def test_topics_separate_unrelated_complaints_without_dropping_any(spark):
    # These messages are synthetic test data.
    late = [
        "A entrega atrasou muito",
        "entrega atrasou, prazo perdido",
        "O prazo passou e a ENTREGA atrasou",
    ] * 4
    broken = [
        "A tampa quebrou",
        "Peça quebrou e a tampa rachou",
        "a " * 20_000 + "peça rachou, quebrou",
    ] * 3
    rows = [
        (cause, None, 1, text)
        for cause, texts in (("late", late), ("broken", broken))
        for text in texts
    ]
    rows += [
        ("wordless", None, 2, "?!"),
        ("content", None, 5, "A entrega voou"),
        ("silent", None, 1, None),
    ]
    schema = "review_id string, order_id string, review_score int, review_comment_message string"
    topics_df = complaint_topics(create_literal_df(spark, rows, schema), counts=[2])
    topic_sizes_df = topics_df.groupBy("topic_id", "review_id").count()
    assert to_sorted_rows(topic_sizes_df) == [
        (0, "wordless", 1),
        (1, "late", 12),
        (2, "broken", 9),
    ]
    terms_by_topic = dict(topics_df.select("topic_id", "topic_terms").collect())
    assert "atrasou" in terms_by_topic[1] and "quebrou" in terms_by_topic[2]


def test_sample_complaint_causes_map_to_different_topics(spark, large_sample_dir):
    reviews_df = stg_order_reviews(spark, large_sample_dir).withColumn(
        "review_id", fold_case_and_accents("review_comment_message")
    )
    topics_pdf = complaint_topics(reviews_df).toPandas()
    cause_patterns = [
        "quebrou|rachou|entortou",
        "atrasou|demorou",
        "cobranca",
        "ninguem atende",
    ]
    topics_pdf = topics_pdf[
        sum(topics_pdf.review_id.str.contains(pattern) for pattern in cause_patterns)
        == 1
    ]
    distributions = [
        Counter(topics_pdf.topic_id[topics_pdf.review_id.str.contains(pattern)])
        for pattern in cause_patterns
    ]
    for left, right in combinations(distributions, 2):
        assert (left & right).total() < 0.25 * min(left.total(), right.total())
    assert not topics_pdf.topic_terms.str.contains("pronta|testar|encantou").any()


def test_messages_with_only_rare_words_get_a_topic(spark):
    word_expr = "translate(concat('x', id * 1000 + step), '0123456789', 'abcdefghij')"
    message_expr = f"array_join(transform(sequence(0, 999), step -> {word_expr}), ' ') AS review_comment_message"
    reviews_df = spark.range(300).selectExpr(
        "string(id) AS review_id", "'o' AS order_id", "1 AS review_score", message_expr
    )
    assert complaint_topics(reviews_df, counts=[2]).where("topic_id > 0").count() == 300


def test_every_low_score_sample_message_gets_a_topic(spark, sample_dir, warehouse):
    topics_df = discover_complaint_topics(spark, sample_dir, warehouse)
    expected_rows = expected(
        sample_dir,
        "stg_order_reviews",
        f"{REVIEWS_WITH_MESSAGE_SQL} AND review_score IN (1, 2)",
    )
    assert_same_rows(
        topics_df.select("review_id", "order_id", "review_score"), expected_rows
    )
    assert (
        topics_df.where("topic_id > 0")
        .select("topic_id", "topic_terms")
        .distinct()
        .count()
        in TOPIC_COUNTS
    )
    shares = [
        (topic, count / len(expected_rows))
        for topic, count in topics_df.groupBy("topic_id").count().collect()
    ]
    assert_same_rows(
        warehouse.read(BI, TOPIC_SUMMARY_TABLE).select("topic_id", "share"), shares
    )


def test_category_imputation_meets_accuracy_threshold(
    spark, large_sample_dir, warehouse
):
    predictions = categories.impute_product_category(
        spark, large_sample_dir, warehouse
    ).collect()
    is_correct = [
        row.predicted_category == row.product_category_name
        for row in predictions
        if row.product_category_name
    ]
    assert len(is_correct) >= 500 and np.mean(is_correct) >= 0.35
    assert read_quality_metrics(warehouse) == {
        "held_out_rows": len(is_correct),
        "accuracy": pytest.approx(np.mean(is_correct)),
    }


def test_category_imputation_ignores_held_out_labels(spark, odd_dir, tmp_path):
    predictions_df = categories.impute_product_category(spark, odd_dir)
    query = """SELECT product_id, product_category_name FROM result WHERE product_id IS NOT NULL
               AND (ifnull(product_category_name, '') = '' OR product_id[-1] IN ('0', '1', '2'))"""
    assert_same_rows(
        predictions_df.drop("predicted_category"),
        expected(odd_dir, "stg_products", query),
    )
    assert all(row.predicted_category for row in predictions_df.collect())
    modified_dir = write_modified_inputs(
        tmp_path, "raw_products", is_held_out_product, product_category_name="x"
    )
    columns = ("product_id", "predicted_category")
    assert_same_rows(
        categories.impute_product_category(spark, modified_dir).select(*columns),
        predictions_df.select(*columns),
    )


def test_saved_model_predicts_same_categories_in_multiple_passes(
    spark, odd_dir, warehouse, monkeypatch
):
    single_pass_df = categories.impute_product_category(spark, odd_dir, warehouse)
    monkeypatch.setattr(categories, "_CATEGORIES_PER_PASS", 2)
    assert_same_rows(
        categories.impute_product_category(spark, odd_dir, warehouse, retrain=False),
        single_pass_df,
    )


def test_forecast_extrapolates_trend_and_ignores_held_out_days(spark):
    days = pd.date_range(end="2018-09-30", periods=70).date
    history = [("VQ", day, 1000 + 100 * (index // 7)) for index, day in enumerate(days)]
    held_out = [("VQ", date(2018, 10, 1), 9), ("new", date(2018, 10, 2), 9)]
    daily_df = create_literal_df(
        spark, history + held_out, "customer_state string, day date, orders long"
    )
    expected_rows = [
        ("VQ", date(2018, 10, 1 + offset), 2000.0 + 100 * (offset // 7))
        for offset in range(28)
    ]
    assert_same_rows(demand.forecast(daily_df, CUTOFF.date()), expected_rows)


@pytest.mark.parametrize(
    ("weekly", "growth"),
    [([700], 0), ([700, 1400], 0), ([700, 1400, 2100], 700), ([700, 2100, 770], 0)],
)
def test_forecast_applies_trend_only_when_supported_by_history(spark, weekly, growth):
    days = pd.date_range(end="2018-09-30", periods=7 * len(weekly)).date
    history = [("VQ", day, weekly[index // 7] // 7) for index, day in enumerate(days)]
    daily_df = create_literal_df(
        spark, history, "customer_state string, day date, orders long"
    )
    weekly_forecast = np.reshape(
        [
            orders
            for *_, orders in to_sorted_rows(demand.forecast(daily_df, CUTOFF.date()))
        ],
        (4, 7),
    ).sum(axis=1)
    assert np.diff(weekly_forecast) == pytest.approx(growth, abs=1)


def test_forecast_is_zero_when_history_is_a_single_very_old_order(spark):
    daily_df = create_literal_df(
        spark, [("", date(1, 1, 1), 1)], "customer_state string, day date, orders long"
    )
    assert [
        row.forecast_orders
        for row in demand.forecast(daily_df, CUTOFF.date()).collect()
    ] == [0.0] * 28


def split_purchases_by_customer(input_dir):
    train = defaultdict(set)
    held_out = defaultdict(set)
    purchases = connect_duckdb(input_dir).sql(f"""
        SELECT customer_unique_id, product_id, order_purchase_timestamp
        FROM ({build_crosscheck_sql("fct_orders")}) JOIN raw_order_items USING (order_id)
    """)
    for customer, product, purchased_at in purchases.fetchall():
        if None not in (customer, product, purchased_at):
            (train if purchased_at < CUTOFF else held_out)[customer].add(product)
    return train, held_out


def validate_recommendations(recommendations_df, purchased):
    """Return recommendations by customer, asserting each list is as long as possible and has no purchased products."""
    recs_by_customer = defaultdict(list)
    catalogue = set().union(*purchased.values())
    for customer, rank, product in to_sorted_rows(recommendations_df):
        recs_by_customer[customer].append(product)
        assert (
            rank == len(set(recs_by_customer[customer]))
            and product in catalogue
            and product not in purchased[customer]
        )
    assert all(
        len(recs_by_customer[customer]) == min(10, len(catalogue) - len(products))
        for customer, products in purchased.items()
    )
    return recs_by_customer


def make_purchases_df(spark, purchased, get_seller):
    rows = [
        (customer, product, CUTOFF, get_seller(product))
        for customer, products in purchased.items()
        for product in products
    ]
    schema = "customer_unique_id string, product_id int, bought_at timestamp_ntz, seller_id string"
    return create_literal_df(spark, rows, schema)


def test_recommends_remaining_products_when_most_are_already_purchased(spark):
    purchased = {
        "all": set(range(500)),
        "most": set(range(497)),
        "": {3, 499},
        "one": {0},
    }
    purchases_df = make_purchases_df(
        spark, purchased, lambda product: [None, "", "s"][product % 3]
    )
    assert sorted(
        validate_recommendations(recommendations.recommend(purchases_df), purchased)[
            "most"
        ]
    ) == [497, 498, 499]


def test_recommendations_match_brute_force_ranking(spark):
    rng = random.Random(3)
    products_by_seller = {
        "large": range(100),
        "small": range(100, 104),
        None: range(104, 110),
    }
    seller_by_product = {
        product: seller
        for seller, products in products_by_seller.items()
        for product in products
    }
    seller_by_customer = {
        f"person {index}": rng.choice(list(products_by_seller)) for index in range(60)
    }
    purchased = {
        customer: set(
            rng.choices(products_by_seller[seller], k=rng.choice([1, 3, 40, 300]))
        )
        for customer, seller in seller_by_customer.items()
    }
    recs_by_customer = validate_recommendations(
        recommendations.recommend(
            make_purchases_df(spark, purchased, seller_by_product.get)
        ),
        purchased,
    )

    buyer_counts = Counter(
        product for products in purchased.values() for product in products
    )
    for customer, seller in seller_by_customer.items():
        preferred = products_by_seller[seller] if seller else ()
        ranking = sorted(
            buyer_counts,
            key=lambda product: (
                product not in preferred,
                -buyer_counts[product],
                product,
            ),
        )
        assert (
            recs_by_customer[customer]
            == [product for product in ranking if product not in purchased[customer]][
                :10
            ]
        )


def test_recommendation_list_is_full_when_bestsellers_overlap_seller_candidates(spark):
    purchased = {"reader": set(range(8)), "all": set(range(40))}
    purchases_df = make_purchases_df(
        spark, purchased, lambda product: "small" if product < 16 else "large"
    )
    assert validate_recommendations(recommendations.recommend(purchases_df), purchased)[
        "reader"
    ] == list(range(8, 18))


def get_shuffle_partition_sizes(plan):
    """Yield the partition sizes in bytes for each shuffle in an executed plan."""
    if plan.nodeName() == "ShuffleQueryStage":
        yield list(plan.mapStats().get().bytesByPartitionId())
    if plan.nodeName().endswith("QueryStage"):
        yield from get_shuffle_partition_sizes(plan.plan())
    for index in range(plan.children().size()):
        yield from get_shuffle_partition_sizes(plan.children().apply(index))


@pytest.mark.parametrize(
    "sellers", [1, 400], ids=["one seller's chart", "the marketplace's chart"]
)
def test_shuffles_are_not_skewed_when_customers_share_a_ranking(spark, sellers):
    purchases_df = spark.range(0, 20_000, 1, 2).selectExpr(
        "md5(string(id)) AS customer_unique_id",
        "id % 400 AS product_id",
        "TIMESTAMP_NTZ '2018-01-01' AS bought_at",
        f"string(id % {sellers}) AS seller_id",
    )
    shuffle_join_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, shuffle_join_conf):
        recommendations_df = recommendations.recommend(purchases_df)
        assert len(recommendations_df.collect()) == 200_000
    shuffles = list(
        get_shuffle_partition_sizes(
            recommendations_df._jdf.queryExecution().executedPlan().executedPlan()
        )
    )
    assert (
        max(max(sizes) / sum(sizes) for sizes in shuffles if sum(sizes) > 200_000)
        < 0.25
    )
