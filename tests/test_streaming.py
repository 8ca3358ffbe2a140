"""Check that each streaming job matches the batch result despite out-of-order input and two injected failures."""

import random
import time
from collections import Counter
from datetime import datetime, timedelta
from types import SimpleNamespace

import pytest

from marketstrata.jobs import all_jobs
from marketstrata.session import temporary_settings
from marketstrata.sources.declarations import SOURCES
from marketstrata.sources.inputs import read_input_stream
from marketstrata.storage import files, scratch
from marketstrata.storage.warehouse import AUDIT, LAYERS, RAW, STAGING
from marketstrata.streaming.files import stream_load_raw_files
from marketstrata.streaming.orders import count_daily_orders
from marketstrata.streaming.reviews import (
    alert_on_low_reviews,
    stream_deduplicate_reviews,
    stream_low_review_alerts,
)
from marketstrata.streaming.runner import (
    STATE_PARTITIONS_CONF,
    Streams,
    get_state_partition_count,
)
from tests.support import plain_csv
from tests.support.comparing import assert_same_rows, expected, to_sorted_rows
from tests.support.failures import stopping_at
from tests.support.inputs import (
    append_feed_file,
    make_file_record,
    write_landing_folder,
)
from tests.support.odd_marketplace import EDGE_CASE_FILES, generate_edge_case_tables


@pytest.fixture
def run_with_stops(spark, tmp_path, warehouse):
    """Run a job on three input batches, failing before the first is published and after the second is published."""

    def run(job_name, table_name, *feeds):
        job = all_jobs()[job_name]
        tables = generate_edge_case_tables()
        shuffled_feeds = {
            feed: random.Random(2).sample(tables[feed], len(tables[feed]))
            for feed in feeds
        }
        for static_table in tables.keys() - feeds:
            append_feed_file(tmp_path, static_table, tables[static_table])

        def append_batch_and_run(batch_index):
            for feed, rows in shuffled_feeds.items():
                append_feed_file(tmp_path, feed, rows[batch_index::3])
            return job(spark, str(tmp_path), warehouse)

        with stopping_at(table_name):
            append_batch_and_run(0)
        with stopping_at(table_name, publication=2, after=True):
            append_batch_and_run(1)
        result_df = append_batch_and_run(2)
        assert_same_rows(result_df, expected(tmp_path, job_name))
        assert not spark.streams.active
        published_name = (
            "live_delivery_satisfaction"
            if job_name == "stream_delivery_satisfaction"
            else table_name
        )
        (layer,) = (
            layer for layer in LAYERS if warehouse.is_published(layer, published_name)
        )
        assert_same_rows(
            warehouse.read(layer, published_name).select(result_df.columns), result_df
        )
        return result_df

    return run


def test_daily_orders_count_or_reject_each_row_exactly_once(run_with_stops, warehouse):
    daily_df = run_with_stops("stream_daily_orders", "daily_orders", "raw_orders")
    rejected_counts = Counter(
        row.problem
        for row in warehouse.table(AUDIT, "uncounted_orders").read().collect()
    )
    assert rejected_counts.keys() == {"too_late", "no_purchase_time"}
    assert rejected_counts.total() + sum(
        day.orders for day in daily_df.collect()
    ) == len(generate_edge_case_tables()["raw_orders"])


def test_order_progress(run_with_stops):
    run_with_stops("stream_order_progress", "order_progress", "raw_order_updates")


def test_review_deduplication_is_idempotent_on_full_replay(
    spark, run_with_stops, tmp_path, warehouse
):
    deduplicated_df = run_with_stops(
        "stream_deduplicate_reviews", "unique_reviews", "raw_order_reviews"
    )
    append_feed_file(
        tmp_path, "raw_order_reviews", generate_edge_case_tables()["raw_order_reviews"]
    )
    assert_same_rows(
        stream_deduplicate_reviews(spark, str(tmp_path), warehouse), deduplicated_df
    )


def test_ledger_row_counts_match_raw_tables(run_with_stops, warehouse):
    ledger_df = run_with_stops("stream_load_raw_files", "file_ledger", "csv_files")
    rows_per_file = Counter(
        row["_source_file"]
        for source in SOURCES
        for row in warehouse.table(RAW, source.raw_table).read().collect()
    )
    assert rows_per_file == Counter(
        dict(ledger_df.select("file_path", "rows_loaded").collect())
    )


def test_file_stream_records_every_file_in_ledger_and_cleans_up_scratch(
    spark, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda session: str(tmp_path))
    landing_files = [*EDGE_CASE_FILES, make_file_record(1, "_notes.txt", "hello")]
    landing_files.append(
        {**landing_files[0], "file_path": "drop [4] {a,b}* 100%/sellers_dataset.csv"}
    )
    with temporary_settings(spark, {"spark.sql.sources.binaryFile.maxLength": "40"}):
        ledger_df = stream_load_raw_files(
            spark, write_landing_folder(tmp_path / "in [box]", landing_files), warehouse
        )
    parsed_files = {
        file["file_path"]: plain_csv.read_file(file) for file in landing_files
    }
    assert_same_rows(
        ledger_df.drop("table_name"),
        [(path, status, len(rows)) for path, (status, rows) in parsed_files.items()],
    )
    assert files.list_dir(spark, tmp_path / "marketstrata") == []


def test_stream_fails_when_existing_table_has_no_checkpoint(spark, odd_dir, warehouse):
    warehouse.table(STAGING, "unique_reviews").append(spark.range(1), position=3)
    with pytest.raises(FileNotFoundError, match="checkpoints/unique_reviews"):
        stream_deduplicate_reviews(spark, odd_dir, warehouse)


def test_running_stream_updates_table_without_leaking_session_config(
    spark, tmp_path, warehouse
):
    order = {"order_purchase_timestamp": "2018-05-30 10:00:00"}
    original_conf = spark.conf.getAll
    append_feed_file(tmp_path, "raw_orders", [order])
    runner = Streams(warehouse, interval="200 milliseconds")
    daily_table = count_daily_orders(
        runner, read_input_stream(spark, tmp_path, "raw_orders")
    )

    def wait_for_order_counts(batch_id):
        deadline = time.monotonic() + 60
        while not daily_table.has_applied(batch_id) and time.monotonic() < deadline:
            time.sleep(0.1)
        return to_sorted_rows(daily_table.read().select("orders"))

    try:
        assert wait_for_order_counts(0) == [(1,)]
        append_feed_file(tmp_path, "raw_orders", [order, order])
        assert wait_for_order_counts(1) == [(3,)]
    finally:
        runner.stop()
    assert not any(
        "stateStore" in key for key in spark.conf.getAll.keys() - original_conf.keys()
    )


def test_state_partition_count_is_based_on_max_cluster_size():
    def get_partition_count(master, settings):
        return get_state_partition_count(
            SimpleNamespace(
                conf=settings,
                sparkContext=SimpleNamespace(master=master, defaultParallelism=2),
            )
        )

    assert (get_partition_count("local[2]", {}), get_partition_count("yarn", {})) == (
        2,
        1024,
    )
    assert (
        get_partition_count(
            "yarn",
            {
                "spark.dynamicAllocation.maxExecutors": "1000",
                "spark.executor.cores": "4",
            },
        )
        == 4000
    )
    assert (
        get_partition_count(
            "yarn", {STATE_PARTITIONS_CONF: "7", "spark.sql.shuffle.partitions": "9"}
        )
        == 7
    )


def test_alerts_for_skewed_order_id_are_spread_across_tasks(spark, tmp_path, warehouse):
    append_feed_file(
        tmp_path,
        "raw_orders",
        [{"order_id": "o", "order_delivered_customer_date": "2018-01-01"}] * 100,
    )
    append_feed_file(
        tmp_path,
        "raw_order_reviews",
        [
            {
                "order_id": "o",
                "review_score": "1",
                "review_answer_timestamp": "2018-01-02",
            }
        ]
        * 100,
    )
    alerts_df = stream_low_review_alerts(spark, str(tmp_path), warehouse)
    rows_per_file = [
        count for _, count in alerts_df.groupBy("_metadata.file_name").count().collect()
    ]
    assert sum(rows_per_file) == 100 * 100 and len(rows_per_file) > 2


def delivery(order_id, delivered_at):
    return {"order_id": order_id, "order_delivered_customer_date": delivered_at}


def make_low_score_review(order_id, answered_at):
    return {
        "order_id": order_id,
        "review_score": "1",
        "review_answer_timestamp": answered_at,
    }


def test_alert_join_state_holds_each_delivery_twice_and_each_low_review_once_per_salt(
    spark, tmp_path, warehouse
):
    append_feed_file(
        tmp_path, "raw_orders", [delivery(f"o{i}", "2018-01-01") for i in range(50)]
    )
    append_feed_file(
        tmp_path, "raw_orders", [delivery(None, "2018-01-01"), delivery("open", None)]
    )
    append_feed_file(
        tmp_path,
        "raw_order_reviews",
        [make_low_score_review(f"o{i}", "2018-01-02") for i in range(3)],
    )
    runner = Streams(warehouse, interval="200 milliseconds")
    alert_on_low_reviews(
        runner,
        *(
            read_input_stream(spark, tmp_path, feed)
            for feed in ("raw_orders", "raw_order_reviews")
        ),
    )
    try:
        (query,) = spark.streams.active
        query.processAllAvailable()
    finally:
        runner.stop()
    assert query.lastProgress.stateOperators[0].numRowsTotal == 50 * 2 + 3 * 4


def test_alert_window_is_exactly_one_week_from_any_day_and_duplicates_fan_out(
    spark, tmp_path, warehouse
):
    week = timedelta(days=7)
    second = timedelta(seconds=1)
    delivery_times = [
        datetime(1969, 12, 24) + timedelta(days=day) - offset * second
        for day in range(16)
        for offset in (0, 1)
    ]
    invalid_rows = [(None, "2018-01-01"), ("", None), ("", "soon")]
    duplicate_row = ("", "2018-01-01")
    reviews = [
        (str(ts), str(ts + delay))
        for ts in delivery_times
        for delay in (-second, 0 * second, week, week + second)
    ]
    orders = [(str(ts), str(ts)) for ts in delivery_times]
    append_feed_file(
        tmp_path,
        "raw_orders",
        [delivery(*row) for row in [*orders, *invalid_rows, *[duplicate_row] * 2]],
    )
    append_feed_file(
        tmp_path,
        "raw_order_reviews",
        [
            make_low_score_review(*row)
            for row in [*reviews, *invalid_rows, *[duplicate_row] * 3]
        ],
    )
    expected_rows = [
        (str(ts), None, 1, ts, answered_at, 0)
        for ts in delivery_times
        for answered_at in (ts, ts + week)
    ]
    expected_rows += [("", None, 1, datetime(2018, 1, 1), datetime(2018, 1, 1), 0)] * 6
    assert_same_rows(
        stream_low_review_alerts(spark, str(tmp_path), warehouse), expected_rows
    )
