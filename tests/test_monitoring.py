"""Tests for load monitoring and key profiling, using inputs whose results can be verified by hand."""

from datetime import UTC, date, datetime, timedelta

from marketstrata.operators.frames import create_literal_df
from marketstrata.quality import keys, monitoring
from tests.support.comparing import to_sorted_rows


def make_load_history_df(spark, **rows_per_day):
    first_loaded_at = datetime(2018, 1, 1, 0, 30, tzinfo=UTC)
    loads = [
        (table, first_loaded_at + timedelta(days=day), row_count)
        for table, counts in rows_per_day.items()
        for day, row_count in enumerate(counts)
        if row_count
    ]
    return create_literal_df(
        spark, loads, "table_name string, loaded_at timestamp, row_count long"
    )


def test_source_is_stale_when_lag_exceeds_longest_previous_gap(spark):
    history_df = make_load_history_df(
        spark,
        raw_orders=[1] * 7,
        raw_sellers=[1, 0, 0, 1],
        raw_products=[1, 0, 1],
        raw_geolocation=[9],
    )
    freshness = {
        row.table_name: (row.days_behind, row.is_stale)
        for row in monitoring.check_freshness(history_df).collect()
    }
    assert freshness["raw_orders"] == (0, False)
    assert freshness["raw_sellers"] == (3, False)
    assert freshness["raw_products"] == (4, True)
    assert freshness["raw_geolocation"] == (6, False)
    assert freshness["raw_customers"] == (None, True)


def test_volume_check_flags_missing_truncated_and_duplicate_exports_but_not_noise(
    spark,
):
    history_df = make_load_history_df(
        spark,
        raw_orders=[900, *[100] * 27, 0, 20, 60, 400],
        raw_sellers=[1] * 28 + [0, 5],
    )
    anomalies_df = monitoring.check_daily_volumes(history_df).filter(
        "verdict <> 'usual'"
    )
    assert to_sorted_rows(anomalies_df) == [
        ("raw_orders", date(2018, 1, 29), 0, 100.0, "gap"),
        ("raw_orders", date(2018, 1, 30), 20, 100.0, "gap"),
        ("raw_orders", date(2018, 2, 1), 400, 100.0, "glut"),
    ]


def test_join_fanout_is_computed_without_materializing_the_join(spark):
    left_df = spark.range(1_000_002).selectExpr(
        "CASE id WHEN 0 THEN NULL WHEN 1 THEN 'alone' ELSE 'hot' END AS key"
    )
    right_df = spark.range(1_000_002).selectExpr(
        "CASE id WHEN 0 THEN NULL WHEN 1 THEN 'unused' ELSE 'hot' END AS key"
    )
    fanout = keys.compute_join_fanout(
        {"facts": left_df, "details": right_df}, "key"
    ).first()
    assert (fanout.unmatched_rows, fanout.multiplied_rows, fanout.joined_rows) == (
        2,
        10**6,
        10**12 + 2,
    )


def test_key_conflicts_use_null_safe_value_comparison(spark):
    rows = [("copy", 1, None)] * 2 + [("edit", 1, None), ("edit", 1, "")]
    rows += [("once", 1, "x"), (None, 1, ""), (None, 2, "")]
    conflicts_df = keys.find_key_conflicts(
        create_literal_df(spark, rows, "key string, size int, note string"), ["key"]
    )
    assert to_sorted_rows(conflicts_df) == [("copy", 2, ""), ("edit", 2, "note")]
