"""Tests for stored tables, the warehouse catalog and the shared scratch directory."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from marketstrata.concurrency import run_concurrently, run_with_dependencies
from marketstrata.operators.frames import create_literal_df
from marketstrata.plans.build import register_existing_models
from marketstrata.storage import files, scratch, tables
from marketstrata.storage.tables import StoredTable
from marketstrata.storage.warehouse import BI, CORE, STAGING, Warehouse
from tests.support.comparing import to_sorted_rows


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_literal_df(spark, rows, "key string, value int")


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: StoredTable(spark, str(tmp_path / "table"), ["key"])


def test_replace_overwrites_rows_without_affecting_existing_readers(pairs, reopen):
    reopen().replace(pairs(("a", 1)))
    snapshot_df = reopen().read()
    reopen().replace(pairs(("b", 2)))
    assert (to_sorted_rows(snapshot_df), to_sorted_rows(reopen().read())) == (
        [("a", 1)],
        [("b", 2)],
    )


def test_failed_write_leaves_table_unchanged_and_needs_no_cleanup(spark, pairs, reopen):
    reopen().replace(pairs(("a", 1)), position=1)
    failing_df = spark.range(0, 8, 1, 4).selectExpr(
        "'b' AS key", "int(1 / (id - 7)) AS value"
    )
    with pytest.raises(PySparkException):
        reopen().replace(failing_df, position=2)
    assert (to_sorted_rows(reopen().read()), reopen().position()) == ([("a", 1)], 1)

    reopen().replace(pairs(("c", 3)), position=2)
    assert to_sorted_rows(reopen().read()) == [("c", 3)]
    assert [path[-6:] for path in reopen().unused_parts()] == ["000001", "000002"]


def test_merge_replaces_all_rows_for_matching_keys_and_writes_only_the_batch(
    spark, pairs, reopen
):
    reopen().replace(pairs(("a", 1), ("a", 2), ("b", 3), ("b", 3), (None, 4)))
    reopen().merge(pairs(("a", 5), ("c", 6), (None, 7)))
    reopen().merge(pairs(("c", 8), ("c", 9)))
    assert to_sorted_rows(reopen().read()) == [
        ("a", 5),
        ("b", 3),
        ("b", 3),
        ("c", 8),
        ("c", 9),
        (None, 7),
    ]
    assert spark.read.parquet(reopen().live_parts()[-1].path).count() == 2


def test_repeated_merges_trigger_compaction_and_preserve_position(
    pairs, reopen, monkeypatch
):
    monkeypatch.setattr(tables, "MOST_LIVE_PARTS", 2)
    for batch_id in range(3):
        reopen().merge(pairs(("a", batch_id), (str(batch_id), 0)), position=batch_id)
    assert len(reopen().live_parts()) == 1
    assert to_sorted_rows(reopen().read()) == [("0", 0), ("1", 0), ("2", 0), ("a", 2)]
    assert reopen().has_applied(2) and not reopen().has_applied(3)


def test_merge_key_is_required_for_merging_but_not_for_reading(spark, warehouse, pairs):
    for value in (1, 2):
        warehouse.table(BI, "merged_notes", ["key"]).merge(
            pairs(("a", value)), position=-value
        )
    table = warehouse.table(BI, "merged_notes")
    register_existing_models(warehouse)
    assert (to_sorted_rows(spark.table("merged_notes")), table.position()) == (
        [("a", 2)],
        -2,
    )
    with pytest.raises(ValueError, match="key"):
        table.merge(pairs(("a", 3)))


def test_catalog_and_views_reflect_merges_and_compaction(warehouse, pairs):
    table = warehouse.table(CORE, "edited_notes", ["key"])
    warehouse.replace_table(CORE, table.name, pairs(("a", 1), ("b", 1), (None, 1)))
    warehouse.publish_view(
        BI, "notes", f"SELECT * FROM {warehouse.catalog_name(CORE, table.name)}"
    )
    for operation in (
        lambda: table.merge(pairs(("a", 2), (None, 2)).select("value", "key")),
        table.compact,
    ):
        operation()
        warehouse.publish_table(table)
        assert to_sorted_rows(warehouse.read(CORE, table.name)) == [
            ("a", 2),
            ("b", 1),
            (None, 2),
        ]
        assert to_sorted_rows(warehouse.read(BI, "notes")) == [
            ("a", 2),
            ("b", 1),
            (None, 2),
        ]


@pytest.mark.parametrize(
    ("write", "rows_per_key"), [(StoredTable.merge, 1), (StoredTable.append, 12)]
)
def test_small_batches_are_compacted_without_rewriting_large_base_part(
    spark, pairs, reopen, monkeypatch, write, rows_per_key
):
    monkeypatch.setattr(tables, "MOST_LIVE_PARTS", 3)
    table = reopen()
    table.replace(
        spark.range(5000).selectExpr("md5(string(id)) AS key", "int(id) AS value")
    )
    base_part = table.live_parts()[0]
    for batch_id in range(12):
        write(table, pairs(("a", batch_id), (str(batch_id), 0)), batch_id)
        assert (
            len(table.live_parts()) <= 3
            and len(files.list_dir(spark, table.path)) <= 2 * 6
        )
    assert (table.live_parts()[0], reopen().position()) == (base_part, 11)
    assert reopen().read().count() == 5000 + 12 + rows_per_key
    assert to_sorted_rows(reopen().read().filter("key = 'a'")) == [
        ("a", batch_id) for batch_id in range(12 - rows_per_key, 12)
    ]


def test_process_deletes_only_its_own_superseded_parts(pairs, reopen, monkeypatch):
    reopen().replace(pairs(("from an earlier run", 0)))
    monkeypatch.delitem(tables._MANAGED_PART_FOLDERS, reopen().path)
    for value in range(4):
        reopen().replace(pairs(("a", value)))
    assert [part.number for part in reopen().published_parts()] == [1, 4, 5]
    assert [path[-1] for path in reopen().unused_parts()] == ["1", "4"]


def test_append_with_new_columns_evolves_catalog_schema(warehouse, pairs):
    table = warehouse.table(CORE, "notes")
    table.append(pairs(("a", 1)))
    table.append(pairs(("a", 1)).withColumn("extra", F.lit("x")))
    warehouse.publish_table(table)
    assert to_sorted_rows(warehouse.read(CORE, "notes")) == [
        ("a", 1, "x"),
        ("a", 1, None),
    ]


def test_view_reflects_table_replacements(warehouse, pairs):
    warehouse.replace_table(
        CORE, "notes", pairs(("a", 1)), "It's a table with a \\ in its description."
    )
    warehouse.publish_view(
        BI,
        "keys",
        f"SELECT key FROM {warehouse.catalog_name(CORE, 'notes')}",
        "It's a view.",
    )
    assert to_sorted_rows(warehouse.read(BI, "keys")) == [("a",)]
    warehouse.replace_table(CORE, "notes", pairs(("b", 2)))
    assert to_sorted_rows(warehouse.read(BI, "keys")) == [("b",)]
    warehouse.replace_table(CORE, "notes", pairs(("c", 3)).drop("value"))
    assert to_sorted_rows(warehouse.read(BI, "keys")) == [("c",)]


def test_existing_managed_table_is_never_replaced(warehouse, pairs):
    warehouse.replace_table(CORE, "notes", pairs())
    pairs(("a", 1)).write.saveAsTable(warehouse.catalog_name(CORE, "foreign"))
    with pytest.raises(ValueError, match="not an external table"):
        warehouse.replace_table(CORE, "foreign", pairs(("b", 2)))
    assert to_sorted_rows(warehouse.read(CORE, "foreign")) == [("a", 1)]


def test_layer_uses_configured_namespace_or_falls_back_to_default(spark, tmp_path):
    configured_warehouse = Warehouse(
        spark, tmp_path, {STAGING: "  clean ", CORE: None}, default_namespace="team"
    )
    assert [configured_warehouse.namespace(layer) for layer in (STAGING, CORE, BI)] == [
        "clean",
        "team",
        "team",
    ]
    assert Warehouse(spark, tmp_path).namespace(CORE) == "core"


def test_intermediate_results_are_written_to_shared_scratch_dir(spark):
    scratch_dir = files.qualify_path(spark, scratch.shared_folder(spark))
    materialized_df, metrics = scratch.materialize_with_metrics(
        spark.range(5), total=F.sum("id")
    )
    assert metrics == {"total": 10}
    assert all(
        files.qualify_path(spark, path).startswith(scratch_dir)
        for path in materialized_df.inputFiles()
    )


def test_shared_scratch_dir_must_be_configured_on_a_cluster():
    def make_session(master, **settings):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=settings, sparkContext=context)

    assert (
        scratch.shared_folder(
            make_session("yarn", **{"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    assert scratch.shared_folder(make_session("local[2]"))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.shared_folder(make_session("yarn"))


def test_list_dir_handles_special_characters(spark, tmp_path):
    directory = tmp_path / "a, {b} 100% é"
    directory.mkdir()
    assert (
        files.list_dir(spark, directory)
        == files.list_dir(spark, directory / "absent")
        == []
    )
    for name in ("x,y", "z}"):
        (directory / name).touch()
    assert sorted(files.list_dir(spark, f"{directory}/")) == ["x,y", "z}"]


def test_existing_directory_is_never_marked_for_deletion(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files.uuid, "uuid4", lambda: SimpleNamespace(hex="taken"))
    (tmp_path / "scratch-taken").mkdir()
    with pytest.raises(FileExistsError):
        files.TemporaryFolder(spark, str(tmp_path))


def test_scratch_scope_cleans_up_only_its_own_files_on_failure(spark):
    before_df = scratch.materialize(spark.range(1))
    with pytest.raises(ConnectionError), scratch.scratch_scope():
        scoped_files = scratch.materialize(before_df).inputFiles()
        raise ConnectionError
    after_df = scratch.materialize(before_df)
    assert scoped_files and not any(files.exists(spark, path) for path in scoped_files)
    assert to_sorted_rows(before_df) == to_sorted_rows(after_df) == [(0,)]


def test_concurrent_actions_all_finish_before_error_is_raised(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: finished.append(spark.range(3).count())
        )
    assert finished == [3]


def test_step_waits_only_for_its_dependencies_and_is_skipped_if_one_fails(spark):
    finished = []
    steps = {
        "broken": ([], lambda: 1 / 0),
        "sound": ([], lambda: finished.append("sound")),
        "after broken": (["broken", "sound"], lambda: finished.append("after broken")),
        "after sound": (["sound"], lambda: finished.append("after sound")),
    }
    with pytest.raises(ZeroDivisionError):
        run_with_dependencies(spark, steps)
    assert finished == ["sound", "after sound"]
