"""Tests for publishing warehouse tables."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error

from tests.comparing import assert_same_rows
from tillworks.folders import Folder
from tillworks.scratch import (
    batch_scratch,
    materialize,
    measure,
    measure_stored,
    create_scratch_folder,
)
from tillworks.tables import Table
from tillworks.warehouse import MAX_WRITES, MissingTableError, Warehouse

ITEMS = Table(
    "silver", "items", {"shelf": "string", "item": "int"}, partition_by="shelf"
)
SALES = Table(
    "gold",
    "sales",
    {"year": "int", "amount": "int"},
    partition_by="year",
    incremental=True,
)


def test_create_is_idempotent(warehouse, frame):
    warehouse.create(ITEMS)
    assert warehouse.read(ITEMS).dtypes == list(ITEMS.fields.items())
    warehouse.replace(ITEMS, frame(ITEMS.fields, [("a", 1)]))
    warehouse.create(ITEMS)
    assert_same_rows(warehouse.read(ITEMS), [("a", 1)])


def test_missing_table_error_includes_table_name(warehouse, frame):
    with pytest.raises(MissingTableError, match="silver.items"):
        warehouse.read(ITEMS)
    with pytest.raises(MissingTableError, match="silver.items"):
        warehouse.replace(ITEMS, frame(ITEMS.fields, []))


def test_partition_values_round_trip(spark, warehouse, frame):
    rows = [
        (shelf, 1)
        for shelf in [
            "a",
            "A",
            "a ",
            "a/b",
            "x=1%20",
            "[*]",
            "007",
            "1.0",
            "null",
            "Café",
            None,
        ]
    ]
    warehouse.create(ITEMS)
    warehouse.replace(ITEMS, frame(ITEMS.fields, rows))
    assert_same_rows(warehouse.read(ITEMS), rows)
    assert_same_rows(
        spark.sql(f"SELECT shelf, item FROM {warehouse.catalog_name(ITEMS)}"), rows
    )


def test_self_overwrite_preserves_reader_snapshot(spark, warehouse, frame):
    warehouse.create(ITEMS)
    warehouse.replace(ITEMS, frame(ITEMS.fields, [("old", 1)]))
    snapshot_df = warehouse.read(ITEMS)
    assert_same_rows(spark.table(warehouse.catalog_name(ITEMS)), [(1, "old")])
    warehouse.replace(ITEMS, snapshot_df.withColumn("shelf", lit("new")))
    assert_same_rows(snapshot_df, [("old", 1)])
    assert_same_rows(warehouse.read(ITEMS), [("new", 1)])
    assert_same_rows(spark.table(warehouse.catalog_name(ITEMS)), [(1, "new")])


def test_unpublished_and_failed_writes_are_not_visible(warehouse, frame):
    warehouse.create(ITEMS)
    warehouse.replace(ITEMS, frame(ITEMS.fields, [("a", 1)]), batch=5)
    unpublished_folder = warehouse.stage(ITEMS, frame(ITEMS.fields, [("b", 2)]))
    with pytest.raises(Exception, match="lost"):
        warehouse.replace(
            ITEMS,
            warehouse.read(ITEMS).withColumn("item", raise_error("lost")),
            batch=6,
        )
    assert_same_rows(warehouse.read(ITEMS), [("a", 1)])
    assert warehouse.version(ITEMS).batch == 5
    assert (
        f"{warehouse.root}/silver/items/{unpublished_folder}"
        in warehouse.unused_folders(ITEMS)
    )


def test_attach_registers_existing_table_in_new_catalog(spark, warehouse, frame):
    warehouse.create(ITEMS)
    warehouse.replace(ITEMS, frame(ITEMS.fields, [("a", 1)]))
    reopened = Warehouse(
        spark, warehouse.root, schema_prefix=f"other_{warehouse.schema_prefix}"
    )
    reopened.attach(ITEMS)
    assert_same_rows(spark.table(reopened.catalog_name(ITEMS)), [(1, "a")])

    for item in (2, 3):
        warehouse.replace(ITEMS, frame(ITEMS.fields, [("a", item)]))
    assert_same_rows(reopened.read(ITEMS), [("a", 3)])


def test_create_rejects_catalog_entry_owned_by_another_warehouse(
    spark, warehouse, frame, tmp_path
):
    warehouse.create(ITEMS)
    warehouse.replace(ITEMS, frame(ITEMS.fields, [("a", 1)]))
    with pytest.raises(ValueError, match="schema prefix"):
        Warehouse(spark, str(tmp_path), warehouse.schema_prefix).create(ITEMS)
    assert_same_rows(spark.table(warehouse.catalog_name(ITEMS)), [(1, "a")])


def test_replace_partitions_does_not_rewrite_other_partitions(warehouse, frame):
    warehouse.create(SALES)
    warehouse.append(SALES, frame(SALES.fields, [(2022, 1), (2023, 2), (None, 3)]))
    warehouse.append(SALES, frame(SALES.fields, [(2023, 4)]))
    files_before = warehouse.read(SALES).inputFiles()
    warehouse.replace_partitions(SALES, [2023, None], frame(SALES.fields, [(2023, 6)]))

    assert_same_rows(warehouse.read(SALES), [(2022, 1), (2023, 6)])
    assert {file for file in files_before if "year=2022" in file} < set(
        warehouse.read(SALES).inputFiles()
    )
    assert_same_rows(
        warehouse.spark.table(warehouse.catalog_name(SALES)), [(2022, 1), (2023, 6)]
    )


def test_data_folders_and_versions_stay_bounded_after_many_appends(spark, warehouse):
    log_table = Table("bronze", "log", {"id": "bigint"}, incremental=True)
    warehouse.create(log_table)
    warehouse.append(log_table, spark.range(-5000, 0, numPartitions=1))
    large_files = set(warehouse.read(log_table).inputFiles())
    for batch_id in range(50):
        warehouse.append(
            log_table, spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id
        )

    table_dir, versions_dir = (
        Folder(spark, f"{warehouse.root}/bronze/log{suffix}")
        for suffix in ("", "/_versions")
    )
    assert (
        len(warehouse.version(log_table).folders) <= MAX_WRITES
        and len(table_dir.names()) <= MAX_WRITES + 2
    )
    assert (
        len(versions_dir.names()) == 2
        and len(versions_dir.read_text(versions_dir.names()[-1])) < 600
    )
    assert large_files < set(warehouse.read(log_table).inputFiles())
    assert_same_rows(
        spark.table(warehouse.catalog_name(log_table)), spark.range(-5000, 50)
    )


def test_writer_retains_previous_version_and_files_from_other_runs(
    spark, warehouse, frame
):
    warehouse.create(ITEMS)
    warehouse.replace(ITEMS, frame(ITEMS.fields, [("a", 0)]))
    first_run_df = warehouse.read(ITEMS)
    next_run = Warehouse(spark, warehouse.root, warehouse.schema_prefix)
    for item in range(1, 5):
        previous_df = next_run.read(ITEMS)
        next_run.replace(ITEMS, frame(ITEMS.fields, [("a", item)]))
    assert_same_rows(first_run_df.union(previous_df), [("a", 0), ("a", 3)])
    assert (
        sum(
            bool(Folder(spark, folder).names())
            for folder in next_run.unused_folders(ITEMS)
        )
        == 2
    )


def test_compaction_preserves_rows_and_batch_id(warehouse, frame):
    warehouse.create(SALES)
    for batch_id in range(3):
        warehouse.append(SALES, frame(SALES.fields, [(2022, batch_id)]), batch_id)
    warehouse.compact(SALES)
    assert_same_rows(warehouse.read(SALES), [(2022, 0), (2022, 1), (2022, 2)])
    assert (len(warehouse.version(SALES).folders), warehouse.version(SALES).batch) == (
        1,
        2,
    )


def test_append_rejects_non_incremental_table(warehouse, frame):
    warehouse.create(ITEMS)
    with pytest.raises(ValueError, match="not incremental"):
        warehouse.append(ITEMS, frame(ITEMS.fields, [("a", 1)]))


def test_split_write_files_are_not_reported_unused_while_referenced(spark, warehouse):
    even, odd = (Table("bronze", name, {"id": "bigint"}) for name in ("even", "odd"))
    warehouse.create(even, odd)
    for table, staged in warehouse.stage_split(
        spark.range(4), col("id") % 2 == 0, even, odd
    ).items():
        warehouse.publish(table, [staged])
    assert_same_rows(warehouse.read(even), [(0,), (2,)])
    warehouse.replace(even, spark.range(0))

    assert_same_rows(warehouse.read(odd), [(1,), (3,)])
    unused = [
        path.removeprefix(warehouse.root)
        for table in (even, odd)
        for path in warehouse.unused_folders(table)
    ]
    assert not any(
        folder in file for folder in unused for file in warehouse.read(odd).inputFiles()
    )


def test_second_write_of_same_version_fails(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_new_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.write_new_text("1.json", "second")
    assert (folder.names(), folder.read_text("1.json")) == (["1.json"], "first")


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_batch_scratch_cleans_up_only_its_own_folder(spark):
    unrelated_df = materialize(spark.range(2))
    with batch_scratch(spark) as scratch_dir:
        assert (
            materialize(spark.range(3), scratch_dir).count() == 3
            and Folder(spark, scratch_dir).names()
        )
    assert not Folder(spark, scratch_dir).names() and unrelated_df.count() == 2


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_measured_size_accounts_for_long_strings_and_arrays(frame):
    df = frame(
        "text string, texts array<string>",
        [("é" * 1000, ["x" * 3000, None]), (None, None)],
    )
    measured = measure(df)
    assert measured.row_count == 2 and 5000 < measured.size_bytes < 5500
    assert measure_stored(measured.rows) == measured
