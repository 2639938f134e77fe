"""Tests for output sinks and stored tables, including that failed writes leave them intact."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.building import get_parquet_mtimes, count_stored_rows
from tests.comparing import collect_sorted_tuples
from tripmill import session
from tripmill.operators.dedup import max_row_per_key
from tripmill.session import session_settings
from tripmill.storage import files, workspace
from tripmill.storage.sinks import append_parquet, replace_parquet, write_unsorted
from tripmill.storage.stored_table import (
    StoredTable,
    expire_unused,
    list_unused_folders,
)

SCHEMA = "part string, key long, value long"
KEYS = ["part", "key"]


def open_table(spark, folder):
    return StoredTable(
        spark, str(folder), StructType.fromDDL(SCHEMA), F.col("part"), KEYS
    )


def greatest(rows):
    return max_row_per_key(rows, KEYS, ["value"])


def inject_failure(rows):
    return rows.filter(F.raise_error("stopped").isNull())


def test_append_leaves_existing_files_untouched(spark, tmp_path):
    append_parquet(spark.range(2), f"{tmp_path}/new/out")
    mtimes_before = get_parquet_mtimes(tmp_path)
    append_parquet(spark.range(3), f"{tmp_path}/new/out")
    assert mtimes_before.items() < get_parquet_mtimes(tmp_path).items()
    assert spark.read.parquet(f"{tmp_path}/new/out").count() == 5


@pytest.mark.parametrize(
    "folders", [3, 40], ids=["all open at once", "more than may be open"]
)
def test_unsorted_write_creates_one_file_per_task_and_partition(
    spark, tmp_path, folders
):
    df = spark.range(400, numPartitions=1).withColumn("part", F.col("id") % folders)
    write_unsorted(df, f"{tmp_path}/out", "part")
    assert len(get_parquet_mtimes(tmp_path)) == folders
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out")
    ) == collect_sorted_tuples(df)


def test_replace_keeps_previous_output_as_hidden_backup(spark, tmp_path):
    replace_parquet(spark.range(2), f"{tmp_path}/out/")
    replace_parquet(spark.range(7, 8), f"{tmp_path}/out/")
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/out")) == [(7,)]
    assert [entry.name for entry in files.list_folder(spark, str(tmp_path))] == ["out"]
    (backup_dir,) = tmp_path.glob("_replaced-out-*")
    assert get_parquet_mtimes(backup_dir)


def test_failed_replace_preserves_previous_output(spark, tmp_path):
    replace_parquet(spark.range(1), f"{tmp_path}/out")
    with pytest.raises(PySparkException, match="stopped"):
        replace_parquet(inject_failure(spark.range(5)), f"{tmp_path}/out")
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/out")) == [(0,)]


def test_failed_swap_rolls_back_to_previous_output(spark, tmp_path, monkeypatch):
    replace_parquet(spark.range(1), f"{tmp_path}/out")
    original_rename = files.rename

    def fail_staging_rename(spark, source, target):
        if "/_draft-" in source:
            raise OSError("stopped")
        original_rename(spark, source, target)

    monkeypatch.setattr(files, "rename", fail_staging_rename)
    with pytest.raises(OSError, match="stopped"):
        replace_parquet(spark.range(5), f"{tmp_path}/out")
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/out")) == [(0,)]


@pytest.mark.parametrize("limit_bytes", [0, 1_000_000], ids=["shuffled", "broadcast"])
def test_merge_writes_only_changed_rows(spark, tmp_path, limit_bytes):
    table = open_table(spark, tmp_path)
    initial_rows = [("a", 1, 1), ("b", 1, 5), ("b", 2, 1), ("b", None, 1)]
    table.merge(spark.createDataFrame(initial_rows, SCHEMA), greatest)
    mtimes_before = get_parquet_mtimes(tmp_path)
    updates_df = spark.createDataFrame(
        [("b", 1, 2), ("b", None, 9), ("c", 1, 1)] * 2, SCHEMA
    )
    table.merge(updates_df, greatest, {"run": 2}, limit_bytes)

    reopened = open_table(spark, tmp_path)
    mtimes_after = get_parquet_mtimes(tmp_path)
    assert collect_sorted_tuples(reopened.read()) == [
        *initial_rows[:3],
        ("b", None, 9),
        ("c", 1, 1),
    ]
    assert (
        mtimes_before.items() < mtimes_after.items()
        and count_stored_rows(tmp_path) == len(initial_rows) + 2
    )
    reopened.merge(updates_df, greatest, limit_bytes=limit_bytes)
    assert (get_parquet_mtimes(tmp_path), reopened.version, reopened.notes) == (
        mtimes_after,
        2,
        {"run": 2},
    )


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_noop_merges_leave_no_orphan_folders(spark, tmp_path, adaptive):
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.adaptive.enabled", adaptive)
    table = open_table(isolated_session, tmp_path)
    rows = [("a", 1, None), ("b", None, 1)]
    for run, incoming_rows in enumerate([[], rows * 2, rows, []]):
        table.merge(
            isolated_session.createDataFrame(incoming_rows, SCHEMA),
            greatest,
            {"run": run},
        )
    assert (collect_sorted_tuples(table.read()), table.version, table.notes) == (
        rows,
        4,
        {"run": 3},
    )
    assert (
        len(list((tmp_path / "data").iterdir())) == 1
        and len(get_parquet_mtimes(tmp_path)) == 2
    )


def test_small_merges_are_append_only_until_compaction(spark, tmp_path):
    def make_batch(num_rows, value):
        return spark.range(num_rows).select(F.lit("a"), "id", F.lit(value).cast("long"))

    table = open_table(spark, tmp_path)
    table.replace(make_batch(50_000, 0).toDF(*KEYS, "value"))
    (base_folder,) = table.folders["a"]
    for value in range(1, 10):
        table.merge(make_batch(10 - value, value).toDF(*KEYS, "value"), greatest)
    assert table.folders["a"][0] == base_folder and len(table.folders["a"]) == 10
    assert table.version == 10 and list_unused_folders(spark, str(tmp_path)) == []
    assert count_stored_rows(tmp_path) < 50_100 and table.read().count() == 50_000
    assert collect_sorted_tuples(table.read().filter("value > 0")) == [
        ("a", key, 9 - key) for key in range(9)
    ]

    assert table.compact() == ["a"] and len(table.folders["a"]) == 1
    assert table.read().count() == 50_000
    assert collect_sorted_tuples(table.read().filter("value > 0")) == [
        ("a", key, 9 - key) for key in range(9)
    ]


def test_superseded_folders_expire_unless_written_by_previous_run(
    spark, tmp_path, monkeypatch
):
    table = open_table(spark, tmp_path)
    table.merge(spark.createDataFrame([("a", 1, 1), ("b", 1, 1)], SCHEMA), greatest)
    monkeypatch.setattr(files, "_own_folders", set())
    table.merge(spark.createDataFrame([("b", 1, 2)], SCHEMA), greatest)
    assert (
        table.compact() == ["b"] and len(list_unused_folders(spark, str(tmp_path))) == 2
    )

    assert [Path(folder).name for folder in expire_unused(spark, str(tmp_path))] == [
        "partition=b"
    ]
    assert count_stored_rows(tmp_path) == 3
    assert collect_sorted_tuples(open_table(spark, tmp_path).read()) == [
        ("a", 1, 1),
        ("b", 1, 2),
    ]


def test_failed_write_leaves_rows_and_metadata_unchanged(spark, tmp_path):
    df = spark.createDataFrame([("a", 1, 1)], SCHEMA)
    open_table(spark, tmp_path).replace(df, notes={"run": 1})
    with pytest.raises(PySparkException, match="stopped"):
        open_table(spark, tmp_path).replace(inject_failure(df), ["a"], {"run": 2})
    table = open_table(spark, tmp_path)
    assert (collect_sorted_tuples(table.read()), table.notes) == (
        [("a", 1, 1)],
        {"run": 1},
    )


def test_commit_from_stale_writer_is_rejected(spark, tmp_path):
    df = spark.createDataFrame([("a", 1, 1)], SCHEMA)
    first_writer = open_table(spark, tmp_path)
    stale_writer = open_table(spark, tmp_path)
    first_writer.replace(df)
    with pytest.raises(FileExistsError):
        stale_writer.replace(df)


def test_intermediate_results_are_materialized_in_shared_folder(spark):
    materialized_df = workspace.materialize(spark.range(3))
    shared_folder = workspace.get_shared_folder(spark).removeprefix("file:")
    assert materialized_df.count() == 3
    assert all(shared_folder in path for path in materialized_df.inputFiles())


def test_cluster_requires_checkpoint_dir():
    cluster_session = Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(cluster_session)


def test_session_settings_keep_explicit_values_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with session_settings(spark, {configured_key: "3", unset_key: "3"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "3")
    assert spark.conf.get(unset_key, None) is None


@pytest.mark.parametrize(
    ("size", "partitions"), [(10, "8"), (500, "50"), (9_000_000, "200000")]
)
def test_shuffle_partitions_scale_with_input_size(
    spark, tmp_path, monkeypatch, size, partitions
):
    monkeypatch.setattr(session, "INPUT_BYTES_PER_PARTITION", 10)
    (tmp_path / "trips.parquet").write_bytes(bytes(size))
    conf_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    with session.scale_shuffle_partitions(spark, str(tmp_path), f"{tmp_path}/missing"):
        assert spark.conf.get(conf_key) == partitions
