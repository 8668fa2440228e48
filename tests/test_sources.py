"""Test source reads, table publishing and scratch space."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hubtally.operators import merges
from hubtally.sources.files import Folder
from hubtally.sources.scratch import (
    ScratchSpace,
    materialise,
    self_contained,
    get_checkpoint_dir,
)
from hubtally.sources.tables import OutputTable, publish
from hubtally.sources.warehouse import InvalidSourceError, read_table, validate_source
from tests.support import (
    day,
    make_driver,
    failing,
    list_parquet_files,
    make_df,
    collect_sorted_rows,
    source,
)


@pytest.fixture
def dated(spark):
    return lambda *rows: make_df(
        spark, "day date, id int", [(n and day(n), value) for n, value in rows]
    )


@pytest.fixture
def table(spark, tmp_path):
    return OutputTable(spark, str(tmp_path), slice_by="day")


def test_publish_overwrites_entire_table(dated, tmp_path):
    assert collect_sorted_rows(publish(dated((1, 1), (2, 2)), tmp_path), "id") == [
        (1,),
        (2,),
    ]
    assert collect_sorted_rows(publish(dated((3, 3)), tmp_path), "id") == [(3,)]
    assert collect_sorted_rows(publish(dated(), tmp_path)) == []


def test_partition_overwrite_replaces_only_listed_partitions(table, dated):
    table.replace(dated((1, 1), (2, 2), (3, 3), (None, 4)))
    unchanged_files = table.read([day(1)]).inputFiles()
    table.replace_slices(dated((2, 20)), [day(2), day(3)])
    assert collect_sorted_rows(table.read()) == [(day(1), 1), (day(2), 20), (None, 4)]
    assert table.read([day(1)]).inputFiles() == unchanged_files
    assert collect_sorted_rows(table.read([None])) == [(None, 4)]
    assert table.read([day(3)]).dtypes == [("day", "date"), ("id", "int")]


def test_append_rejects_mismatched_partitioning(table, dated, tmp_path):
    publish(dated((1, 1)), tmp_path)
    with pytest.raises(ValueError, match="isn't sliced by day"):
        table.append(dated((2, 2)))


def test_publish_rejects_directory_with_unrelated_contents(dated, tmp_path):
    (tmp_path / "orders.parquet").mkdir()
    with pytest.raises(ValueError, match="orders.parquet, which is no part of a table"):
        publish(dated((1, 1)), tmp_path)
    assert [path.name for path in tmp_path.iterdir()] == ["orders.parquet"]


def test_failed_write_preserves_data_and_metadata(table, dated):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(dated((1, 1)), step="first")
    with pytest.raises(Exception, match="stopped"):
        table.replace(failing(table.read()), step="second")
    assert collect_sorted_rows(table.read()) == [(day(1), 1)]
    assert table.notes == {"step": "first"}


def test_standard_parquet_readers_see_only_current_rows(spark, dated, tmp_path):
    for value in (1, 2):
        published_df = publish(dated((1, value), (2, value)), tmp_path / "whole")
        OutputTable(spark, tmp_path / "sliced", "day").replace_slices(
            dated((1, value), (value + 1, 0)), [day(1), day(value + 1)]
        )
    parquet_df = spark.read.parquet(f"{tmp_path}/whole")
    assert parquet_df.dtypes == published_df.dtypes
    assert (
        collect_sorted_rows(parquet_df)
        == collect_sorted_rows(published_df)
        == [(day(1), 2), (day(2), 2)]
    )
    assert collect_sorted_rows(
        pq.read_table(tmp_path / "whole")
    ) == collect_sorted_rows(parquet_df)
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/sliced")) == [
        (0, day(2)),
        (0, day(3)),
        (2, day(1)),
    ]


@pytest.mark.parametrize("moves_made", range(7))
def test_interrupted_commit_is_completed_on_restart(
    spark, table, dated, tmp_path, monkeypatch, moves_made
):
    table.replace(dated((1, 1), (2, 2), (3, 3)), step="first")
    original_move = Folder.move
    allowed_moves = iter(range(moves_made))
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(
            Folder, "move", lambda *args: (next(allowed_moves), original_move(*args))
        )
        table.replace_slices(
            dated((1, 10), (4, 40)), [day(1), day(2), day(4)], step="second"
        )
    reopened_table = OutputTable(spark, tmp_path, slice_by="day")
    assert collect_sorted_rows(reopened_table.read()) == [
        (day(1), 10),
        (day(3), 3),
        (day(4), 40),
    ]
    assert reopened_table.notes == {"step": "second"}


def test_writer_deletes_only_its_own_replaced_files(spark, table, dated, tmp_path):
    OutputTable(spark, str(tmp_path), slice_by="day").replace(dated((1, 0)))
    previous_run_files = list_parquet_files(tmp_path)
    table.append(dated((2, 0)))
    table.append(dated())
    for value in (1, 2, 3):
        table.replace_slices(dated((1, value)), [day(1)])
    assert {
        path.partition("/")[2] for path in list_parquet_files(tmp_path / "_replaced")
    } == previous_run_files
    assert list_parquet_files(tmp_path / "_staged") == set()
    assert collect_sorted_rows(table.read()) == [(day(1), 3), (day(2), 0)]


def test_insert_new_skips_existing_keys_without_rewriting_files(table, dated, tmp_path):
    file_snapshots = []
    for value in range(1, 5):
        merges.insert_new(table, dated((1, 1), (1, value), (1, value)), ["id"])
        file_snapshots.append(list_parquet_files(tmp_path))
    assert file_snapshots[0] < file_snapshots[1] < file_snapshots[2] < file_snapshots[3]
    table.replace_slices(table.read([day(1)]), [day(1)])
    assert len(list_parquet_files(tmp_path)) == 1
    assert collect_sorted_rows(table.read(), "id") == [
        (value,) for value in range(1, 5)
    ]


@pytest.mark.parametrize(
    "other_day", [day(1), day(2), None], ids=["same day", "another day", "no day"]
)
def test_insert_new_deduplicates_batch_keys_across_partitions(spark, table, other_day):
    rows = [
        (day(1), 1, "x", "", None),
        (other_day, 1, "y", "", None),
        (day(1), 2, "z", "", None),
    ]
    for _ in range(2):
        merges.insert_new(
            table,
            make_df(spark, "day date, id int, a string, b string, c string", rows),
            ["id"],
        )
        assert collect_sorted_rows(table.read(), "id", "b", "c") == [
            (1, "", None),
            (2, "", None),
        ]


def test_merge_moves_rows_and_rewrites_only_changed_partitions(table, dated):
    def get_latest_day_per_id(df):
        return df.groupBy("id").agg(F.max("day").alias("day"))

    merges.merge(table, dated((1, 1), (2, 2)), ["id"], get_latest_day_per_id)
    unchanged_files = table.read([day(2)]).inputFiles()
    merges.merge(table, dated((3, 1), (1, 2)), ["id"], get_latest_day_per_id)
    assert collect_sorted_rows(table.read()) == [(1, day(3)), (2, day(2))]
    assert table.read([day(2)]).inputFiles() == unchanged_files


def test_catalog_tables_serve_as_target_and_source(spark):
    publish(
        source(spark, driver_list=[make_driver(1)])["driver_list"],
        "catalog:default.driver_list",
    )
    publish(
        source(spark, driver_list=[make_driver(2)])["driver_list"],
        "catalog:default.driver_list",
    )
    assert collect_sorted_rows(
        read_table(spark, "catalog:default", "driver_list"), "driver_id"
    ) == [(2,)]


def test_catalog_table_reflects_partition_and_schema_changes(spark, dated):
    table = OutputTable(spark, "catalog:fresh.dated", slice_by="day")
    table.replace(dated((1, 1), (2, 2), (None, 0)))
    assert spark.table("fresh.dated").count() == 3
    table.replace_slices(dated((3, 3)), [day(2), day(3)])
    with pytest.raises(Exception, match="stopped"):
        table.replace(failing(dated((4, 4))))
    assert collect_sorted_rows(spark.table("fresh.dated")) == [
        (0, None),
        (1, day(1)),
        (3, day(3)),
    ]
    assert spark.catalog.getTable("fresh.dated").tableType == "EXTERNAL"
    publish(spark.range(2), "catalog:fresh.dated")
    assert collect_sorted_rows(spark.table("fresh.dated")) == [(0,), (1,)]


def test_publish_rejects_catalog_table_not_owned_by_library(spark):
    spark.range(1).write.saveAsTable("default.theirs")
    with pytest.raises(ValueError, match="wasn't published by this library"):
        publish(spark.range(2), "catalog:default.theirs")
    assert spark.table("default.theirs").count() == 1


def test_source_validation_reports_all_errors(spark, tmp_path):
    make_df(spark, "driver_id string, transfer_date date", []).write.parquet(
        f"{tmp_path}/agency_transfers.parquet"
    )
    with pytest.raises(InvalidSourceError) as exc_info:
        validate_source(spark, str(tmp_path), ["agency_transfers", "driver_list"])
    assert str(exc_info.value).split("; ") == [
        "agency_transfers.driver_id is string, not bigint",
        "agency_transfers.agency_history is missing",
        "table driver_list is missing",
    ]


def test_scratch_space_uses_checkpoint_dir_and_cleans_up_on_exit(spark):
    with ScratchSpace(spark) as scratch:
        file = Path(urlparse(scratch.save(spark.range(3)).inputFiles()[0]).path)
        assert file.exists()
        assert file.is_relative_to(urlparse(get_checkpoint_dir(spark)).path)
    assert not file.exists()


def test_self_contained_block_deletes_materialised_files_on_exit(spark):
    with self_contained(spark):
        scoped_file = materialise(spark.range(3)).inputFiles()[0]
    unscoped_file = materialise(spark.range(3)).inputFiles()[0]
    assert [
        Path(urlparse(file).path).exists() for file in (scoped_file, unscoped_file)
    ] == [False, True]


def test_cluster_requires_configured_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=cluster_context
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=cluster_context))
