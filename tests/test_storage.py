"""Tests for scratch tables and versioned stored tables."""

import pytest
from pyspark.sql import functions as F

from tests.support import SimulatedCrash, frame, rows, stopping_at_commit
from ticklab.storage import files, scratch
from ticklab.storage.table import StoredTable

SCHEMA = "part int, value int"


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    outer_staged = scratch.stage(spark.range(3))
    with scratch.scratch_scope():
        inner_staged = scratch.stage(spark.range(5), top=F.max("id"))
        assert (inner_staged.rows, inner_staged.facts["top"]) == (5, 4)
        file_path = inner_staged.frame.inputFiles()[0]
        assert files.absolute_path(spark, checkpoint_dir) in file_path
    assert not files.exists(spark, file_path)
    assert outer_staged.frame.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(spark, "table")


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    stored_table = StoredTable(spark, str(tmp_path), SCHEMA, "part")
    stored_table.commit(frame(spark, [(1, 10), (2, 20)], SCHEMA), step="first")
    return stored_table


def test_failed_commit_leaves_data_and_metadata_unchanged(spark, table):
    with stopping_at_commit(1), pytest.raises(SimulatedCrash):
        table.commit(frame(spark, [(1, 11)], SCHEMA), [1, 2], step="second")
    reopened = StoredTable(spark, table.path, SCHEMA, "part")
    assert rows(reopened.read()) == [(1, 10), (2, 20)] and reopened.notes == {
        "step": "first"
    }
    assert len(reopened.superseded()) == 1


def test_time_travel_reads_overwritten_partitions(spark, table):
    table.commit(frame(spark, [(1, 11)], SCHEMA), [1, 2])
    assert rows(table.read()) == [(1, 11)]
    assert rows(table.as_of(1).read([2])) == [(2, 20)]
    assert rows(table.as_of(0).read()) == []


def test_concurrent_writer_cannot_overwrite_commit(spark, table):
    stale_writer = StoredTable(spark, table.path, SCHEMA, "part")
    table.commit(frame(spark, [(3, 30)], SCHEMA))
    with pytest.raises(FileExistsError):
        stale_writer.commit(frame(spark, [(4, 40)], SCHEMA))


def test_compaction_preserves_rows(spark, table):
    table.commit(frame(spark, [(1, 11)], SCHEMA))
    table.compact(max_folders=1)
    assert len(table.folders([1])) == 1
    assert rows(table.read()) == [(1, 10), (1, 11), (2, 20)]


def test_compaction_rewrites_each_row_once_per_tier(spark, table):
    seen_folders = set()
    for value in range(11, 19):
        table.commit(frame(spark, [(1, value)], SCHEMA))
        table.compact(max_folders=2)
        seen_folders |= set(table.folders([1]))
    assert sum("tier0" not in folder for folder in seen_folders) == 3
    assert len(table.folders([1])) == 1 and table.changed_in["2"] == 1
    assert rows(table.read([1]), "value") == [(value,) for value in range(10, 19)]


def test_writer_expires_own_files_and_lists_others_as_superseded(spark, table):
    writer = StoredTable(spark, table.path, SCHEMA, "part")
    for value in (11, 12, 13):
        writer.commit(frame(spark, [(1, value)], SCHEMA), [1])
    writer.expire(keep_versions=2)
    reopened = StoredTable(spark, table.path, SCHEMA, "part")
    assert rows(reopened.read()) == [(1, 13), (2, 20)]
    assert rows(reopened.as_of(3).read([1])) == [(1, 12)]
    first_manifest = f"{table.path}/manifests/0000000001.json"
    assert reopened.superseded(2) == [*table.folders([1]), first_manifest]


@pytest.mark.parametrize("hint", ["1", "", "7"])
def test_resolves_latest_version_with_stale_or_corrupt_hint(spark, table, hint):
    table.commit(frame(spark, [(3, 30)], SCHEMA))
    files.write_line(spark, f"{table.path}/manifests/_latest", hint)
    assert StoredTable(spark, table.path, SCHEMA, "part").version == 2


def test_opening_table_does_not_list_directories(spark, table, monkeypatch):
    monkeypatch.delattr(files, "child_names")
    assert StoredTable(spark, table.path, SCHEMA, "part").version == 1
