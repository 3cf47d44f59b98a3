"""Compaction of a staging table: what stays in storage, and what readers and other writers see meanwhile."""

import datetime
import os
import tempfile

import pytest

from sluice.sources import staging

DAY = datetime.date(2024, 3, 1)
SCHEMA = "source_path string, snapshot_date date, account_id string"


@pytest.fixture
def folder(spark):
    """A table in which A was staged anew, B was not, and C has a folder of its own."""
    root = tempfile.mkdtemp(prefix="sluice-test-run-")
    for rows in ([("A", "a1"), ("A", "a2"), ("B", "b1")], [("A", "a3")], [("C", "c1")]):
        stage(spark, root, rows)
    return root


def stage(spark, root, rows):
    staging.write_staging(spark.createDataFrame([(path, DAY, account) for path, account in rows], SCHEMA), root, "t")


def table(spark, root):
    return sorted((r.source_path, r.account_id) for r in staging.read_staging(spark, root, "t").collect())


def stored(spark, root):
    return {r.source_path: r.stored for r in staging.stored_rows(spark, root, "t").collect()}


LIVE = [("A", "a3"), ("B", "b1"), ("C", "c1")]


def test_replaced_rows_leave_storage_and_readers_see_the_same_table(spark, folder):
    opened_before = staging.read_staging(spark, folder, "t")
    assert stored(spark, folder) == {"A": 3, "B": 1, "C": 1}
    rows = f"{staging.staging_location(folder, 't')}/rows"
    untouched = {name for name in os.listdir(rows) if name.startswith("version=v") and not name.startswith("version=v000000000001")}
    assert staging.compact_staging(spark, folder, "t") == []
    assert opened_before.count() == 3 and table(spark, folder) == LIVE
    staging.remove_replaced(spark, folder, "t")
    assert stored(spark, folder) == {"A": 1, "B": 1, "C": 1} and table(spark, folder) == LIVE
    assert untouched < set(os.listdir(rows)) and len(os.listdir(rows)) == 3
    again = set(os.listdir(rows))
    assert staging.compact_staging(spark, folder, "t") == []
    staging.remove_replaced(spark, folder, "t")
    assert set(os.listdir(rows)) == again and table(spark, folder) == LIVE
    stage(spark, folder, [("B", "b2")])
    assert table(spark, folder) == [("A", "a3"), ("B", "b2"), ("C", "c1")]


def test_a_file_staged_during_compaction_keeps_its_new_rows(spark, folder, monkeypatch):
    write = staging._write_list

    def stage_first(files, place):
        monkeypatch.setattr(staging, "_write_list", write)
        stage(spark, folder, [("B", "b2")])
        write(files, place)

    monkeypatch.setattr(staging, "_write_list", stage_first)
    staging.compact_staging(spark, folder, "t")
    staging.remove_replaced(spark, folder, "t")
    assert table(spark, folder) == [("A", "a3"), ("B", "b2"), ("C", "c1")]


def test_a_compaction_that_stops_half_way_changes_nothing(spark, folder, monkeypatch):
    def stop(files, place):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(staging, "_write_list", stop)
        with pytest.raises(RuntimeError):
            staging.compact_staging(spark, folder, "t")
    staging.remove_replaced(spark, folder, "t")
    assert table(spark, folder) == LIVE
    staging.compact_staging(spark, folder, "t")
    assert table(spark, folder) == LIVE


def test_folders_of_other_processes_are_named_and_left(spark, folder, monkeypatch):
    monkeypatch.setattr(staging, "_written", set())
    left = staging.compact_staging(spark, folder, "t")
    staging.remove_replaced(spark, folder, "t")
    assert len(left) == 4 and all(map(os.path.isdir, left))  # three lists and the folder with replaced rows
    assert table(spark, folder) == LIVE
