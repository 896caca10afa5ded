"""Tests for what readers of versioned tables see after committed and uncommitted writes."""

import json
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from growthsieve.session import CHECKPOINT_SETTING, new_work_folder, get_shared_dir
from growthsieve.sinks import versions
from growthsieve.sinks.files import FileSystemClient
from growthsieve.sinks.tables import KeyedTable, has_rows
from tests.compare import collect_sorted_rows

SCHEMA = "day date, value int"
MONDAY, TUESDAY, WEDNESDAY = (date(2025, 5, day) for day in (12, 13, 14))


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(list(rows), SCHEMA).coalesce(1)


def test_unwritten_table_is_empty_with_declared_schema(store):
    df = store.table("t", SCHEMA).read()
    assert (df.count(), df.dtypes) == (0, [("day", "date"), ("value", "int")])


def test_interrupted_or_rejected_write_preserves_previous_version(
    store, frame, stopped_before
):
    table = store.table("t", SCHEMA)
    table.replace(frame((MONDAY, 1)))
    snapshot_df = table.read()
    with stopped_before("tables/t"):
        table.replace(frame((MONDAY, 2)))
    assert not table.replace(frame(), accept=has_rows)
    assert collect_sorted_rows(table.read()) == [(MONDAY, 1)]
    assert table.replace(frame((MONDAY, 3)), accept=has_rows)
    assert (collect_sorted_rows(table.read()), collect_sorted_rows(snapshot_df)) == (
        [(MONDAY, 3)],
        [(MONDAY, 1)],
    )


def test_append_once_is_idempotent_per_label(store, frame):
    table = store.table("t", SCHEMA, initial=frame((MONDAY, 0)))
    for label, value in (("batch.1", 1), ("batch.1", 9), ("batch.2", 2)):
        table.append_once(frame((TUESDAY, value)), label)
    assert collect_sorted_rows(table.read(), "value") == [(0,), (1,), (2,)]


@pytest.mark.parametrize("written_here", [True, False])
def test_partition_overwrite_replaces_or_clears_only_listed_partitions(
    store, frame, written_here
):
    initial_df = frame((MONDAY, 1), (TUESDAY, 2), (WEDNESDAY, 3), (None, 4))
    table = store.table("t", SCHEMA, "day", None if written_here else initial_df)
    if written_here:
        table.replace(initial_df)
    table.write_partitions(frame((TUESDAY, 7)), [TUESDAY])
    table.write_partitions(frame((TUESDAY, 8)), [TUESDAY, WEDNESDAY])
    table.append_once(frame((TUESDAY, 9)), "late")
    assert collect_sorted_rows(table.read()) == [
        (None, 4),
        (MONDAY, 1),
        (TUESDAY, 8),
        (TUESDAY, 9),
    ]


def test_latest_commit_file_lists_live_partitions(store, frame):
    table = store.table("t", SCHEMA, "day")
    table.replace(frame((MONDAY, 1), (TUESDAY, 2)))
    for value in (3, 4):
        table.write_partitions(frame((TUESDAY, value)), [TUESDAY])
    latest_commit = max(
        Path(table.path).glob("_commits/[0-9]*"),
        key=lambda file: int(file.name.split(".")[0]),
    )
    assert json.loads(latest_commit.read_text())["live"] == [
        "version=1/day=2025-05-12",
        "version=3/day=2025-05-13",
    ]


def test_upsert_keeps_latest_row_and_compacts_without_deleting_versions(
    store, frame, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "COMPACT_AFTER", 2)
    table = store.keyed_table("t", SCHEMA, ["day"])
    for row in ((MONDAY, 1), (TUESDAY, 2), (MONDAY, None), (TUESDAY, 4)):
        table.upsert(frame(row))
    assert collect_sorted_rows(table.read()) == [(MONDAY, None), (TUESDAY, 4)]
    assert (
        len(table.live_versions()),
        len(list(Path(table.path).glob("version=*"))),
    ) == (2, 5)


def test_cleanup_removes_only_superseded_partitions_written_by_current_run(
    store, frame, monkeypatch, stopped_before
):
    def list_partition_dirs() -> list[str]:
        return sorted(
            str(path.relative_to(table.path))
            for path in Path(table.path).glob("version=*/day=*")
        )

    table = store.table("t", SCHEMA, "day")
    table.replace(frame((MONDAY, 1), (TUESDAY, 2)))
    monkeypatch.setattr(versions, "_OWN_VERSIONS", set())
    table.write_partitions(frame((TUESDAY, 3), (WEDNESDAY, 4)), [TUESDAY])
    with stopped_before("tables/t"):
        table.replace(frame((MONDAY, 9)))
    table.write_partitions(frame((TUESDAY, 5)), [TUESDAY])

    assert len(table.folder.superseded_paths()) == 3
    previous_run_paths = [f"{table.path}/version=1/day={TUESDAY}"]
    assert (
        table.folder.remove_superseded()
        == table.folder.superseded_paths()
        == previous_run_paths
    )
    retained_partitions = [(1, MONDAY), (1, TUESDAY), (2, WEDNESDAY), (4, TUESDAY)]
    assert list_partition_dirs() == [
        f"version={version}/day={day}" for version, day in retained_partitions
    ]
    assert collect_sorted_rows(table.read()) == [
        (MONDAY, 1),
        (TUESDAY, 5),
        (WEDNESDAY, 4),
    ]


def test_read_lists_commit_files_once(store, frame, monkeypatch):
    table = store.table("t, u", SCHEMA, initial=frame((MONDAY, 0)))
    listed_paths = []
    original_children = FileSystemClient.children
    table.append(frame((TUESDAY, 1)), "a, b")
    monkeypatch.setattr(
        FileSystemClient,
        "children",
        lambda fs, folder: listed_paths.append(folder) or original_children(fs, folder),
    )
    assert table.read().count() == 2 and listed_paths == [f"{table.path}/_commits"]
    assert table.folder.current().label == "a, b"


def test_work_folders_are_unique_and_under_shared_dir(spark):
    assert new_work_folder(spark).startswith(get_shared_dir(spark))
    assert new_work_folder(spark) != new_work_folder(spark)


def test_cluster_session_requires_configured_shared_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(cluster_session)


def test_local_session_uses_temp_dir_only_when_shared_dir_is_unset():
    for conf in ({}, {CHECKPOINT_SETTING: "hdfs:///shared"}):
        checkpoint_dirs = []
        context = SimpleNamespace(
            master="local[2]",
            getCheckpointDir=lambda: None,
            setCheckpointDir=checkpoint_dirs.append,
        )
        shared_dir = get_shared_dir(SimpleNamespace(conf=conf, sparkContext=context))
        assert checkpoint_dirs == [shared_dir]
        assert shared_dir == "hdfs:///shared" if conf else Path(shared_dir).is_dir()
