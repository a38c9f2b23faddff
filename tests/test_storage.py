"""Test scratch tables, versioned outputs and the streaming upsert table."""

from datetime import datetime, timezone
from pathlib import Path
from types import SimpleNamespace

import pytest

from fleetweave import scratch_scope
from fleetweave.functions.times import run_key, parse_run_key
from fleetweave.session import run_concurrently
from fleetweave.sinks.documents import write_lines
from fleetweave.sinks.tables import publish_table, read_table
from fleetweave.storage import scratch
from fleetweave.storage.files import Folder
from fleetweave.storage.scratch import CHECKPOINT_SETTING, save, new_scratch_path
from fleetweave.storage.versions import VersionedFolder
from fleetweave.streaming.tables import UpsertTable, keep_latest_per_key
from tests.support.compare import assert_rows
from tests.support.fleets import frame


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_path = Path(save(spark.range(1)).folder.path)
    with scratch_scope():
        tables = run_concurrently(
            spark, lambda: save(spark.range(2)), lambda: save(spark.range(3))
        )
        scoped_paths = [Path(table.folder.path) for table in tables]
        assert [table.rows for table in tables] == [2, 3]
        assert all(path.exists() for path in scoped_paths)
    assert not any(path.exists() for path in scoped_paths)
    assert unscoped_path.exists()
    assert unscoped_path.parent == Path(spark.conf.get(CHECKPOINT_SETTING))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_scratch_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context))


def test_publish_replaces_output_without_deleting_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept by the folder's owner")
    previous_df = publish_table(spark.range(1), str(tmp_path))
    publish_table(spark.range(5, 6), str(tmp_path))
    assert_rows(read_table(spark, str(tmp_path)), [(5,)])
    assert_rows(previous_df, [(0,)])
    assert (tmp_path / "notes.txt").exists()


def test_unscoped_scratch_tables_are_deleted_at_exit(spark, monkeypatch):
    monkeypatch.setattr(scratch, "_in_use", set())
    unscoped_path = Path(save(spark.range(1)).folder.path)
    scratch._cleanup_scratch_folders()
    assert not unscoped_path.exists() and unscoped_path.parent.exists()


def test_direct_read_never_mixes_versions(spark, tmp_path):
    for text in ("old", "new"):
        current_path = write_lines(
            frame(spark, "value string", [(text,)]), str(tmp_path)
        )
    assert_rows(spark.read.text(str(tmp_path)), [])
    assert_rows(spark.read.text(current_path), [("new",)])


def test_version_numbering_continues_from_legacy_folder_names(spark, tmp_path):
    (tmp_path / "version=00000007").mkdir()
    (tmp_path / "version=00000007" / "_manifest.json").write_text('{"runs": []}')
    assert VersionedFolder(spark, str(tmp_path)).manifest() == {"runs": []}
    publish_table(spark.range(1), str(tmp_path))
    assert VersionedFolder(spark, str(tmp_path)).current().name == "version-00000008"


def test_long_running_writer_does_not_relist_versions(spark, tmp_path, monkeypatch):
    def publish(versions):
        with versions.publish() as version:
            return version.name

    writer = VersionedFolder(spark, str(tmp_path))
    publish(writer)
    with monkeypatch.context() as patch:
        patch.delattr(Folder, "names")
        assert publish(writer) == writer.current().name == "version-00000002"
    assert publish(VersionedFolder(spark, str(tmp_path))) == writer.current().name


def test_uncommitted_version_is_not_visible_to_readers(spark, tmp_path):
    versions = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(InterruptedError), versions.publish() as version:
        spark.range(1).write.parquet(version.path)
        raise InterruptedError
    with pytest.raises(FileNotFoundError):
        versions.current_path()
    publish_table(spark.range(5, 6), str(tmp_path))
    assert_rows(read_table(spark, str(tmp_path)), [(5,)])


def test_run_keys_round_trip_in_utc_across_dst_transitions(spark):
    keys = {
        datetime(2025, 3, 9, 2, 30, tzinfo=timezone.utc): "20250309T023000Z",
        datetime(2025, 11, 2, 8, 30, tzinfo=timezone.utc): "20251102T083000Z",
        datetime(
            2025, 11, 2, 9, 30, 0, 1500, tzinfo=timezone.utc
        ): "20251102T093000.0015Z",
    }
    result = frame(spark, "run_time timestamp", [(run,) for run in keys]).select(
        parse_run_key(run_key("run_time")), run_key("run_time")
    )
    assert_rows(result, keys.items())


def test_upsert_handles_compaction_and_retried_batches(spark, tmp_path):
    schema = "key string, value bigint"
    table = UpsertTable(
        spark, str(tmp_path), schema, keep_latest_per_key(["key"]), compact_after=2
    )
    assert_rows(table.read(), [])
    table.upsert(frame(spark, schema, [("a", 0), ("b", 0), ("c", 0)]), 0)
    table.upsert(frame(spark, schema, [("b", None)]), 1)
    table.upsert(frame(spark, schema, [("first attempt", 2)]), 2)
    table.upsert(frame(spark, schema, [("c", 2)]), 2)
    table.upsert(frame(spark, schema, []), 3)
    assert_rows(table.read(), [("a", 0), ("b", None), ("c", 2)])
    in_use = {Path(file).parent.name for file in table.read().inputFiles()}
    superseded = {
        Path(path).name for path in VersionedFolder(spark, str(tmp_path)).superseded()
    }
    assert len(in_use) == 2
    assert superseded == {folder.name for folder in tmp_path.iterdir()} - in_use
    with pytest.raises(ValueError, match="ahead"):
        table.upsert(frame(spark, schema, []), 0)
