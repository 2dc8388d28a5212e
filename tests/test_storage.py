"""Test the storage and cleanup of intermediate results."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from trade_lake import storage


def make_stub_session(master, checkpoint_dir=None):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_checkpoint_dir_comes_from_session_config():
    assert (
        storage.get_checkpoint_dir(make_stub_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )


def test_missing_checkpoint_dir_raises_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_dir(make_stub_session("yarn"))


def test_scratch_folder_cleanup_on_error_preserves_other_data(spark):
    stored_df = storage.store(spark.range(3))
    with pytest.raises(KeyError), storage.scratch_folder(spark, "test") as scratch_dir:
        storage.store(spark.range(3), f"{scratch_dir}/rows")
        raise KeyError
    assert not storage.exists(spark, scratch_dir)
    assert stored_df.count() == 3


def test_journal_preserves_order_and_ignores_incomplete_entries(spark, tmp_path):
    journal = storage.Journal(spark, str(tmp_path))
    assert journal.table("name string").isEmpty()
    names = [f"año {n}" for n in range(12)]
    for name in names:
        journal.append(name=name)
    # Simulate a partially written entry.
    (tmp_path / "_broken.draft").write_text('{"name": "half')
    assert [entry["name"] for entry in journal.entries()] == names
    assert sorted(journal.table("name string").collect()) == list(enumerate(names))
