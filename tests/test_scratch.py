"""Tests for materialized intermediate results and temporary Spark config overrides."""

from types import SimpleNamespace

import pytest

from tests.support import assert_same_rows
from tillroll.scratch import materialize, get_scratch_root
from tillroll.session import overridden


def make_session_without_shared_dir(master):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_materialize_writes_files_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert_same_rows(materialized_df, [(0,), (1,), (2,)])
    assert materialized_df.inputFiles()
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(make_session_without_shared_dir("yarn"))


def test_local_session_reuses_single_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = make_session_without_shared_dir("local[8]")
    assert (
        get_scratch_root(session)
        == get_scratch_root(session)
        == str(*tmp_path.iterdir())
    )


def test_overridden_settings_are_restored_after_error(spark):
    settings = {"spark.sql.shuffle.partitions": "3", "tillroll.example": "on"}
    with pytest.raises(KeyError), overridden(spark, settings):
        raise KeyError
    assert [spark.conf.get(key, None) for key in settings] == ["8", None]
