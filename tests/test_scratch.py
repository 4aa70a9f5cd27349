"""Tests for the location and cleanup of checkpoints and staged intermediate results."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from patronage.session import run_concurrently
from patronage.sources.scratch import (
    checkpoint,
    create_scratch_folder,
    get_checkpoint_folder,
    short_lived_scratch,
    stage,
)


@pytest.fixture
def session(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    return session


def test_checkpoint_and_stage_write_to_configured_folder(session, tmp_path):
    assert checkpoint(session.range(3)).count() == stage(session.range(3)).count() == 3
    assert list(tmp_path.glob("*/rdd-*/part-*"))
    assert list(tmp_path.glob("stage-*/rows/*.parquet"))


def test_scratch_context_removes_only_its_own_folders(session, tmp_path):
    (tmp_path / "of another job").mkdir()
    created_before = Path(create_scratch_folder(session, "before"))
    with short_lived_scratch():
        run_concurrently(session, lambda: stage(session.range(3)))
        assert list(tmp_path.glob("stage-*"))
    created_after = Path(create_scratch_folder(session, "after"))
    assert not list(tmp_path.glob("stage-*"))
    assert {created_before, created_after, tmp_path / "of another job"} <= set(
        tmp_path.iterdir()
    )


def test_scratch_context_removes_checkpoints_on_exit(session, tmp_path):
    with short_lived_scratch():
        assert checkpoint(session.range(3)).count() == 3
    assert not [path for path in tmp_path.rglob("*") if path.is_file()]


def test_cluster_requires_configured_checkpoint_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_local_mode_falls_back_to_temporary_folder():
    recorded_dirs = []
    context = SimpleNamespace(
        master="local[4]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=recorded_dirs.append,
    )
    folder = get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))
    assert recorded_dirs == [folder]
    assert Path(folder).is_dir()
