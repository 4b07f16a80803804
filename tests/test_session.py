"""Tests for the shared directory, session configuration and concurrent steps."""

from __future__ import annotations

import time
from pathlib import Path
from types import SimpleNamespace

import pytest

from skytally import session


def test_intermediate_results_are_written_to_shared_dir(spark):
    shared_dir = spark.conf.get(session.SHARED_DIR_SETTING)
    checkpoints_before = set(Path(shared_dir).rglob("rdd-*"))
    df = session.materialize(spark.range(3))
    assert set(Path(shared_dir).rglob("rdd-*")) - checkpoints_before
    assert df.count() == 3
    assert session.new_workspace_path(spark, "a").startswith(shared_dir)
    assert session.new_workspace_path(spark, "a") != session.new_workspace_path(
        spark, "a"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_dir_setting(master):
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=session.SHARED_DIR_SETTING):
        session.get_shared_dir(cluster_session)


def test_configure_preserves_existing_session_setting(spark):
    conf_key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    with session.overridden(spark, {conf_key: "2m"}):
        assert session.configure(spark).conf.get(conf_key) == "2m"
    assert spark.conf.get(conf_key) == session.LOCAL_SETTINGS[conf_key]


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    finished = []

    def slow_step() -> None:
        time.sleep(0.3)
        finished.append(True)

    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(spark, lambda: 1 / 0, slow_step)
    assert finished
    assert session.run_concurrently(spark, lambda: "first", spark.range(2).count) == [
        "first",
        2,
    ]
