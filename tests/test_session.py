"""Tests for the session helpers, including shared storage for intermediate results."""

from unittest.mock import Mock

import pytest

from lotlake.session import (
    build_session,
    materialize_for_join,
    run_concurrently,
    get_shared_folder,
    clone_session,
)


def make_session_without_shared_folder(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_uses_configured_checkpoint_dir(spark, lake):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_dir in materialize_for_join(spark.range(3)).inputFiles()[0]
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    assert checkpoint_dir in lake.location


def test_only_local_session_falls_back_to_temp_dir(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    local_session = make_session_without_shared_folder("local[2]")
    folder = get_shared_folder(local_session)
    local_session.sparkContext.setCheckpointDir.assert_called_once_with(folder)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_session_without_shared_folder("yarn"))


def test_run_concurrently_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(5).count) == [2, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)


@pytest.mark.usefixtures("like_a_cluster")
def test_cloned_session_inherits_config_without_modifying_original(spark):
    build_session(settings={"spark.executor.memory": "1g"})
    cloned_session = clone_session(spark, {"spark.sql.shuffle.partitions": "2"})
    assert cloned_session.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1"
    assert cloned_session.conf.get("spark.sql.shuffle.partitions") == "2"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
