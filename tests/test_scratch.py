"""Test that intermediate results are written to shared storage rather than a node's local disk."""

from types import SimpleNamespace

import pytest

from bilanlake.sources.scratch import materialize, shared_folder


def cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_folder_uses_configured_checkpoint_dir():
    session = cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    assert shared_folder(session).uri == "hdfs:///shared"


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session({}))


def test_materialize_writes_to_shared_folder(spark):
    df = materialize(spark.range(5), "test")
    root = shared_folder(spark).qualified().removeprefix("file:")
    assert df.count() == 5 and all(root in file for file in df.inputFiles())
