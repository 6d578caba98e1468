"""Intermediate results go to the cluster's shared scratch directory, and user settings are respected."""

from types import SimpleNamespace

import pytest

from logweir import configure
from logweir.collection.parse import parse
from logweir.folders import Folder
from logweir.scratch import materialize, get_scratch_root


def make_fake_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_requires_checkpoint_dir():
    assert (
        get_scratch_root(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///work"})
        )
        == "hdfs:///work"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(make_fake_cluster_session({}))


def test_materialize_writes_under_scratch_root(spark):
    root = get_scratch_root(spark).removeprefix("file:")
    assert all(root in path for path in materialize(spark.range(3)).inputFiles())


def test_make_temporary_rejects_existing_folder(spark, tmp_path):
    with pytest.raises(FileExistsError):
        Folder(spark, str(tmp_path)).make_temporary()


def test_configure_overrides_only_settings_that_affect_results(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    with pytest.raises(RuntimeError, match="configure"):
        parse(session.sql("SELECT '{}' AS value"))
    configure(session)
    assert session.conf.get("spark.sql.session.timeZone") == "UTC"
    assert session.conf.get("spark.sql.shuffle.partitions") == "3"
