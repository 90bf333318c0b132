from types import SimpleNamespace

import pytest

from spokeflow.paths import exists, qualify_path
from spokeflow.scratch import (
    materialize_with_count,
    create_scratch_folder,
    scratch_scope,
    get_checkpoint_folder,
)


def make_stub_session(master: str, **settings):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_cluster_requires_checkpoint_dir():
    assert (
        get_checkpoint_folder(
            make_stub_session("yarn", **{"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(make_stub_session("yarn"))


def test_materialize_writes_to_checkpoint_dir(spark):
    df, count = materialize_with_count(spark.range(5))
    assert count == df.count() == 5
    checkpoint_dir = qualify_path(spark, get_checkpoint_folder(spark))
    assert all(
        qualify_path(spark, file).startswith(checkpoint_dir) for file in df.inputFiles()
    )


def test_scratch_scope_removes_only_its_own_folders_on_error(spark):
    outer_dir = create_scratch_folder(spark, "outer")
    with pytest.raises(ZeroDivisionError), scratch_scope(spark):
        inner_dir = create_scratch_folder(spark, "inner")
        raise ZeroDivisionError
    assert exists(spark, outer_dir) and not exists(spark, inner_dir)


def test_qualify_path_resolves_nonexistent_path_under_mount_point(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.made-up.link./data", tmp_path.as_uri()
    )
    assert (
        qualify_path(spark, "viewfs://made-up/data/new/a b/")
        == f"file:{tmp_path}/new/a b"
    )
