"""The shared folder is never a folder that each host has for itself."""

from __future__ import annotations

import pytest

from qualis import session


def test_named_folder_is_used(spark):
    assert session.fresh_dir(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize(("master", "scheme", "shared"), [
    ("local[4]", "file", True), ("yarn", "hdfs", True), ("k8s://host", "file", False), ("spark://host:7077", "file", False)])
def test_clusters_need_a_shared_default(master, scheme, shared):
    if shared:
        session._refuse_own_disks(master, scheme)
    else:
        with pytest.raises(ValueError, match=r"spark.checkpoint.dir"):
            session._refuse_own_disks(master, scheme)


def test_default_folder_on_one_machine(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "getCheckpointDir", lambda self: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda self, key, default=None: default)
    assert session.shared_dir(spark) == session.DEFAULT_SHARED_DIR
