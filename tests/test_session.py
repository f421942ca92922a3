"""Where intermediate tables go, on one machine and on a cluster."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from orderlens.session import checkpoint_root


def session(master: str, **conf: str) -> SimpleNamespace:
    """Just the parts of a session that name folders."""
    settings = {key.replace("_", "."): value for key, value in conf.items()}
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None)
    return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default=None: settings.get(key, default)))


def test_cluster_needs_a_shared_folder():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(session("spark://host:7077", spark_sql_warehouse_dir="file:/work/warehouse"))


@pytest.mark.parametrize("master,conf,root", [
    ("local[2]", {"spark_sql_warehouse_dir": "file:/work/warehouse"}, "file:/work/warehouse/_checkpoints"),
    ("yarn", {"spark_sql_warehouse_dir": "hdfs://store/warehouse"}, "hdfs://store/warehouse/_checkpoints"),
    ("yarn", {"spark_checkpoint_dir": "/shared", "spark_sql_warehouse_dir": "file:/own"}, "/shared"),
])
def test_folder_for_intermediate_tables(master, conf, root):
    assert checkpoint_root(session(master, **conf)) == root
