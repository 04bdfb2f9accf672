"""Where jobs may keep their intermediate tables."""

import os

import pytest

from narrata.session import checkpoint_root, discard, written


class _Session:
    """A session's settings, without a cluster behind them."""

    def __init__(self, **settings):
        self.conf = self
        self.settings = settings

    def get(self, name, default=None):
        return self.settings.get(name, default)


def test_cluster_needs_a_shared_folder():
    for master in ("spark://host:7077", "yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            checkpoint_root(_Session(**{"spark.master": master}))
    assert checkpoint_root(_Session(**{"spark.master": "yarn", "spark.checkpoint.dir": "hdfs:///x/"})) == "hdfs:///x"


def test_discard_removes_only_written_tables(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "given"))
    given, own = spark.read.parquet(str(tmp_path / "given")), written(spark.range(5), "test")
    path = own.inputFiles()[0].removeprefix("file://")
    assert own.count() == 5 and os.path.exists(path)
    discard(own)
    discard(given)
    assert not os.path.exists(path) and given.count() == 5
