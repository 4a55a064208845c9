"""Where jobs keep checkpoints and outputs."""

from __future__ import annotations

import pytest

from recruitflow.session import work_root


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    # A stand-in for a cluster's SparkContext: no checkpoint folder set.
    master = "spark://cluster:7077"

    def getCheckpointDir(self):
        return None


class _Session:
    def __init__(self, values):
        self.conf = _Conf(values)
        self.sparkContext = _Context()


def test_cluster_without_shared_folder_is_refused():
    with pytest.raises(RuntimeError):
        work_root(_Session({}))


def test_configured_shared_folder_is_used():
    assert work_root(_Session({"spark.checkpoint.dir": "hdfs://nn/shared/"})) == \
        "hdfs://nn/shared"


def test_local_session_uses_its_setting(spark):
    assert work_root(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")
