"""Where jobs put checkpoints and staged tables."""

import pytest

from spreadlens.session import shared_dir


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    """Stands in for a SparkContext: a master URL, settings and a checkpoint folder."""

    def __init__(self, master, values, checkpoint_dir=None):
        self.master = master
        self._conf = _Conf(values)
        self._checkpoint_dir = checkpoint_dir

    def getConf(self):
        return self._conf

    def getCheckpointDir(self):
        return self._checkpoint_dir

    def setCheckpointDir(self, path):
        self._checkpoint_dir = path


class _Session:
    def __init__(self, context):
        self.sparkContext = context


def test_configured_folder_is_used():
    session = _Session(_Context("yarn", {"spark.checkpoint.dir": "hdfs://shared/checkpoints/"}))
    assert shared_dir(session) == "hdfs://shared/checkpoints"


def test_cluster_without_shared_folder_is_refused():
    with pytest.raises(ValueError):
        shared_dir(_Session(_Context("spark://cluster:7077", {})))


def test_local_mode_gets_a_fresh_folder_once():
    context = _Context("local[2]", {})
    first = shared_dir(_Session(context))
    assert first and shared_dir(_Session(context)) == first
