"""Where lineage cuts and job outputs go: the configured shared folder, a
temporary folder for a local session, and an error on a cluster without one."""

import os

import pytest
from pyspark.sql import functions as F

from gamelens.session import checkpoint_dir, cut_lineage, scratch_dir


class _Conf:
    def __init__(self, values):
        self.values = dict(values)

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


class _Context:
    def __init__(self, master):
        self.master = master

    def getConf(self):
        return _Conf({})


class _Session:
    """Stands in for a SparkSession: only the settings checkpoint_dir reads."""

    def __init__(self, master, values=()):
        self.conf = _Conf(values)
        self.sparkContext = _Context(master)


def test_configured_folder_is_used():
    session = _Session("spark://cluster:7077", {"spark.checkpoint.dir": "hdfs:///shared/ck"})
    assert checkpoint_dir(session) == "hdfs:///shared/ck"
    assert scratch_dir(session, "job").startswith("hdfs:///shared/ck/job-")


def test_local_session_gets_a_temporary_folder(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = _Session("local[2]")
    folder = checkpoint_dir(session)
    assert folder.startswith(str(tmp_path))
    assert session.conf.get("spark.checkpoint.dir") == folder


def test_cluster_without_a_shared_folder_is_refused():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_dir(_Session("yarn"))


def test_loops_leave_no_stale_cuts_and_keep_true_size_estimates(spark):
    folder = checkpoint_dir(spark)
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    rows = cut_lineage(spark.range(1000).select("id", (F.col("id") + 1).alias("next")))
    for _ in range(30):
        other = rows.select(F.col("id").alias("next"), F.col("next").alias("after"))
        rows = cut_lineage(rows.join(other, "next", "left").select("id", "next"), replaces=rows)
    assert len(set(os.listdir(folder)) - before) == 1
    estimate = int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    assert rows.count() == 1000 and estimate < 200_000
