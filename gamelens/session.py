"""Spark session settings the jobs are written for, and the shared checkpoint folder."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC calendar arithmetic and adaptive execution
# (partition coalescing after small shuffles, splitting of skewed join partitions).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state lives in RocksDB on local disk, not on the JVM heap, and
    # checkpoints only its changes.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = "local[*]", app_name: str = "gamelens",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above.

    On a cluster, pass ``master=None`` so that spark-submit decides. The shuffle
    partition count is left to the cluster's configuration unless
    ``shuffle_partitions`` is given; size it to the data (roughly shuffled
    bytes / 128 MB) and adaptive execution coalesces the small partitions.
    Local runs and tests pass a small number.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder that intermediate tables are written to.

    A cluster names it in ``spark.checkpoint.dir``; that setting is always used
    when present. Only a local session (a test, a laptop run) with the setting
    unset gets a fresh temporary folder of its own; on a cluster, a folder on
    the driver's disk would be invisible to the executors, so the setting is
    required there.
    """
    configured = (spark.conf.get("spark.checkpoint.dir", None)
                  or spark.sparkContext.getConf().get("spark.checkpoint.dir", None))
    if configured:
        return configured
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the driver and all executors")
    folder = tempfile.mkdtemp(prefix="gamelens-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new path in the checkpoint folder for a job's written tables; Spark creates it on write."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


# Folders of the cuts that are still in use, by the DataFrame that reads them; and all that are not deleted.
_cuts: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()
_written: dict[str, SparkSession] = {}


def cut_lineage(df: DataFrame, replaces: DataFrame | None = None) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and continue from the written copy.

    Used where a plan would otherwise grow with every iteration, where several
    passes read the same rows, and where a non-deterministic step must be
    computed once. The planner sees the true size of the copy, and a lost
    executor costs nothing that was written. Loops pass the previous cut as
    ``replaces``; its files are deleted once the new copy is written. The
    others go when the process ends.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, "cut")
    df.write.parquet(path)
    copy = spark.read.schema(df.schema).parquet(path)
    _cuts[copy] = path
    _written[path] = spark
    atexit.register(_delete, spark, path)
    if replaces is not None:
        release(replaces)
    return copy


def release(cut: DataFrame) -> None:
    """Delete the files of a lineage cut that nothing reads any more."""
    path = _cuts.pop(cut, None)
    if path is not None:
        _delete(cut.sparkSession, path)


def cuts_in_use() -> frozenset[str]:
    """The folders of all lineage cuts that are not deleted."""
    return frozenset(_written)


def settle(df: DataFrame, before: frozenset[str]) -> DataFrame:
    """Write ``df`` as a lineage cut and delete all others made since ``cuts_in_use`` returned ``before``.

    For the steps of a long job: nothing that led to the written rows is needed any more.
    """
    copy = cut_lineage(df)
    for path in _written.keys() - before - {_cuts[copy]}:
        _delete(_written[path], path)
    return copy


def _delete(spark: SparkSession, path: str) -> None:
    if _written.pop(path, None) is None:
        return
    context = spark.sparkContext
    if context._jsc is None:
        # The session has ended. A local one wrote to this machine; of a cluster's
        # shared folder, what is left is for its own clean-up.
        if context.master.startswith("local"):
            shutil.rmtree(path, ignore_errors=True)
        return
    target = context._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(context._jsc.hadoopConfiguration()).delete(target, True)
