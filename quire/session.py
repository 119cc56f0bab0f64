"""Session settings the jobs rely on, and the shared work folder.

The caller owns the session.  Jobs that must write intermediate tables or
checkpoints put them under ``spark.checkpoint.dir``, the shared folder the
cluster names for that purpose; a fresh sub-folder is taken per run.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Streaming state on local disk rather than on the JVM heap.
ROCKSDB = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

#: Settings that suit the jobs: adaptive execution re-plans joins with the
#: measured size of each side (broadcasting only what is actually small) and
#: splits skewed shuffle partitions; timestamps are read as UTC; streaming
#: de-duplication keeps its (unbounded, watermark-free) key state in RocksDB
#: on local disk.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
} | ROCKSDB


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Set session options for what is planned or started inside, and put the caller's own back."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def small_batches(spark: SparkSession):
    """Hand long texts, such as pages, to Python in batches of 4 MB instead of 64, for what is run or started inside.

    A Python worker holds several forms of its batch at a time, and an executor has a worker for every core.
    """
    return settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"})


def checkpoint_root(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``.

    On a local master without one, a private temporary folder is set as the
    checkpoint directory; on a cluster the setting is required, because a
    machine-local folder is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    root = tempfile.mkdtemp(prefix="quire-")
    spark.sparkContext.setCheckpointDir(root)
    return (spark.sparkContext.getCheckpointDir() or root).rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of job ``name``; it goes when the session's JVM ends."""
    own = os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
    folder = spark._jvm.org.apache.hadoop.fs.Path(own)
    system = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    system.mkdirs(folder)
    system.deleteOnExit(folder)
    return os.path.join(own, "data")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Give the folder ``source`` the unused name ``target`` on the same file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    system = path(source).getFileSystem(spark._jsc.hadoopConfiguration())
    if not system.rename(path(source), path(target)):
        raise OSError(f"could not move {source} to {target}")


def remove(spark: SparkSession, path: str) -> None:
    """Remove a folder that the running job wrote under its own :func:`work_dir` and has no more use for."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def spread(df, minimum: int | None = None):
    """Repartition narrow rows when they have fewer partitions than the cluster can run.

    A small table stored as one file is read as one partition, which would put
    the model fits that pass over it again and again in a single task.  Tables
    with response bodies or documents are never spread.
    """
    target = minimum or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def write_parts(df, out: str, column: str, values: tuple[str, ...], mode: str = "errorifexists") -> None:
    """Write ``df`` split by ``column``, with a folder for each of ``values`` even if no row has it."""
    df.write.mode(mode).partitionBy(column).parquet(out)
    for value in values:
        if not path_exists(df.sparkSession, f"{out}/{column}={value}"):
            df.sparkSession.createDataFrame([], df.drop(column).schema).write.parquet(f"{out}/{column}={value}")
