"""Session-level helpers: where jobs keep their tables and state."""

from __future__ import annotations

import tempfile
import time
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

WORK_ROOT_CONF = "barlake.work.root"
LOCK_WAIT_S = 1800


def work_root(spark: SparkSession) -> str:
    """Shared folder for lake tables, staging and streaming state.

    Taken from ``barlake.work.root`` if set, else from the cluster's
    ``spark.checkpoint.dir`` (a shared file system on a cluster). Only a
    local-mode session without either setting gets a fresh temporary folder,
    which is then also used as its checkpoint directory.
    """
    root = spark.conf.get(WORK_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir (or barlake.work.root) to a shared folder")
    root = tempfile.mkdtemp(prefix="barlake-")
    sc.setCheckpointDir(root + "/checkpoints")
    spark.conf.set(WORK_ROOT_CONF, root)
    return root


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the store that Spark reads ``path`` from."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, as Spark writes tables, rather than one file."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path_exists(spark, path) and target.getFileSystem(
        spark._jsc.hadoopConfiguration()).getFileStatus(target).isDirectory()


@contextmanager
def exclusive(spark: SparkSession, path: str, wait_s: float = LOCK_WAIT_S) -> Iterator[None]:
    """Hold the lock file ``path``, waiting up to ``wait_s`` seconds for another holder.

    A run that is killed while it holds the lock leaves the file behind. It is
    never removed by others: the table may need a look before it is written again.
    """
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = target.getFileSystem(spark._jsc.hadoopConfiguration())

    def taken() -> bool:
        try:
            return store.createNewFile(target)
        except Py4JJavaError:
            if store.exists(target):  # another writer was faster
                return False
            raise

    deadline = time.monotonic() + wait_s
    while not taken():
        if time.monotonic() > deadline:
            raise TimeoutError(f"another writer holds {path}; delete the file if no such run exists")
        time.sleep(0.5)
    try:
        yield
    finally:
        store.delete(target, False)


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A folder under the work root for one job's output."""
    return "/".join([work_root(spark), *parts])
