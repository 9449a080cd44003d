"""Where jobs keep their intermediate and written tables.

Jobs never pick a machine-local folder: they work under the shared folder the
session names as its checkpoint directory (``spark.checkpoint.dir``), which a
cluster points at a distributed file system.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = str(2 << 20)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs run inside hand rows to Python about 2 MB at a time instead of up to 64 MB.

    For rows with whole pages, where each Python worker would hold two such batches. A
    size that the session already sets stays as it is.
    """
    if spark.conf.get(_BATCH_SETTING, None):
        yield
        return
    spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(_BATCH_SETTING)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared folder configured: set spark.checkpoint.dir for this session"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/tarmac/{label}-{uuid.uuid4().hex}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def delete_own_path(spark: SparkSession, path: str) -> None:
    """Remove a folder this job created itself earlier in the same run."""
    fs, hpath = _fs_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names directly under ``path``; empty when it does not exist."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath))


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, hpath = _fs_path(spark, path)
    fs.create(hpath, True).close()
