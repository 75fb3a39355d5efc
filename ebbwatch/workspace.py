"""Helpers for the shared directory that stores checkpoints and default job output."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_DIR = "spark.checkpoint.dir"
_setup_lock = threading.Lock()


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset and get a temporary folder: on a
    cluster no other machine could read such a folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        root = spark.conf.get(_CHECKPOINT_DIR, None) or sc.getCheckpointDir()
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {_CHECKPOINT_DIR} to a folder that all executors share"
                )
            root = tempfile.mkdtemp(prefix="ebbwatch-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
    return root.rstrip("/")


def make_unique_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_root(spark)}/ebbwatch/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary path under the shared directory and delete it on exit, even after an error."""
    folder = make_unique_path(spark, purpose)
    try:
        yield folder
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, folder)
        fs.delete(hadoop_path, True)


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, using the cluster's default file system if it has no scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists. Supports any file system that Spark can read."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory. The path must exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in ``folder`` non-recursively, or return an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return [entry.getPath().getName() for entry in entries]
