"""Utilities for paths and scratch space on the cluster's shared file system.

Intermediate results are written as Parquet under ``spark.checkpoint.dir``, so they survive executor
loss and give the optimizer accurate size statistics for choosing a join strategy.

This is the only module in the library that deletes data. It only deletes randomly named paths
created by the current process.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_WORKSPACE = f"clickweir-{uuid.uuid4().hex}"

_claimed: set[str] = set()
_cleanup: ContextVar[ExitStack | None] = ContextVar("scratch_cleanup", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickweir-"))
    return sc.getCheckpointDir()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared root that is deleted when the process exits."""
    workspace = f"{get_shared_root(spark)}/{_WORKSPACE}"
    fs, hadoop_path = _get_filesystem_and_path(spark, workspace)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
    return f"{workspace}/{purpose}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a ``new_temp_path`` that is deleted when the active ``scratch_scope``, if any, exits."""
    path = new_temp_path(spark, "scratch")
    if (cleanup := _cleanup.get()) is not None:
        cleanup.callback(release, spark, register_temp_path(path))
    return path


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, is_result: bool = False
) -> DataFrame:
    """Truncate lineage by writing ``rows`` to Parquet and reading them back, in ``spark`` if given.

    If ``is_result`` is set, the data is kept after the enclosing ``scratch_scope`` exits.
    """
    spark = spark or rows.sparkSession
    path = new_temp_path(spark, "result") if is_result else new_scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete materialized scratch data on exit. The wrapped code must save its own results."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def get_filesystem_scheme(spark: SparkSession, path: str) -> str:
    """Return the file system's URI scheme for ``path``, such as ``file`` or ``hdfs``."""
    return _get_filesystem_and_path(spark, path)[0].getUri().getScheme()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it is the same on every node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a directory out of scratch space. Copy it across file systems or if the rename fails."""
    (src_fs, src_path), (dst_fs, dst_path) = _get_filesystem_and_path(
        spark, path
    ), _get_filesystem_and_path(spark, target)
    dst_fs.mkdirs(dst_path.getParent())
    if not (
        src_fs.getUri().equals(dst_fs.getUri()) and src_fs.rename(src_path, dst_path)
    ):
        copy = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").copy
        copy(
            src_fs, src_path, dst_fs, dst_path, False, spark._jsc.hadoopConfiguration()
        )


def register_temp_path(path: str) -> str:
    """Register a randomly named path this process will create, so ``release`` can delete it."""
    _claimed.add(path)
    return path


def release(spark: SparkSession, path: str) -> None:
    """Delete ``path`` if this process registered it; otherwise do nothing."""
    if path in _claimed:
        fs, hadoop_path = _get_filesystem_and_path(spark, path)
        fs.delete(hadoop_path, True)
        _claimed.discard(path)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
