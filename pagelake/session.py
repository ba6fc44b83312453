"""Where jobs keep what they write between stages.

Jobs that persist intermediate tables or stream state put them under the
shared folder the cluster names as its checkpoint directory, so that the
files outlive any single executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; an error when none is set."""
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir or call sparkContext.setCheckpointDir()"
        )
    return found.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared folder for one job run."""
    return f"{shared_dir(spark)}/pagelake/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether a Spark write to the folder committed (its _SUCCESS marker exists)."""
    return path_exists(spark, f"{folder.rstrip('/')}/_SUCCESS")


def list_dirs(spark: SparkSession, folder: str) -> list[str]:
    """Names of the sub-folders of a folder; empty when it does not exist."""
    fs, jpath = _fs(spark, folder)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory())
