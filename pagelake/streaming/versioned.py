"""A table published as one complete version per micro-batch.

A stream's ``foreachBatch`` writes the whole new table to
``<table_dir>/v=<batch id>``. A version is complete once its ``_SUCCESS``
marker exists, and readers take the newest complete version, so the table is
readable at every moment, also while a batch runs or after a crash. A batch
that is replayed after a failure rewrites its own version from the same
inputs and gives the same table; older versions are left in place for
readers that still use them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagelake.session import is_complete, list_dirs

PREFIX = "v="


def version_dir(table_dir: str, batch_id: int) -> str:
    return f"{table_dir.rstrip('/')}/{PREFIX}{batch_id:012d}"


def complete_versions(spark: SparkSession, table_dir: str) -> list[int]:
    found = []
    for name in list_dirs(spark, table_dir):
        if name.startswith(PREFIX) and is_complete(spark, f"{table_dir.rstrip('/')}/{name}"):
            found.append(int(name[len(PREFIX):]))
    return sorted(found)


def latest_before(spark: SparkSession, table_dir: str, batch_id: int) -> str | None:
    """The newest complete version written by an earlier batch."""
    earlier = [v for v in complete_versions(spark, table_dir) if v < batch_id]
    return version_dir(table_dir, earlier[-1]) if earlier else None


def read_current(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    """The newest complete version; an empty table before the first batch."""
    versions = complete_versions(spark, table_dir)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_dir(table_dir, versions[-1]))


def publish(df: DataFrame, table_dir: str, batch_id: int) -> str:
    path = version_dir(table_dir, batch_id)
    df.write.mode("overwrite").parquet(path)
    return path
