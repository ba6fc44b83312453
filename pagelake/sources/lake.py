"""The lake as Spark sees it: one row per stored page.

A lake holds snapshot objects. Each object is a JSON array of page envelopes.
We keep the lake as a *page table* with the columns of ``LAKE_SCHEMA``:

* ``object_name`` – path of the object below the lake root;
* ``page_pos`` – position key of the page inside the object. The object's text
  is '[' + the contents of its rows in ascending ``page_pos`` joined by ',' + ']'.
  When ``page_pos`` is NULL the object has exactly one row whose ``content`` is
  the whole object text (odd or foreign objects, and files read whole);
* ``landed_at`` – when the object was written;
* ``content`` – one page envelope as JSON text, or the whole text.

A page table can be read and written in parallel, unlike single-array files.
Files in the original one-array-per-object layout are read whole with
``read_object_files`` and give rows with a NULL ``page_pos``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LAKE_SCHEMA = T.StructType(
    [
        T.StructField("object_name", T.StringType()),
        T.StructField("page_pos", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("content", T.StringType()),
    ]
)

LAKE_COLUMNS = [f.name for f in LAKE_SCHEMA.fields]


def read_lake_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a lake stored as a page table (Parquet)."""
    return spark.read.parquet(path).select(*LAKE_COLUMNS)


def under_prefix(lake: DataFrame, prefix: str | None) -> DataFrame:
    """Rows of objects whose name starts with the prefix, at any depth.

    ``startswith`` is pushed to the Parquet scan as a string-prefix filter.
    """
    if not prefix:
        return lake
    return lake.where(F.col("object_name").startswith(prefix))


def json_objects(lake: DataFrame, prefix: str | None = None) -> DataFrame:
    """Rows of '.json' objects below a prefix: what a snapshot reader may read."""
    return under_prefix(lake, prefix).where(F.col("object_name").endswith(".json"))


def _relative_to(root: str, path: Column) -> Column:
    """A file URI made relative to a root folder, undoing URI encoding."""
    store = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"
    decoded = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.substr(F.regexp_replace(decoded, store, ""), F.lit(len(re.sub(store, "", root).rstrip("/")) + 2))


def read_object_files(spark: SparkSession, root: str, prefix: str = "", glob: str | None = None) -> DataFrame:
    """Read every file below ``root/prefix`` whole, as page-table rows.

    The object name is the file path below the root; ``landed_at`` is the file's
    modification time. Each file is one row, read by one task, so a lake of very
    large files is better kept as a page table.
    """
    reader = spark.read.format("text").option("wholetext", True).option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    base = f"{root.rstrip('/')}/{prefix}" if prefix else root
    try:
        df = reader.load(base)
    except Exception as exc:  # a missing folder is an empty listing
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], LAKE_SCHEMA)
        raise
    return df.select(
        _relative_to(root, F.col("_metadata.file_path")).alias("object_name"),
        F.lit(None).cast("int").alias("page_pos"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("content"),
    )


def list_files(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Every file below ``root/prefix`` at any depth: object_name, size, landed_at.

    Only file metadata is read. Spark's file index skips names that start with
    '_' or '.', and a missing folder gives an empty listing.
    """
    schema = T.StructType(
        [
            T.StructField("object_name", T.StringType()),
            T.StructField("size", T.LongType()),
            T.StructField("landed_at", T.TimestampType()),
        ]
    )
    base = f"{root.rstrip('/')}/{prefix}" if prefix else root
    try:
        df = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(base)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise
    return df.select(
        _relative_to(root, F.col("path")).alias("object_name"),
        F.col("length").alias("size"),
        F.col("modificationTime").alias("landed_at"),
    )
