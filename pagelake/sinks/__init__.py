"""Writers: current tables, CSV and JSON exports, the lake page table and images."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagelake.session import new_work_dir


def write_table(df: DataFrame, path: str) -> str:
    """Store a table as Parquet, replacing the previous one at the path."""
    df.write.mode("overwrite").parquet(path)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to a fresh folder of the cluster's shared one and read it back.

    What follows starts from the files: it does not repeat the work before, and
    does not depend on the executors that did it.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def flatten_nested(df: DataFrame) -> DataFrame:
    """Nested columns as JSON text, for formats that hold only scalars."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType)):
            cols.append(F.to_json(F.col(f.name), {"ignoreNullFields": "false"}).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


# Options that make a CSV round trip exact for quotes, commas, line breaks and
# padded text: RFC 4180 quoting, no trimming, NULL as an empty field.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str) -> str:
    """A folder of CSV parts with a header row; nested values as JSON text."""
    flatten_nested(df).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    return path


def records_as_json(df: DataFrame, key: str) -> DataFrame:
    """One JSON object text per row, keeping fields whose value is null."""
    return df.select(F.col(key), F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("json"))
