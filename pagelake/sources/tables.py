"""Input tables of the jobs, read from one folder of Parquet tables.

A job takes the folder (``tables``) as a path argument; each table is
``<tables>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagelake.config import EntitySpec, specs_from_table
from pagelake.sources.lake import read_lake_table


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def lake(spark: SparkSession, tables: str) -> DataFrame:
    return read_lake_table(spark, f"{tables.rstrip('/')}/lake_pages.parquet")


def specs(spark: SparkSession, tables: str) -> dict[str, EntitySpec]:
    return specs_from_table(table(spark, tables, "entity_specs"))


def specs_frame(spark: SparkSession, tables: str) -> DataFrame:
    """The entity configuration as a (tiny, fixed-size) DataFrame for joins."""
    return table(spark, tables, "entity_specs")
