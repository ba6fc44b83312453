"""Newest version of every record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def recency_order() -> list[Column]:
    """Rank of a snapshot item: newest date first (an undated snapshot last),
    then the earliest page, the earliest position in the page and the least
    object name."""
    return [
        F.col("file_date").desc_nulls_last(),
        F.col("page_no").asc(),
        F.col("item_pos").asc(),
        F.col("file_name").asc(),
    ]


def latest_per_key(df: DataFrame, key: str | list[str], order: list[Column] | None = None) -> DataFrame:
    """Keep, for each key, the whole row that ranks first; a NULL key is one key.

    ``row_number() == 1`` lets Catalyst insert a partial WindowGroupLimit before
    the shuffle, so each map task sends at most one row per key. A key that
    holds a third of all rows is reduced on the map side like any other.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*(order or recency_order()))
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
