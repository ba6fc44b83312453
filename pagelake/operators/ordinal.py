"""Positions of rows inside groups that may be very large."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagelake.session import new_work_dir

# Rows per block when numbering inside a group; bounds the rows one window
# task sorts however large a single group grows.
DEFAULT_BLOCK = 1 << 16


def position_within(
    df: DataFrame,
    group: list[str],
    order: str,
    out: str,
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add the 1-based position of each row inside its group, by ascending ``order``.

    ``order`` must be an integer column, unique inside a group. A plain
    ``row_number`` over the group would sort a whole group in one task, so one
    object holding a third of all pages would land on one executor. Instead
    the order values are cut into blocks: rows are numbered inside each
    (group, block), and each block is shifted by the row counts of the blocks
    before it, which come from a small per-block aggregate.
    """
    keyed = df.withColumn("_blk", F.floor(F.col(order) / F.lit(block)))
    counts = keyed.groupBy(*group, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, "_blk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.row_number().over(Window.partitionBy(*group, "_blk").orderBy(order))
    return (
        keyed.withColumn("_rn", local)
        .join(offsets, [*group, "_blk"])
        .withColumn(out, (F.col("_off") + F.col("_rn")).cast("int"))
        .drop("_blk", "_rn", "_off")
    )


def global_rank(df: DataFrame, order: list, out: str) -> DataFrame:
    """Add the 1-based position of each row in a total order over the whole frame.

    A window without a partition would pull every row into one task. Instead
    the frame is range-partitioned by the order (a distributed sort) and stored
    with the number of each range, so that every later step sees the same
    ranges. Rows are numbered inside their range, and each range is shifted by
    the sizes of those before it (one small row per range).
    """
    part = "_part"
    path = new_work_dir(df.sparkSession, "ranges")
    df.orderBy(*order).withColumn(part, F.spark_partition_id()).write.parquet(path)
    ranges = df.sparkSession.read.parquet(path)
    local = F.row_number().over(Window.partitionBy(part).orderBy(*order))
    sizes = ranges.groupBy(part).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(part, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (
        ranges.withColumn("_rn", local)
        .join(offsets, part)
        .withColumn(out, F.col("_off") + F.col("_rn"))
        .drop(part, "_rn", "_off")
    )
