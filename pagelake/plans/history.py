"""Record history: versions over snapshot dates, day-to-day differences and a
resumable date-by-date replay of the current table."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagelake.config import EntitySpec, spec_for
from pagelake.functions import paths
from pagelake.operators import snapshots
from pagelake.operators.latest import latest_per_key
from pagelake.session import is_complete, new_work_dir
from pagelake.sources import tables
from pagelake.sources.lake import json_objects


def day_order():
    return [F.col("page_no").asc(), F.col("item_pos").asc(), F.col("file_name").asc()]


def day_items(lake: DataFrame, spec: EntitySpec, mode: str = "strict") -> DataFrame:
    """The item of each id on each snapshot date: least page, position, object."""
    items = snapshots.snapshot_items(lake, spec, mode)
    fields = [name for name, _ in spec.item_fields]
    return latest_per_key(items, [spec.key_field, "file_date"], day_order()).select(*fields, "file_date", "file_name")


def differs(spec: EntitySpec, left: str, right: str) -> Column:
    """True when any compared field differs; a missing field equals NULL."""
    same = [F.col(f"{left}.{f}").eqNullSafe(F.col(f"{right}.{f}")) for f in spec.compared_fields]
    return ~reduce(lambda a, b: a & b, same, F.lit(True))


def snapshot_dates(lake: DataFrame, spec: EntitySpec) -> DataFrame:
    """Distinct dates of the entity's valid snapshots, empty ones included."""
    parsed = snapshots.parsed_rows(json_objects(lake, spec.prefix), spec.prefix, strict=True)
    return parsed.where(F.col("_arr").isNotNull() | F.col("_page").isNotNull()).select("file_date").distinct()


def versions(day: DataFrame, spec: EntitySpec) -> DataFrame:
    """One row per id and version with its validity interval, from the items of each date.

    A version starts at an id's first date and wherever its item differs from
    the previous date it appeared on; dates where the id is absent change
    nothing. Rows per id are bounded by the number of snapshot dates.
    """
    key, fields = spec.key_field, spec.compared_fields
    by_date = Window.partitionBy(key).orderBy("file_date")
    with_prev = day.select(
        key,
        "file_date",
        F.struct(*fields).alias("cur"),
        F.lag(F.struct(*fields)).over(by_date).alias("prev"),
        F.lag("file_date").over(by_date).alias("_prev_date"),
    )
    starts = with_prev.where(F.col("_prev_date").isNull() | differs(spec, "cur", "prev"))
    return starts.select(
        F.col(key).alias("id"),
        F.col("file_date").alias("valid_from"),
        F.lead("file_date").over(by_date).alias("valid_to"),
        *[F.col(f"cur.{f}").alias(f) for f in fields],
    ).withColumn("is_current", F.col("valid_to").isNull())


def record_versions(spark: SparkSession, tables_dir: str, entity: str = "clubs") -> DataFrame:
    """Type-2 history of an entity: see ``versions``."""
    spec = spec_for(tables.specs(spark, tables_dir), entity)
    return versions(day_items(tables.lake(spark, tables_dir), spec), spec)


def snapshot_diff(spark: SparkSession, tables_dir: str, entity: str = "clubs") -> DataFrame:
    """Ids added, removed or changed between consecutive snapshot dates.

    Each day's items are tagged twice: as the current side of their own date
    and as the previous side of the next date. One aggregation per (date, id)
    then compares at most two rows, so no key can grow a large group.
    """
    spec = spec_for(tables.specs(spark, tables_dir), entity)
    key = spec.key_field
    lake = tables.lake(spark, tables_dir)
    fields = spec.compared_fields
    dates = snapshot_dates(lake, spec)
    # One row per snapshot date, so this window is tiny.
    pairs = dates.select("file_date", F.lag("file_date").over(Window.orderBy("file_date")).alias("prev_date"))
    day = day_items(lake, spec).select(key, "file_date", F.struct(*fields).alias("v"))
    as_cur = day.join(pairs.where(F.col("prev_date").isNotNull()), "file_date").select(
        key, "file_date", "prev_date", F.lit(True).alias("_cur"), "v"
    )
    as_prev = day.join(
        pairs.where(F.col("prev_date").isNotNull()).withColumnRenamed("file_date", "_next"),
        F.col("file_date") == F.col("prev_date"),
    ).select(key, F.col("_next").alias("file_date"), "prev_date", F.lit(False).alias("_cur"), "v")
    both = as_cur.unionByName(as_prev).groupBy("file_date", "prev_date", key).agg(
        F.max_by("v", F.col("_cur").cast("int")).alias("cur"),
        F.min_by("v", F.col("_cur").cast("int")).alias("prev"),
        F.bool_or("_cur").alias("in_cur"),
        F.bool_or(~F.col("_cur")).alias("in_prev"),
    )
    change = (
        F.when(F.col("in_cur") & ~F.col("in_prev"), F.lit("added"))
        .when(~F.col("in_cur") & F.col("in_prev"), F.lit("removed"))
        .when(differs(spec, "cur", "prev"), F.lit("changed"))
    )
    return both.select("file_date", "prev_date", F.col(key).alias("id"), change.alias("change")).where(
        F.col("change").isNotNull()
    )


def _dated_sources(lake: DataFrame, spec: EntitySpec) -> list[tuple[str, str]]:
    """Each snapshot date with a name that stands for all snapshots up to it."""
    rows = json_objects(lake, spec.prefix)
    text = F.xxhash64("object_name", "page_pos", "content")
    contents = rows.groupBy("object_name").agg(F.bit_xor(text).alias("code"), F.count("*").alias("n"))
    dated = contents.withColumn("file_date", paths.date_text("object_name", spec.prefix))
    codes = dated.groupBy("file_date").agg(F.sort_array(F.collect_list(F.struct("object_name", "code", "n"))).cast("string").alias("codes"))
    name, out = "", []
    for row in snapshot_dates(lake, spec).join(codes, "file_date").orderBy("file_date").collect():
        name = hashlib.sha256((name + row["codes"]).encode()).hexdigest()[:16]
        out.append((row["file_date"], name))
    return out


def daily_backfill(
    spark: SparkSession, tables_dir: str, entity: str = "clubs", work_dir: str | None = None
) -> DataFrame:
    """Replay the snapshot history one date at a time into the current table.

    After each date the table (``state``) and that date's counts (``stats``)
    are written below ``work_dir``, in folders named by the date and by the
    snapshots up to it. A rerun with the same folder therefore resumes after
    the last completed date, and repeats the dates from the first one whose
    snapshots are new or changed. Each step is a distributed job; only the list
    of dates passes through the driver.
    """
    spec = spec_for(tables.specs(spark, tables_dir), entity)
    key = spec.key_field
    fields = [name for name, _ in spec.item_fields]
    root = work_dir or new_work_dir(spark, "backfill")
    lake = tables.lake(spark, tables_dir)
    stats_schema = "file_date string, ids_total bigint, ids_new bigint, ids_changed bigint"

    steps = _dated_sources(lake, spec)
    if not steps:
        return spark.createDataFrame([], stats_schema)
    stats = {date: f"{root}/stats/{date}-{name}" for date, name in steps}
    missing = [date for date, _ in steps if not is_complete(spark, stats[date])]
    items = day_items(lake, spec)
    items_dir = f"{root}/day_items/{steps[-1][1]}"
    if missing and not is_complete(spark, items_dir):
        items.where(F.col("file_date").isin(missing)).write.mode("overwrite").partitionBy("file_date").parquet(items_dir)

    previous: str | None = None
    for date, name in steps:
        state_dir = f"{root}/state/{date}-{name}"
        if date in missing:
            day = spark.read.schema(items.schema).parquet(items_dir).where(F.col("file_date") == F.lit(date))
            day = day.select(*fields, "file_name", "file_date")
            prev = spark.createDataFrame([], day.schema) if previous is None else spark.read.schema(day.schema).parquet(previous)
            same_key = F.col(f"cur.{key}").eqNullSafe(F.col(f"prev.{key}"))
            joined = day.alias("cur").join(prev.alias("prev"), same_key, "left")
            new = F.col("prev.file_date").isNull()
            kept = prev.alias("prev").join(day.alias("cur"), same_key, "left_anti")
            kept.unionByName(day).write.mode("overwrite").parquet(state_dir)
            joined.agg(
                F.lit(date).alias("file_date"),
                F.lit(spark.read.parquet(state_dir).count()).cast("bigint").alias("ids_total"),
                F.count_if(new).alias("ids_new"),
                F.count_if(~new & differs(spec, "cur", "prev")).alias("ids_changed"),
            ).write.mode("overwrite").parquet(stats[date])
        previous = state_dir
    return spark.read.schema(stats_schema).parquet(*stats.values())
