"""Incremental current tables and change events from a stream of snapshot objects.

Snapshot objects arrive as files of lake page-table rows (``LAKE_SCHEMA``) in
a landing folder, each object whole inside one file. The file source's
checkpoint records which files were consumed; ``foreachBatch`` merges each
batch into the current table, which is published as a new complete version.

The merge keeps, per id, the item that ranks first by (file_date desc,
page_no, item_pos, file_name). That rule is associative and idempotent, so
the table after all arrivals equals the batch build whatever the arrival
order: a late older snapshot never wins, and a replayed batch changes
nothing. The ranking columns stay in the stored table for that reason.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagelake.config import EntitySpec
from pagelake.operators import snapshots
from pagelake.operators.latest import latest_per_key
from pagelake.sources.lake import LAKE_SCHEMA, json_objects
from pagelake.streaming import versioned

RANK_COLUMNS = ["file_name", "file_date", "page_no", "item_pos"]


def state_schema(spec: EntitySpec) -> str:
    fields = ", ".join(f"`{n}` {t}" for n, t in spec.item_fields)
    return f"{fields}, file_name string, file_date string, page_no int, item_pos int"


def _candidates(batch: DataFrame, spec: EntitySpec) -> DataFrame:
    """The best item per id inside one batch of arriving objects."""
    items = snapshots.snapshot_items(json_objects(batch, spec.prefix), spec)
    fields = [n for n, _ in spec.item_fields]
    return latest_per_key(items, spec.key_field).select(*fields, *RANK_COLUMNS)


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, spec: EntitySpec, table_dir: str) -> None:
    previous = versioned.latest_before(spark, table_dir, batch_id)
    schema = state_schema(spec)
    current = spark.read.schema(schema).parquet(previous) if previous else spark.createDataFrame([], schema)
    fields = [n for n, _ in spec.item_fields]
    merged = latest_per_key(current.unionByName(_candidates(batch, spec)), spec.key_field).select(*fields, *RANK_COLUMNS)
    versioned.publish(merged, table_dir, batch_id)


def lake_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LAKE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def start_incremental_bronze(
    spark: SparkSession,
    landing_dir: str,
    spec: EntitySpec,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that keeps ``table_dir`` equal to the batch build.

    A snapshot the batch build would reject (no real date, invalid JSON) fails
    the batch, and with it the query, naming the object.
    """
    stream = lake_stream(spark, landing_dir, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(
        lambda df, batch_id: merge_batch(spark, df, batch_id, spec, table_dir)
    ).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_bronze(spark: SparkSession, table_dir: str, spec: EntitySpec) -> DataFrame:
    """The newest published current table, with the batch build's columns."""
    fields = [n for n, _ in spec.item_fields]
    return versioned.read_current(spark, table_dir, state_schema(spec)).select(*fields, "file_name", "file_date")


# ---------------------------------------------------------------------------
# Change events


def _order_key(prefix: str = "") -> F.Column:
    """Struct whose minimum is the winning item: newest date, then least page,
    position and object name (an undated item after all dated ones)."""
    days = F.datediff(F.to_date(F.col(f"{prefix}file_date")), F.lit("1970-01-01"))
    return F.struct(
        F.coalesce(-days, F.lit(1 << 30)).alias("d"),
        F.col(f"{prefix}page_no").alias("p"),
        F.col(f"{prefix}item_pos").alias("i"),
        F.col(f"{prefix}file_name").alias("f"),
    )


def change_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, spec: EntitySpec, table_dir: str, events_dir: str
) -> None:
    """Fold the batch's objects in arrival order into the current table and
    append one event per id whose current item changed after an object.

    Per id, the state row and the id's best item of each arriving object form
    a short sequence; a running minimum over it gives the current item after
    each object. Rows per id are bounded by the objects in the batch.
    """
    key = spec.key_field
    fields = [n for n, _ in spec.item_fields]
    compared = spec.compared_fields
    previous = versioned.latest_before(spark, table_dir, batch_id)
    schema = state_schema(spec)
    current = spark.read.schema(schema).parquet(previous) if previous else spark.createDataFrame([], schema)

    arrivals = json_objects(batch, spec.prefix).groupBy("object_name").agg(F.min("landed_at").alias("landed_at"))
    items = snapshots.snapshot_items(json_objects(batch, spec.prefix), spec)
    per_object = latest_per_key(items, [key, "file_name"]).select(*fields, *RANK_COLUMNS)
    per_object = per_object.join(arrivals.withColumnRenamed("object_name", "file_name"), "file_name")
    seq = F.struct(F.col("landed_at"), F.col("file_name"))
    steps = per_object.select(*fields, *RANK_COLUMNS, seq.alias("_seq"), F.lit(False).alias("_state")).unionByName(
        current.select(*fields, *RANK_COLUMNS, F.lit(None).cast("struct<landed_at:timestamp,file_name:string>").alias("_seq"), F.lit(True).alias("_state"))
    )
    payload = F.struct(*[F.col(f) for f in fields], *[F.col(c) for c in RANK_COLUMNS])
    w = Window.partitionBy(key).orderBy(F.col("_seq").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    running = steps.select(
        key,
        "_seq",
        "_state",
        F.min(F.struct(_order_key().alias("k"), payload.alias("v"))).over(w).alias("_win"),
    )
    by_seq = Window.partitionBy(key).orderBy(F.col("_seq").asc_nulls_first())
    running = running.withColumn("_before", F.lag("_win").over(by_seq))
    same = [F.col(f"_win.v.{f}").eqNullSafe(F.col(f"_before.v.{f}")) for f in compared]
    changed = ~reduce(lambda a, b: a & b, same, F.lit(True))
    change = F.when(F.col("_before").isNull(), F.lit("insert")).when(changed, F.lit("update"))
    events = running.where(~F.col("_state")).select(
        F.col(key).alias("id"),
        F.col("_win.v.file_date").alias("file_date"),
        change.alias("change"),
        *[F.col(f"_win.v.{f}").alias(f) for f in compared],
        F.col("_seq.landed_at").alias("landed_at"),
        F.col("_seq.file_name").alias("object_name"),
    ).where(F.col("change").isNotNull())
    events.write.mode("overwrite").parquet(f"{events_dir.rstrip('/')}/batch={batch_id:012d}")
    final = latest_per_key(current.unionByName(per_object.select(*fields, *RANK_COLUMNS)), key).select(*fields, *RANK_COLUMNS)
    versioned.publish(final, table_dir, batch_id)


def start_change_feed(
    spark: SparkSession,
    landing_dir: str,
    spec: EntitySpec,
    table_dir: str,
    events_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = 1,
) -> StreamingQuery:
    """Start the stream that appends change events to ``events_dir``."""
    stream = lake_stream(spark, landing_dir, max_files_per_trigger)
    return (
        stream.writeStream.foreachBatch(
            lambda df, batch_id: change_batch(spark, df, batch_id, spec, table_dir, events_dir)
        )
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def read_events(spark: SparkSession, events_dir: str, spec: EntitySpec) -> DataFrame:
    compared = ", ".join(f"`{n}` {t}" for n, t in spec.item_fields if n != spec.key_field)
    schema = f"id bigint, file_date string, change string, {compared}, landed_at timestamp, object_name string"
    return spark.read.schema(schema).parquet(events_dir)


__all__ = [
    "current_bronze",
    "merge_batch",
    "read_events",
    "start_change_feed",
    "start_incremental_bronze",
]
