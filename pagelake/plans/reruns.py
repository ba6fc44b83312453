"""Current tables that stay right when a rerun overwrites a snapshot.

Overwriting can withdraw records, and a withdrawn record gives way to the next
best item of its id. All versions of all objects are therefore candidates, each
with the landings between which it is in the lake. Of those that are there all
the time only the best one per id can ever win, so few candidates per id remain.
The result is a log: which item each id has after every landing that touches it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagelake import sinks
from pagelake.functions import json, paths
from pagelake.operators import snapshots
from pagelake.operators.latest import latest_per_key
from pagelake.operators.ordinal import position_within
from pagelake.plans.extract import PAGE_KEY, attempt_landings
from pagelake.session import new_work_dir
from pagelake.sources import tables

ITEM = ["name", "file_date", "file_name", "item"]


def landing_order(landings: DataFrame, stored: DataFrame) -> DataFrame:
    """Number the landings of each entity and find what they replace.

    ``landings`` has ``entity``, ``object_name``, ``run_id``, ``attempt`` and
    ``started_at``, ``stored`` the ``object_name`` of everything in the lake before.
    Adds ``landing`` (from 1), ``until`` (the landing that replaces this one, or
    null) and ``replaces`` (an object of this name was there).
    """
    by_time = ["started_at", "run_id", "attempt"]
    same_name = Window.partitionBy("object_name").orderBy("landing")
    numbered = landings.withColumn("landing", F.row_number().over(Window.partitionBy("entity").orderBy(*by_time)))
    known = stored.select("object_name", F.lit(True).alias("known")).distinct()
    return (
        numbered.join(known, "object_name", "left")
        .withColumn("until", F.lead("landing").over(same_name))
        .withColumn("replaces", F.coalesce("known", F.lit(False)) | (F.row_number().over(same_name) > 1))
        .drop("known", "started_at")
    )


def change_log(candidates: DataFrame, landings: DataFrame) -> DataFrame:
    """The item of each id before and after every landing that may change it.

    ``candidates`` has ``entity``, ``id``, ``since`` and ``until`` (the landings at
    which its object appeared, 0 for the beginning, and was replaced), the item's
    place and the columns ``ITEM``. Returns the landing's columns, ``id``,
    ``before`` and ``after`` (structs, null without an item).
    """
    first_of_object = latest_per_key(candidates, ["entity", "id", "file_name", "since"])
    lasting = (F.col("since") == 0) & F.col("until").isNull()
    best = latest_per_key(first_of_object.where(lasting), ["entity", "id"]).unionByName(first_of_object.where(~lasting))
    place = F.struct(F.col("file_date").isNull(), -F.unix_date(F.to_date("file_date")), "page_no", "item_pos", "file_name")
    best = best.select("entity", "id", "since", "until", place.alias("place"), F.struct(*ITEM).alias("found"))
    touched = best.where("since > 0").select("entity", "id", F.col("since").alias("landing"))
    touched = touched.unionByName(best.where("until is not null").select("entity", "id", F.col("until").alias("landing"))).distinct()
    touched = touched.withColumnsRenamed({"entity": "own_entity", "id": "own_id"})
    both = best.join(touched, (F.col("entity") == F.col("own_entity")) & F.col("id").eqNullSafe(F.col("own_id")))
    now, until = F.col("landing"), F.coalesce("until", F.lit(1 << 30))
    there_before, there_after = (F.col("since") < now) & (until >= now), (F.col("since") <= now) & (until > now)
    items = both.groupBy("entity", "landing", "id").agg(
        F.min_by("found", F.when(there_before, F.col("place"))).alias("before"),
        F.min_by("found", F.when(there_after, F.col("place"))).alias("after"),
    )
    return items.join(landings.drop("until"), ["entity", "landing"])


def table_after(log: DataFrame, start: DataFrame, entity: str, landing: int) -> DataFrame:
    """An entity's current table (``id`` and the columns ``ITEM``) after a landing.

    ``start`` is its table before the first landing, with the same columns.
    """
    own = log.where((F.col("entity") == entity) & (F.col("landing") <= landing))
    last = own.groupBy("id").agg(F.max_by(F.struct("after"), "landing").alias("last"))
    untouched = start.join(last.select(F.col("id").alias("own_id")), F.col("id").eqNullSafe(F.col("own_id")), "left_anti")
    return last.where("last.after is not null").select("id", "last.after.*").unionByName(untouched.select("id", *ITEM))


def _items(pages: DataFrame, entity, *kept: str) -> DataFrame:
    """Candidates from snapshot pages (``file_name``, ``file_date``, ``page_no``, ``page`` and more)."""
    items = snapshots.explode_items(pages)
    own_id, name = json.get("item", "id", type_="bigint"), json.get("item", "name", type_="string")
    return items.select(entity.alias("entity"), own_id.alias("id"), name.alias("name"), "file_name", "file_date", "page_no", "item_pos", "item", *kept)


def replay_landings(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Land the recorded runs one after the other on the stored lake.

    Returns the change log and the tables before the first landing (``entity``,
    ``id`` and the columns ``ITEM``). Undated and broken objects count as in
    ``bronze_lenient``.
    """
    specs, lake = tables.specs(spark, tables_dir), tables.lake(spark, tables_dir)
    outcomes, attempts = attempt_landings(spark, tables_dir)
    attempts = attempts.where("failure is null").select("entity", "object_name", "run_id", "attempt", "started_at")
    landings = sinks.stored(landing_order(attempts, lake.select("object_name")), "landings")

    pages = outcomes.where("ok").join(landings, ["run_id", "attempt", "entity"])
    numbers = position_within(pages.select(*PAGE_KEY), PAGE_KEY[:-1], "page_no", "place")
    date = paths.date_text("object_name")
    landed = pages.join(numbers, PAGE_KEY).select(
        "entity", F.col("object_name").alias("file_name"), F.when(paths.calendar_date(date).isNotNull(), date).alias("file_date"),
        F.col("place").alias("page_no"), json.parse("body").alias("page"), F.col("landing").alias("since"), "until",
    )
    candidates = _items(landed.withColumnRenamed("entity", "own"), F.col("own"), "since", "until")
    replaced = landings.groupBy(F.col("object_name").alias("file_name")).agg(F.min("landing").alias("until"))
    for spec in specs.values():
        stored = _items(snapshots.snapshot_pages(lake, spec.prefix, "lenient"), F.lit(spec.entity)).withColumn("since", F.lit(0))
        candidates = candidates.unionByName(stored.join(F.broadcast(replaced), "file_name", "left"))
    candidates = sinks.stored(candidates, "candidates")
    start = latest_per_key(candidates.where("since = 0"), ["entity", "id"]).select("entity", "id", *ITEM)
    return change_log(candidates, landings), start


def rerun_corrections(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Every record that the overwriting of a snapshot added, changed or removed.

    A change is one of the name or of the snapshot date. The change log and the
    tables before it are stored at ``landings`` and ``bronze_start`` below
    ``lake_root``; ``table_after`` gives the current table after any landing.
    """
    root = lake_root or new_work_dir(spark, "lake")
    log, start = replay_landings(spark, tables_dir)
    start.write.mode("overwrite").parquet(f"{root}/bronze_start")
    log.write.mode("overwrite").partitionBy("entity").parquet(f"{root}/landings")
    log = spark.read.schema(log.schema).parquet(f"{root}/landings")
    change = (
        F.when(F.col("before").isNull(), F.when(F.col("after").isNotNull(), "added"))
        .when(F.col("after").isNull(), "removed")
        .when(~F.col("before.name").eqNullSafe(F.col("after.name")) | ~F.col("before.file_date").eqNullSafe(F.col("after.file_date")), "changed")
    )
    return log.where("replaces").select(
        "entity", "object_name", "run_id", "attempt", "id", change.alias("change"),
        F.col("before.file_date").alias("old_date"), F.col("after.file_date").alias("new_date"),
    ).where("change is not null")
