"""Reports over the stored lake: listings, checks and per-snapshot statistics.

All of them read the lake page table; none needs a finished current table.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagelake import sinks
from pagelake.config import spec_for
from pagelake.functions import json
from pagelake.functions import paths
from pagelake.operators import snapshots
from pagelake.session import new_work_dir
from pagelake.sources import tables
from pagelake.sources.lake import json_objects, under_prefix


def objects_of(lake: DataFrame) -> DataFrame:
    """One row per stored object: object_name, landed_at."""
    return lake.groupBy("object_name").agg(F.min("landed_at").alias("landed_at"))


def lake_listing(spark: SparkSession, tables_dir: str, prefix: str = "") -> DataFrame:
    """Every object below a prefix, at any depth, with its top folder and
    whether it is a JSON file (name ends in '.json')."""
    objects = objects_of(under_prefix(tables.lake(spark, tables_dir).select("object_name", "landed_at"), prefix))
    return objects.select(
        "object_name",
        paths.top_folder("object_name").alias("top_folder"),
        paths.is_json_name("object_name").alias("is_json"),
        "landed_at",
    )


def file_count(spark: SparkSession, tables_dir: str, prefix: str = "clube/raw/") -> DataFrame:
    """Exactly one row: the number of objects below a prefix, JSON or not, and
    whether the prefix is empty. A global aggregate yields its row even when
    nothing matches."""
    names = under_prefix(tables.lake(spark, tables_dir).select("object_name"), prefix).distinct()
    return names.agg(
        F.count(F.lit(1)).alias("n_objects"),
        F.count_if(paths.is_json_name("object_name")).alias("n_json"),
    ).select(
        F.lit(prefix).alias("prefix"),
        "n_objects",
        "n_json",
        (F.col("n_objects") == 0).alias("is_empty"),
    )


def file_date_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot date in each JSON object name, and whether it is a real date."""
    names = json_objects(tables.lake(spark, tables_dir).select("object_name")).distinct()
    text = paths.date_text("object_name")
    return names.select(
        "object_name",
        text.alias("date_text"),
        paths.calendar_date(text).alias("file_date"),
    ).withColumn("valid", F.col("file_date").isNotNull())


def validation_reasons(lake: DataFrame) -> DataFrame:
    """First failing check of every object that a build must not read.

    In order: 'not json name', 'no date', 'bad date', 'bad json' (not a JSON
    array), 'bad page' (an element lacks 'pagination' or 'items').
    """
    summary = snapshots.object_summary(lake)
    reason = (
        F.when(~paths.is_json_name("object_name"), F.lit("not json name"))
        .when(F.col("date_text").isNull(), F.lit("no date"))
        .when(F.col("file_date").isNull(), F.lit("bad date"))
        .when(~F.col("text_ok"), F.lit("bad json"))
        .when(F.col("bad_page"), F.lit("bad page"))
    )
    return summary.select("object_name", reason.alias("reason")).where(F.col("reason").isNotNull())


def snapshot_validation(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Check every lake object and store the failing ones as a quarantine table."""
    bad = validation_reasons(tables.lake(spark, tables_dir))
    path = quarantine_dir or f"{new_work_dir(spark, 'lake')}/_quarantine"
    sinks.write_table(bad, path)
    return spark.read.parquet(path)


def snapshot_scan(spark: SparkSession, tables_dir: str, entity: str = "clubs") -> DataFrame:
    """The page table of an entity: one row per stored page with lineage and pagination."""
    spec = spec_for(tables.specs(spark, tables_dir), entity)
    pages = snapshots.snapshot_pages(tables.lake(spark, tables_dir), spec.prefix, "undated")
    return pages.select(
        "file_name",
        "file_date",
        F.col("page_no").cast("int").alias("page_no"),
        json.get("page", "pagination", "pageCurrent", type_="bigint").alias("page_current"),
        json.get("page", "pagination", "pageTotal", type_="bigint").alias("page_total"),
        F.size(json.get("page", "items", type_="array<variant>")).cast("int").alias("n_items"),
    )


def flat_items(spark: SparkSession, tables_dir: str, entity: str = "clubs") -> DataFrame:
    """Every item of every page of an entity with its lineage, before any de-duplication."""
    spec = spec_for(tables.specs(spark, tables_dir), entity)
    items = snapshots.snapshot_items(tables.lake(spark, tables_dir), spec).drop("landed_at")
    return items.withColumn("page_no", F.col("page_no").cast("int"))


def pagination_key_rows(spark: SparkSession, tables_dir: str, entity: str = "clubs") -> DataFrame:
    """Each page's pagination object exploded into one row per key and value
    (JSON text); a page without a pagination object gives one row of NULLs, one
    with an empty object none."""
    spec = spec_for(tables.specs(spark, tables_dir), entity)
    pages = snapshots.snapshot_pages(tables.lake(spark, tables_dir), spec.prefix, "undated")
    keys = json.as_object(json.get("page", "pagination"))
    return pages.where(keys.isNull() | (F.size(keys) > 0)).select(
        "file_name",
        F.col("page_no").cast("int").alias("page_no"),
        F.explode_outer(keys).alias("key", "_v"),
    ).select("file_name", "page_no", "key", F.to_json("_v").alias("value"))


def _items_everywhere(lake: DataFrame, mode: str = "skip") -> DataFrame:
    """Items of every snapshot in the lake: top_folder, file_name, file_date,
    page_no, item_pos, page (VARIANT) and item (VARIANT)."""
    pages = snapshots.pages_of(json_objects(lake), None, mode)
    return snapshots.explode_items(pages).withColumn("top_folder", paths.top_folder("file_name"))


def _valid_objects(lake: DataFrame, mode: str = "skip") -> DataFrame:
    """One row per snapshot object a ``mode`` read keeps: object_name, file_date."""
    parsed = snapshots.parsed_rows(json_objects(lake))
    return parsed.groupBy("object_name").agg(
        F.first("file_date").alias("file_date"),
        F.bool_and("text_ok").alias("text_ok"),
    ).where(F.col("text_ok") & (F.col("file_date").isNotNull() if mode == "skip" else F.lit(True))).drop("text_ok")


def daily_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity folder and snapshot date: objects, pages, items and ids."""
    lake = tables.lake(spark, tables_dir)
    objects = _valid_objects(lake).select(paths.top_folder("object_name").alias("top_folder"), "file_date", "object_name")
    per_object = objects.groupBy("top_folder", "file_date").agg(F.count(F.lit(1)).alias("n_objects"))
    pages = snapshots.pages_of(json_objects(lake), None, "skip").withColumn("top_folder", paths.top_folder("file_name"))
    per_page = pages.groupBy("top_folder", "file_date").agg(F.count(F.lit(1)).alias("n_pages"))
    items = snapshots.explode_items(pages).select(
        "top_folder", "file_date", json.get("item", "id", type_="bigint").alias("id")
    )
    per_item = items.groupBy("top_folder", "file_date").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count_distinct("id").alias("n_ids"),
        F.count_if(F.col("id").isNull()).alias("n_null_ids"),
    )
    keys = ["top_folder", "file_date"]
    return (
        per_object.join(per_page, keys, "left")
        .join(per_item, keys, "left")
        .select(
            *keys,
            "n_objects",
            F.coalesce("n_pages", F.lit(0)).alias("n_pages"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            F.coalesce("n_ids", F.lit(0)).alias("n_ids"),
            F.coalesce("n_null_ids", F.lit(0)).alias("n_null_ids"),
        )
    )


def approx_distinct_ids(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null ids per entity folder and date,
    0 for dates whose snapshots hold no item."""
    lake = tables.lake(spark, tables_dir)
    keys = ["top_folder", "file_date"]
    dates = _valid_objects(lake).select(paths.top_folder("object_name").alias("top_folder"), "file_date").distinct()
    ids = _items_everywhere(lake).groupBy(*keys).agg(F.approx_count_distinct(json.get("item", "id", type_="bigint"), rsd).alias("n"))
    return dates.join(ids, keys, "left").select(*keys, F.coalesce("n", F.lit(0)).cast("double").alias("approx_ids"))


def count_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot object: the record count the API declared against the
    distinct ids stored."""
    lake = tables.lake(spark, tables_dir)
    pages = snapshots.pages_of(json_objects(lake), None, "skip")
    declared = pages.groupBy("file_name").agg(
        F.max(json.get("page", "pagination", "countTotal", type_="bigint")).alias("declared")
    )
    items = snapshots.explode_items(pages).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count_distinct(json.get("item", "id", type_="bigint")).alias("n_ids"),
    )
    return (
        declared.join(items, "file_name", "left")
        .select(
            F.col("file_name").alias("object_name"),
            "declared",
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            F.coalesce("n_ids", F.lit(0)).alias("n_ids"),
        )
        .withColumn("matches", F.col("declared") == F.col("n_ids"))
    )


def snapshot_completeness(spark: SparkSession, tables_dir: str, entity: str = "clubs") -> DataFrame:
    """Per snapshot of an entity: pages, empty pages and items against the
    totals the API declared."""
    spec = spec_for(tables.specs(spark, tables_dir), entity)
    rows = json_objects(tables.lake(spark, tables_dir), spec.prefix)
    pages = snapshots.pages_of(rows, spec.prefix, "lenient")
    n_items = F.coalesce(F.size(json.get("page", "items", type_="array<variant>")), F.lit(0))
    declared_pages = json.get("page", "pagination", "pageTotal", type_="bigint")
    current = json.get("page", "pagination", "pageCurrent", type_="bigint")
    per_page = pages.select(
        "file_name",
        n_items.alias("_n"),
        declared_pages.alias("_dp"),
        current.alias("_cur"),
        json.get("page", "pagination", "countTotal", type_="bigint").alias("_ct"),
    )
    totals = per_page.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.count_if(F.col("_n") == 0).alias("n_empty"),
        F.max("_dp").alias("declared_pages"),
        F.sum("_n").alias("n_items"),
        F.max("_ct").alias("declared_items"),
    )
    # Distinct page numbers the API reported, counted against the declared total.
    currents = per_page.select("file_name", "_cur").distinct().join(totals.select("file_name", "declared_pages"), "file_name")
    seen = currents.groupBy("file_name").agg(
        F.count_if(F.col("_cur").between(F.lit(1), F.col("declared_pages"))).alias("_seen")
    )
    objects = _valid_objects(rows, mode="lenient").withColumnRenamed("object_name", "file_name")
    objects = objects.select("file_name", paths.date_text("file_name", spec.prefix).alias("file_date"))
    return (
        objects.join(totals, "file_name", "left")
        .join(seen, "file_name", "left")
        .select(
            "file_name",
            "file_date",
            F.coalesce("n_pages", F.lit(0)).cast("int").alias("n_pages"),
            F.coalesce("n_empty", F.lit(0)).cast("int").alias("n_empty"),
            "declared_pages",
            (F.col("declared_pages") - F.coalesce("_seen", F.lit(0))).alias("missing_pages"),
            F.coalesce("n_items", F.lit(0)).cast("bigint").alias("n_items"),
            "declared_items",
        )
    )


def within_snapshot_duplicates(spark: SparkSession, tables_dir: str, entity: str = "players") -> DataFrame:
    """Ids that occur in several items of one snapshot, with how many distinct
    versions (compared as parsed values) and the first page holding them."""
    spec = spec_for(tables.specs(spark, tables_dir), entity)
    rows = json_objects(tables.lake(spark, tables_dir), spec.prefix)
    items = snapshots.explode_items(snapshots.pages_of(rows, spec.prefix, "lenient"))
    keyed = items.select(
        "file_name",
        "page_no",
        json.get("item", spec.key_field, type_="bigint").alias("id"),
        json.canonical("item").alias("_v"),
    ).where(F.col("id").isNotNull())
    return (
        keyed.groupBy("file_name", "id")
        .agg(
            F.count(F.lit(1)).cast("int").alias("n"),
            F.count_distinct("_v").cast("int").alias("n_versions"),
            F.min("page_no").cast("int").alias("first_page"),
        )
        .where(F.col("n") > 1)
        .select("file_name", paths.date_text("file_name", spec.prefix).alias("file_date"), "id", "n", "n_versions", "first_page")
    )


def late_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots that landed after a newer snapshot of the same entity folder.

    A range window over landing time finds, per object, the greatest date among
    objects of its folder that landed strictly earlier; when that date is newer
    than its own, the object arrived late. Objects are one row each, so the
    window stays small.
    """
    lake = tables.lake(spark, tables_dir)
    names = objects_of(json_objects(lake.select("object_name", "landed_at")))
    text = paths.date_text("object_name")
    dated = names.select(
        "object_name",
        paths.top_folder("object_name").alias("top_folder"),
        F.when(paths.calendar_date(text).isNotNull(), text).alias("file_date"),
        "landed_at",
    ).where(F.col("file_date").isNotNull())
    earlier = Window.partitionBy("top_folder").orderBy(F.unix_micros("landed_at")).rangeBetween(Window.unboundedPreceding, -1)
    return (
        dated.withColumn("_newest_before", F.max("file_date").over(earlier))
        .where(F.col("_newest_before") > F.col("file_date"))
        .select(
            "object_name",
            "top_folder",
            "file_date",
            "landed_at",
            F.col("_newest_before").alias("newer_date"),
            F.datediff(paths.utc_date("landed_at"), F.to_date("file_date")).cast("int").alias("delay_days"),
        )
    )


def _field_kinds(items: DataFrame) -> DataFrame:
    """Every field path of the items with its JSON kind: one row per value.

    Nested objects are opened level by level until none is left; paths join
    keys with a NUL byte.
    """
    level = items.select(
        F.explode(json.as_object("item")).alias("path", "value"), "file_date"
    ).select("path", "value", "file_date", F.lit(0).alias("depth"))
    levels = [level]
    while not level.where(json.kind("value") == "object").isEmpty():
        level = level.where(json.kind("value") == "object").select(
            F.col("path"), F.explode(json.as_object("value")).alias("_k", "_v"), "file_date"
        ).select(F.concat("path", F.lit("\u0000"), "_k").alias("path"), F.col("_v").alias("value"), "file_date", F.lit(len(levels)).alias("depth"))
        levels.append(level)
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out.select("path", "depth", "file_date", json.kind("value").alias("kind"))


def _merge_type(path: str, kinds: dict[str, set[str]]) -> str:
    found = kinds.get(path, set()) - {"null"}
    if not found:
        return "STRING"
    if found == {"integer"}:
        return "BIGINT"
    if found <= {"integer", "decimal"}:
        return "DOUBLE"
    if found == {"string"}:
        return "STRING"
    if found == {"boolean"}:
        return "BOOLEAN"
    if found == {"object"}:
        prefix = path + "\u0000"
        children = sorted({p[len(prefix):].split("\u0000")[0] for p in kinds if p.startswith(prefix)})
        inner = ", ".join(f"{c}: {_merge_type(prefix + c, kinds)}" for c in children)
        return f"STRUCT<{inner}>"
    return "STRING"


def item_schema(spark: SparkSession, tables_dir: str, entity: str = "players") -> DataFrame:
    """One schema for an entity's items over its whole history.

    Value kinds are counted per field path on the cluster; only the small set
    of (path, kinds) comes back to build the type text of each field.
    """
    spec = spec_for(tables.specs(spark, tables_dir), entity)
    rows = json_objects(tables.lake(spark, tables_dir), spec.prefix)
    items = snapshots.explode_items(snapshots.pages_of(rows, spec.prefix, "skip"))
    kinds = _field_kinds(items)
    found = kinds.groupBy("path").agg(F.collect_set("kind").alias("kinds")).collect()
    kind_map = {r["path"]: set(r["kinds"]) for r in found}
    counts = kinds.where(F.col("depth") == 0).groupBy("path").agg(
        F.count(F.lit(1)).alias("n_present"), F.count_if(F.col("kind") == "null").alias("n_null")
    )
    types = spark.createDataFrame(
        [(p, _merge_type(p, kind_map)) for p in kind_map if "\u0000" not in p], "path string, data_type string"
    )
    return counts.join(types, "path").select(F.col("path").alias("field"), "data_type", "n_present", "n_null")


def schema_drift_report(spark: SparkSession, tables_dir: str, entity: str = "players") -> DataFrame:
    """Per top-level item field and JSON kind: first and last snapshot date and items."""
    spec = spec_for(tables.specs(spark, tables_dir), entity)
    rows = json_objects(tables.lake(spark, tables_dir), spec.prefix)
    items = snapshots.explode_items(snapshots.pages_of(rows, spec.prefix, "skip"))
    fields = items.select("file_date", F.explode(json.as_object("item")).alias("field", "value"))
    return fields.groupBy("field", json.kind("value").alias("kind")).agg(
        F.min("file_date").alias("first_date"),
        F.max("file_date").alias("last_date"),
        F.count(F.lit(1)).alias("n_items"),
    )


@F.pandas_udf(T.StringType())
def nfc_trimmed(names: pd.Series) -> pd.Series:
    """Unicode NFC form with surrounding white space removed (Arrow batches)."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip())


def name_variants(spark: SparkSession, tables_dir: str, entity: str = "players") -> DataFrame:
    """Records whose name arrived in forms that differ only by Unicode
    composition or surrounding white space.

    Items are first reduced to distinct (id, raw name) pairs on the JVM, so the
    Python normalisation runs once per distinct name, not once per item.
    """
    spec = spec_for(tables.specs(spark, tables_dir), entity)
    rows = json_objects(tables.lake(spark, tables_dir), spec.prefix)
    items = snapshots.explode_items(snapshots.pages_of(rows, spec.prefix, "skip"))
    pairs = (
        items.select(
            json.get("item", spec.key_field, type_="bigint").alias("id"),
            json.get("item", "name", type_="string").alias("name"),
            "file_date",
        )
        .where(F.col("id").isNotNull() & F.col("name").isNotNull())
        .groupBy("id", "name")
        .agg(F.min("file_date").alias("_first"), F.max("file_date").alias("_last"))
    )
    return (
        pairs.withColumn("norm_name", nfc_trimmed("name"))
        .groupBy("id", "norm_name")
        .agg(
            F.count(F.lit(1)).cast("int").alias("n_variants"),
            F.min("_first").alias("first_date"),
            F.max("_last").alias("last_date"),
        )
        .where(F.col("n_variants") >= 2)
    )


def snapshot_relayout(spark: SparkSession, tables_dir: str, entity: str = "clubs", out_root: str | None = None) -> DataFrame:
    """Rewrite an entity's snapshots as date-partitioned JSON lines.

    Each valid snapshot goes to ``<prefix>raw/snapshot_date=<file_date>/`` as
    one ``{"page_no": n, "page": {...}}`` object per line, the page unchanged
    in value. Rewriting replaces only the dates written (dynamic partition
    overwrite); snapshots with no real date or invalid JSON are left out and
    listed in ``<prefix>raw/_relayout_rejected``. Returns the layout read back.
    """
    spec = spec_for(tables.specs(spark, tables_dir), entity)
    lake = tables.lake(spark, tables_dir)
    root = out_root or new_work_dir(spark, "lake")
    target = f"{root}/{spec.prefix}raw"
    pages = snapshots.pages_of(json_objects(lake, spec.prefix), spec.prefix, "skip")
    line = F.to_json(F.struct(F.col("page_no").cast("int").alias("page_no"), F.col("page").alias("page")))
    (
        pages.select(line.alias("value"), F.col("file_date").alias("snapshot_date"))
        .repartition("snapshot_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_date")
        .text(target)
    )
    sinks.write_table(snapshots.rejected_snapshots(lake, spec.prefix, mode="skip"), f"{target}/_relayout_rejected")
    back = spark.read.schema("value string, snapshot_date string").text(target)
    parsed = json.parse(F.col("value"))
    return back.select(
        F.col("snapshot_date").alias("file_date"),
        json.get(parsed, "page_no", type_="int").alias("page_no"),
        json.get(parsed, "page", "pagination", "pageCurrent", type_="bigint").alias("page_current"),
        F.size(json.get(parsed, "page", "items", type_="array<variant>")).cast("int").alias("n_items"),
    )
