"""Current ("bronze") tables: the newest version of every record of an entity.

Each job reads the lake page table and the entity configuration from a folder
of tables, builds the table with one plan and returns it. Jobs that store a
table write it below ``lake_root`` (a fresh folder in the shared checkpoint
folder when not given) and return what was written, read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake import sinks
from pagelake.config import EntitySpec, spec_for
from pagelake.functions import json
from pagelake.operators import fields, snapshots
from pagelake.operators.latest import latest_per_key
from pagelake.operators.ordinal import global_rank
from pagelake.session import new_work_dir
from pagelake.sources import tables
from pagelake.sources.lake import read_object_files


def current_table(items: DataFrame, spec: EntitySpec) -> DataFrame:
    """Newest item per key, taken whole: item fields, file_name, file_date."""
    fields = [name for name, _ in spec.item_fields]
    return latest_per_key(items, spec.key_field).select(*fields, "file_name", "file_date")


def build_current(lake: DataFrame, spec: EntitySpec, mode: str = "strict", as_of: str | None = None) -> DataFrame:
    """The current table of one entity, as a lazy plan with a single id shuffle."""
    items = snapshots.snapshot_items(lake, spec, mode)
    if as_of is not None:
        # Undated snapshots pass the date filter so that a strict build still
        # reaches them and fails; a lenient build keeps them, ranked last.
        items = items.where((F.col("file_date") <= F.lit(as_of)) | F.col("file_date").isNull())
    return current_table(items, spec)


def bronze_path(lake_root: str, spec: EntitySpec) -> str:
    return f"{lake_root.rstrip('/')}/{spec.prefix}bronze"


def _root(spark: SparkSession, lake_root: str | None) -> str:
    return lake_root or new_work_dir(spark, "lake")


def bronze_build(
    spark: SparkSession, tables_dir: str, entity: str = "clubs", lake_root: str | None = None, files: str | None = None
) -> DataFrame:
    """Turn an entity's dated snapshot history into its current table and store it.

    Reads only '.json' objects below the entity prefix; a snapshot without a
    real date or with invalid JSON fails the job, naming it. The table replaces
    the previous one at ``<lake_root>/<prefix>bronze``. With ``files``, the
    snapshots are the files below that folder instead of the lake page table.
    """
    spec = spec_for(tables.specs(spark, tables_dir), entity)
    lake = read_object_files(spark, files, spec.prefix) if files else tables.lake(spark, tables_dir)
    table = build_current(lake, spec)
    path = sinks.write_table(table, bronze_path(_root(spark, lake_root), spec))
    return spark.read.parquet(path)


def bronze_as_of(spark: SparkSession, tables_dir: str, entity: str = "clubs", as_of: str = "2024-07-31") -> DataFrame:
    """The current table as it stood on a past date: snapshots dated on or before it."""
    spec = spec_for(tables.specs(spark, tables_dir), entity)
    return build_current(tables.lake(spark, tables_dir), spec, as_of=as_of)


def bronze_lenient(spark: SparkSession, tables_dir: str, entity: str = "players", lake_root: str | None = None) -> DataFrame:
    """Current table of a lake with badly named or broken objects.

    An undated snapshot ranks after every dated one; a snapshot that is not
    valid JSON is skipped and reported in ``<prefix>bronze_rejected``.
    """
    spec = spec_for(tables.specs(spark, tables_dir), entity)
    lake = tables.lake(spark, tables_dir)
    root = _root(spark, lake_root)
    sinks.write_table(snapshots.rejected_snapshots(lake, spec.prefix, mode="lenient"), f"{bronze_path(root, spec)}_rejected")
    path = sinks.write_table(build_current(lake, spec, mode="lenient"), bronze_path(root, spec))
    return spark.read.parquet(path)


def bronze_refresh_all(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Rebuild and store the current table of every entity selected for one.

    Returns one row per entity and id with the fields all entities share.
    """
    lake = tables.lake(spark, tables_dir)
    root = _root(spark, lake_root)
    parts = []
    for spec in tables.specs(spark, tables_dir).values():
        if not spec.build_bronze:
            continue
        path = sinks.write_table(build_current(lake, spec), bronze_path(root, spec))
        parts.append(
            spark.read.parquet(path).select(
                F.lit(spec.entity).alias("entity"),
                F.col(spec.key_field).alias("id"),
                "name",
                "file_name",
                "file_date",
            )
        )
    return _union(spark, parts)


def all_fields_bronze(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Current tables with every field that items ever had, and their values one by one.

    Needs no list of fields: for each entity, one pass over its snapshots finds
    the columns and types of its table, which is stored at ``<prefix>bronze``.
    Undated and broken snapshots count as in ``bronze_lenient``. Returns one row
    per entity, record and value: entity, id, field (a path such as
    ``stats.pace``) and value as text.
    """
    lake, root = tables.lake(spark, tables_dir), _root(spark, lake_root)
    specs = tables.specs(spark, tables_dir)
    lineage = ["file_name", "file_date"]
    parts = []
    for spec in specs.values():
        items = snapshots.explode_items(snapshots.snapshot_pages(lake, spec.prefix, "lenient"))
        key = json.get("item", spec.key_field, type_="bigint").alias("id")
        parts.append(items.select(F.lit(spec.entity).alias("entity"), key, *lineage, "page_no", "item_pos", "item"))
    items = _union(spark, parts)
    found = fields.schemas(items, "entity")
    newest = latest_per_key(items, ["entity", "id"]).select("entity", "id", *lineage, "item")
    newest.write.partitionBy("entity").parquet(f"{root}/_newest_items")
    newest = spark.read.schema(newest.schema).parquet(f"{root}/_newest_items")
    for name, schema in found.items():
        table = fields.typed_columns(newest.where(F.col("entity") == name), schema, lineage)
        sinks.write_table(table, bronze_path(root, specs[name]))
    whole = newest.select("entity", "id", F.explode(json.as_object("item")).alias("field", "value"))
    return fields.scalar_values(whole)


def _union(spark: SparkSession, parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sort_by_recency(spark: SparkSession, tables_dir: str, entity: str = "clubs", lake_root: str | None = None) -> DataFrame:
    """The current table in recency order with each row's 1-based rank.

    Newest file_date first, then ascending id with a NULL id last. The rank is
    computed by a distributed sort (no single-partition window), and the table
    is stored in rank order.
    """
    spec = spec_for(tables.specs(spark, tables_dir), entity)
    table = build_current(tables.lake(spark, tables_dir), spec)
    order = [F.col("file_date").desc_nulls_last(), F.col(spec.key_field).asc_nulls_last()]
    ranked = global_rank(table, order, "rank")
    cols = ["rank", *table.columns]
    path = f"{_root(spark, lake_root)}/{spec.prefix}bronze_by_recency"
    stored = ranked.select(*cols).repartitionByRange("rank").sortWithinPartitions("rank")
    sinks.write_table(stored, path)
    return spark.read.parquet(path)


def stale_records(spark: SparkSession, tables_dir: str, entity: str = "clubs") -> DataFrame:
    """Records kept in the current table that the newest snapshot no longer holds."""
    spec = spec_for(tables.specs(spark, tables_dir), entity)
    lake = tables.lake(spark, tables_dir)
    table = build_current(lake, spec)
    parsed = snapshots.parsed_rows(snapshots.json_objects(lake, spec.prefix), spec.prefix)
    newest = parsed.where(F.col("text_ok")).agg(F.max("file_date")).first()[0]
    return table.where(F.col("file_date") < F.lit(newest)).select(
        F.col(spec.key_field).alias("id"),
        "name",
        F.col("file_date").alias("last_seen"),
        F.lit(newest).alias("newest_date"),
        F.datediff(F.to_date(F.lit(newest)), F.to_date("file_date")).cast("int").alias("days_missing"),
    )


def bronze_sample(
    spark: SparkSession, tables_dir: str, entity: str = "clubs", fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """A reproducible Bernoulli sample of the current table.

    Each row is kept when a seeded hash of its key and lineage falls below the
    fraction, so the same seed keeps the same rows however the table is
    partitioned.
    """
    spec = spec_for(tables.specs(spark, tables_dir), entity)
    table = build_current(tables.lake(spark, tables_dir), spec)
    return table.where(bernoulli_keep(fraction, seed, F.col(spec.key_field), F.col("file_name")))


def bernoulli_keep(fraction: float, seed: int, *cols: Column) -> Column:
    """True for a pseudo-random share ``fraction`` of rows, fixed by seed and values."""
    h = F.xxhash64(F.lit(seed), *cols)
    unit = F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))
    return unit < F.lit(fraction)


def csv_export(spark: SparkSession, tables_dir: str, entity: str = "clubs", out_dir: str | None = None) -> DataFrame:
    """Write the current table as CSV with a header, then read it back."""
    spec = spec_for(tables.specs(spark, tables_dir), entity)
    table = build_current(tables.lake(spark, tables_dir), spec)
    path = out_dir or f"{new_work_dir(spark, 'export')}/{spec.prefix}bronze_csv"
    sinks.write_csv(table, path)
    schema = sinks.flatten_nested(table).schema
    return spark.read.schema(schema).options(**sinks.CSV_READ_OPTIONS).csv(path)


def json_export(spark: SparkSession, tables_dir: str, entity: str = "clubs") -> DataFrame:
    """One JSON object text per record of the current table, nulls kept."""
    spec = spec_for(tables.specs(spark, tables_dir), entity)
    table = build_current(tables.lake(spark, tables_dir), spec)
    return sinks.records_as_json(table, spec.key_field).withColumnRenamed(spec.key_field, "id")


def field_profile(spark: SparkSession, tables_dir: str, entity: str = "clubs") -> DataFrame:
    """Per item column of the current table: rows, nulls, distinct values and
    text length extremes (exact; text compared as stored)."""
    spec = spec_for(tables.specs(spark, tables_dir), entity)
    table = build_current(tables.lake(spark, tables_dir), spec)
    cells = []
    for name, type_ in spec.item_fields:
        is_text = type_ == "string"
        nested = type_.startswith(("struct", "array", "map"))
        value = json.to_text(F.col(name)) if nested else F.col(name).cast("string")
        value = F.when(F.col(name).isNotNull(), value)
        cells.append(F.struct(F.lit(name).alias("column"), value.alias("value"), F.lit(is_text).alias("is_text")))
    long = table.select(F.explode(F.array(*cells)).alias("c")).select("c.*")
    text_len = F.when(F.col("is_text"), F.length("value"))
    return long.groupBy("column").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("value").isNull()).alias("n_null"),
        F.count_distinct("value").alias("n_distinct"),
        F.min(text_len).cast("int").alias("min_len"),
        F.max(text_len).cast("int").alias("max_len"),
    )
