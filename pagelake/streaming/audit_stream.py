"""Streaming extraction audit and streaming image store.

Request logs arrive as files of ``page_fetches`` and ``asset_fetches`` rows,
late and more than once. The audit is a stateful streaming query: the union
of both logs is de-duplicated on (source, fetch_id) in the state store and
summed per (run_id, entity), so a late row updates the counts of its run and a
copy changes nothing. Without a watermark the de-duplication state holds one
key per request; at scale, configure the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagelake.plans.assets import newest
from pagelake.plans.audit import AUDIT_COLUMNS
from pagelake.sinks.files import write_binary_files
from pagelake.sources import recorded
from pagelake.streaming import versioned

PAGE_LOG_SCHEMA = (
    "fetch_id bigint, run_id bigint, attempt int, entity string, kind string, page_no int, url string, "
    "requested_at timestamp, elapsed_ms int, status int, error string, body string, logged_at timestamp"
)
ASSET_LOG_SCHEMA = (
    "fetch_id bigint, run_id bigint, attempt int, entity string, item_id bigint, item_name string, page_no int, "
    "url string, requested_at timestamp, elapsed_ms int, status int, error string, content_type string, "
    "body binary, logged_at timestamp"
)


def _flags(pages: DataFrame, assets: DataFrame) -> DataFrame:
    failed = recorded.request_failed(F.col("status"), F.col("body"))
    is_probe = F.col("kind") == "probe"
    is_page = F.col("kind") == "page"
    stored = recorded.asset_stored(F.col("status"), F.col("item_id"))
    zero = F.lit(0)
    page_rows = pages.select(
        F.lit("page").alias("source"), "fetch_id", "run_id", "entity",
        is_probe.cast("int").alias("probes"), (is_probe & failed).cast("int").alias("probes_failed"),
        is_page.cast("int").alias("pages"), (is_page & failed).cast("int").alias("pages_failed"),
        zero.alias("assets"), zero.alias("assets_stored"), zero.alias("assets_failed"),
    )
    asset_rows = assets.select(
        F.lit("asset").alias("source"), "fetch_id", "run_id", "entity",
        zero.alias("probes"), zero.alias("probes_failed"), zero.alias("pages"), zero.alias("pages_failed"),
        F.lit(1).alias("assets"), stored.cast("int").alias("assets_stored"), (~stored).cast("int").alias("assets_failed"),
    )
    return page_rows.unionByName(asset_rows)


def audit_stream(spark: SparkSession, page_log_dir: str, asset_log_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The streaming audit: one row per (run_id, entity), updated as rows arrive."""
    def read(path, schema):
        r = spark.readStream.schema(schema)
        if max_files_per_trigger:
            r = r.option("maxFilesPerTrigger", max_files_per_trigger)
        return r.parquet(path)

    pages = read(page_log_dir, PAGE_LOG_SCHEMA)
    assets = read(asset_log_dir, ASSET_LOG_SCHEMA).drop("body")
    once = _flags(pages, assets).dropDuplicates(["source", "fetch_id"])
    return once.groupBy("run_id", "entity").agg(*[F.sum(c).cast("bigint").alias(c) for c in AUDIT_COLUMNS])


def start_streaming_audit(
    spark: SparkSession, page_log_dir: str, asset_log_dir: str, table_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep ``table_dir`` holding the complete audit after every batch."""
    counts = audit_stream(spark, page_log_dir, asset_log_dir, max_files_per_trigger)
    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(lambda df, batch_id: versioned.publish(df, table_dir, batch_id))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


AUDIT_SCHEMA = "run_id bigint, entity string, " + ", ".join(f"{c} bigint" for c in AUDIT_COLUMNS)


def read_audit(spark: SparkSession, table_dir: str) -> DataFrame:
    return versioned.read_current(spark, table_dir, AUDIT_SCHEMA)


# ---------------------------------------------------------------------------
# Streaming image store

STORE_SCHEMA = (
    "entity string, id bigint, path string, run_id bigint, size bigint, body_md5 string, "
    "requested_at timestamp, fetch_id bigint"
)


def store_batch(spark: SparkSession, batch: DataFrame, batch_id: int, stems, lake_root: str, table_dir: str) -> None:
    """Write the images of records whose newest stored response changed.

    The batch's newest status-200 response per record is compared with the
    stored one; only a strictly newer response (requested_at, then fetch_id)
    is written, so late older rows and repeated rows write nothing.
    """
    from pagelake.functions import paths

    previous = versioned.latest_before(spark, table_dir, batch_id)
    current = spark.read.schema(STORE_SCHEMA).parquet(previous) if previous else spark.createDataFrame([], STORE_SCHEMA)
    ok = batch.where(recorded.asset_stored(F.col("status"), F.col("item_id")))
    best = ok.groupBy("entity", "item_id").agg(
        F.max_by(F.struct("run_id", "fetch_id", "requested_at", F.length("body").cast("bigint").alias("size"),
                          F.md5("body").alias("body_md5"), "body"), newest()).alias("w")
    ).select(
        "entity", F.col("item_id").alias("id"),
        paths.image_path(stems[F.col("entity")], F.col("item_id")).alias("path"),
        "w.run_id", "w.size", "w.body_md5", "w.requested_at", "w.fetch_id", "w.body",
    )
    cur = current.select("entity", "id", F.struct("requested_at", "fetch_id").alias("_have"))
    newer = best.join(cur, ["entity", "id"], "left").where(
        F.col("_have").isNull() | (F.struct("requested_at", "fetch_id") > F.col("_have"))
    ).drop("_have")
    newer_dir = f"{table_dir.rstrip('/')}/_batch={batch_id:012d}"
    newer.write.mode("overwrite").parquet(newer_dir)
    staged = spark.read.parquet(newer_dir)
    write_binary_files(staged.select("path", "body"), lake_root).write.mode("overwrite").parquet(f"{newer_dir}_written")
    cols = ["entity", "id", "path", "run_id", "size", "body_md5", "requested_at", "fetch_id"]
    kept = current.join(staged.select("entity", "id"), ["entity", "id"], "left_anti")
    versioned.publish(kept.select(*cols).unionByName(staged.select(*cols)), table_dir, batch_id)


def start_asset_store(
    spark: SparkSession, asset_log_dir: str, stems, lake_root: str, table_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    reader = spark.readStream.schema(ASSET_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (
        reader.parquet(asset_log_dir)
        .writeStream.foreachBatch(lambda df, batch_id: store_batch(spark, df, batch_id, stems, lake_root, table_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def read_store(spark: SparkSession, table_dir: str) -> DataFrame:
    return versioned.read_current(spark, table_dir, STORE_SCHEMA).select(
        "entity", "id", "path", "run_id", "size", "body_md5"
    )
