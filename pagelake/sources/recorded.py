"""Request logs of the API: page and probe responses, image responses.

The logs may hold the same request more than once (rows equal in
``fetch_id`` are copies). Every reader here keeps one row per ``fetch_id``;
``dropDuplicates`` is an aggregation with a map-side combine, so even a
request copied many times is reduced before the shuffle. Image bodies are
reduced to their size, MD5 and leading bytes before that shuffle unless the
caller asks for the bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.functions import json
from pagelake.sources import tables

PAGE_COLUMNS = [
    "fetch_id", "run_id", "attempt", "entity", "kind", "page_no", "url",
    "requested_at", "elapsed_ms", "status", "error", "body", "logged_at",
]
ASSET_COLUMNS = [
    "fetch_id", "run_id", "attempt", "entity", "item_id", "item_name", "page_no", "url",
    "requested_at", "elapsed_ms", "status", "error", "content_type", "logged_at",
]


def once_per_fetch(df: DataFrame) -> DataFrame:
    return df.dropDuplicates(["fetch_id"])


def page_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probe and page responses as logged, copies included.

    For jobs that keep one response per page anyway: filters reach the scan, and
    bodies that they do not return are not shuffled.
    """
    return tables.table(spark, tables_dir, "page_fetches").select(*PAGE_COLUMNS)


def page_responses(spark: SparkSession, tables_dir: str, condition: Column | None = None) -> DataFrame:
    """Probe and page responses, one row per request.

    Copies are equal, so a condition is applied before they are dropped and
    reaches the scan.
    """
    rows = page_log(spark, tables_dir)
    return once_per_fetch(rows if condition is None else rows.where(condition))


def page_retries(spark: SparkSession, tables_dir: str, max_rounds: int) -> DataFrame:
    """Answers to repeated page requests of the first rounds: page response columns and ``round``."""
    rows = tables.table(spark, tables_dir, "page_retries").where(F.col("round") <= max_rounds)
    rows = rows.withColumnRenamed("retry_id", "fetch_id").withColumn("kind", F.lit("page"))
    return once_per_fetch(rows.select(*PAGE_COLUMNS, "round"))


def asset_responses(spark: SparkSession, tables_dir: str, with_body: bool = False) -> DataFrame:
    """Image responses, one row per request, with size, body_md5 and head
    (hex of the first 8 bytes); the body itself only when asked for."""
    raw = tables.table(spark, tables_dir, "asset_fetches")
    extra = [F.col("body")] if with_body else []
    return once_per_fetch(
        raw.select(
            *ASSET_COLUMNS,
            F.length("body").cast("bigint").alias("size"),
            F.md5("body").alias("body_md5"),
            F.hex(F.substring("body", 1, 8)).alias("head"),
            *extra,
        )
    )


def http_failed(status: Column) -> Column:
    """No response, or a status of 400 and above."""
    return status.isNull() | (status >= 400)


def body_is_json(body: Column) -> Column:
    return json.parse(body).isNotNull()


def request_failed(status: Column, body: Column) -> Column:
    """A page or probe request failed: no response, an error status or a body
    that is not JSON."""
    return http_failed(status) | ~body_is_json(body)


def asset_stored(status: Column, item_id: Column) -> Column:
    """An image response is stored only with status exactly 200 and an id."""
    return status.eqNullSafe(200) & item_id.isNotNull()
