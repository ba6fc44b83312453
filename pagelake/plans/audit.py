"""Audits of the request logs: per-run outcome counts, latency, request rate
and late log rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.sources import recorded

AUDIT_COLUMNS = ["probes", "probes_failed", "pages", "pages_failed", "assets", "assets_stored", "assets_failed"]


def audit_flags(pages: DataFrame, assets: DataFrame) -> DataFrame:
    """One row per request with 0/1 flags for every audit count."""
    failed = recorded.request_failed(F.col("status"), F.col("body"))
    is_probe = F.col("kind") == "probe"
    is_page = F.col("kind") == "page"
    page_flags = pages.select(
        "run_id",
        "entity",
        is_probe.cast("int").alias("probes"),
        (is_probe & failed).cast("int").alias("probes_failed"),
        is_page.cast("int").alias("pages"),
        (is_page & failed).cast("int").alias("pages_failed"),
        F.lit(0).alias("assets"),
        F.lit(0).alias("assets_stored"),
        F.lit(0).alias("assets_failed"),
    )
    stored = recorded.asset_stored(F.col("status"), F.col("item_id"))
    asset_flags = assets.select(
        "run_id",
        "entity",
        F.lit(0).alias("probes"),
        F.lit(0).alias("probes_failed"),
        F.lit(0).alias("pages"),
        F.lit(0).alias("pages_failed"),
        F.lit(1).alias("assets"),
        stored.cast("int").alias("assets_stored"),
        (~stored).cast("int").alias("assets_failed"),
    )
    return page_flags.unionByName(asset_flags)


def sum_flags(flags: DataFrame) -> DataFrame:
    return flags.groupBy("run_id", "entity").agg(*[F.sum(c).cast("bigint").alias(c) for c in AUDIT_COLUMNS])


def ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and entity: probes, pages and images, with failures, over all attempts."""
    pages = recorded.page_responses(spark, tables_dir)
    assets = recorded.asset_responses(spark, tables_dir)
    return sum_flags(audit_flags(pages, assets))


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = recorded.page_responses(spark, tables_dir).select(
        F.lit("page_fetches").alias("source"), "fetch_id", "run_id", "entity", "kind", "status",
        "requested_at", "elapsed_ms", "logged_at",
    )
    assets = recorded.asset_responses(spark, tables_dir).select(
        F.lit("asset_fetches").alias("source"), "fetch_id", "run_id", "entity", F.lit("asset").alias("kind"), "status",
        "requested_at", "elapsed_ms", "logged_at",
    )
    return pages.unionByName(assets)


def fetch_latency_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 100_000) -> DataFrame:
    """Per entity and request kind: exact count and approximate p50, p95 and
    p99 of latency, each an observed value."""
    q = F.percentile_approx("elapsed_ms", [0.5, 0.95, 0.99], accuracy)
    return _requests(spark, tables_dir).groupBy("entity", "kind").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "entity",
        "kind",
        "n",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p95"),
        F.col("_q")[2].cast("double").alias("p99"),
    )


def requests_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, rate-limited answers (429) and failures per entity and minute."""
    req = _requests(spark, tables_dir)
    return req.groupBy("entity", F.date_trunc("minute", "requested_at").alias("minute")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") == 429).alias("rate_limited"),
        F.count_if(recorded.http_failed(F.col("status"))).alias("failed"),
    )


def late_log_arrivals(spark: SparkSession, tables_dir: str, slack_minutes: int = 60) -> DataFrame:
    """Log rows that arrived more than an hour after their request ended."""
    req = _requests(spark, tables_dir)
    ended = F.timestamp_add("MILLISECOND", F.col("elapsed_ms"), F.col("requested_at"))
    late = F.col("logged_at") > F.timestamp_add("MINUTE", F.lit(slack_minutes), ended)
    lag_minutes = F.floor((F.unix_micros("logged_at") - F.unix_micros("requested_at")) / F.lit(60_000_000))
    return req.where(late).select(
        "source", "fetch_id", "run_id", "requested_at", "logged_at", lag_minutes.cast("bigint").alias("lag_minutes")
    )
