"""Extraction: page counts, page plans, page fetches and snapshot landing.

Responses come from the API's request log (``page_fetches``), so a run can
be replayed exactly; ``sources.http`` fetches the same plan live. Everything
is a join or an aggregation keyed by (run_id, attempt, entity, page_no); no
payload passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake import sinks
from pagelake.config import EntitySpec
from pagelake.functions import json
from pagelake.functions import paths
from pagelake.operators.latest import latest_per_key
from pagelake.operators.ordinal import position_within
from pagelake.session import new_work_dir
from pagelake.sinks.files import write_objects
from pagelake.sources import recorded, tables
from pagelake.sources.lake import LAKE_SCHEMA

ATTEMPT_KEY = ["run_id", "attempt", "entity"]
PAGE_KEY = [*ATTEMPT_KEY, "page_no"]


def probe_findings() -> list[Column]:
    """What a probe response (``status``, ``body``) says: probe_ok, page_total, error.

    probe_ok: status below 400 and a JSON body. A failed probe means one page.
    A JSON body without a 'pagination' key is an error and plans nothing; a
    NULL pageTotal means one page.
    """
    body = json.parse(F.col("body"))
    ok = F.coalesce((F.col("status") < 400) & body.isNotNull(), F.lit(False))
    has_pagination = json.has_key(body, "pagination")
    one = F.lit(1).cast("bigint")
    total = json.get(body, "pagination", "pageTotal", type_="bigint")
    return [
        ok.alias("probe_ok"),
        F.when(~ok, one).when(has_pagination, F.coalesce(total, one)).alias("page_total"),
        F.when(ok & ~has_pagination, F.lit("no pagination")).alias("error"),
    ]


def discover_page_totals(responses: DataFrame) -> DataFrame:
    """Page total of each attempt and entity from its latest probe response."""
    probes = responses.where(F.col("kind") == "probe")
    probes = latest_per_key(probes, ATTEMPT_KEY, [F.col("requested_at").desc(), F.col("fetch_id").desc()])
    return probes.select(*ATTEMPT_KEY, *probe_findings())


def plan_pages(totals: DataFrame, specs: dict[str, EntitySpec]) -> DataFrame:
    """One request per page from 1 to the page total; zero or an error plans none."""
    resources = _spec_column(specs, "resource")
    planned = totals.where(F.col("error").isNull() & (F.col("page_total") >= 1))
    return planned.select(
        *ATTEMPT_KEY,
        F.explode(F.sequence(F.lit(1), F.col("page_total").cast("int"))).alias("page_no"),
    ).select(*PAGE_KEY, paths.page_url(resources[F.col("entity")], F.col("page_no")).alias("url"))


def _spec_column(specs: dict[str, EntitySpec], attr: str):
    """A literal map from entity to one spec attribute (the specs are config)."""
    pairs = []
    for name, spec in sorted(specs.items()):
        pairs += [F.lit(name), F.lit(getattr(spec, attr))]
    return F.create_map(*pairs)


def page_outcomes(plan: DataFrame, responses: DataFrame) -> DataFrame:
    """Each planned page with its response: the succeeded one when there is
    one, else the latest. Adds ``ok`` and the response columns."""
    pages = responses.where(F.col("kind") == "page").select(
        *PAGE_KEY,
        "fetch_id",
        "status",
        "error",
        "body",
        "requested_at",
        (~recorded.request_failed(F.col("status"), F.col("body"))).alias("ok"),
    )
    best = latest_per_key(pages, PAGE_KEY, [F.col("ok").desc(), F.col("requested_at").desc(), F.col("fetch_id").desc()])
    return plan.join(best, PAGE_KEY, "left").withColumn("ok", F.coalesce("ok", F.lit(False)))


def failed_pages(outcomes: DataFrame) -> DataFrame:
    """Planned pages that failed, with the reason."""
    reason = (
        F.when(F.col("status").isNull(), F.lit("no response"))
        .when(F.col("status") >= 400, F.concat(F.lit("http "), F.col("status").cast("string")))
        .otherwise(F.lit("bad body"))
    )
    return outcomes.where(~F.col("ok")).select(*PAGE_KEY, "fetch_id", "status", "error", reason.alias("reason"))


def page_count_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page total per run attempt and entity, from the recorded probes."""
    return discover_page_totals(recorded.page_log(spark, tables_dir))


def page_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The page requests each attempt must make, with their URLs."""
    specs = tables.specs(spark, tables_dir)
    return plan_pages(discover_page_totals(recorded.page_log(spark, tables_dir)), specs)


def failed_page_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of planned page requests that failed."""
    specs = tables.specs(spark, tables_dir)
    responses = recorded.page_log(spark, tables_dir)
    plan = plan_pages(discover_page_totals(responses), specs)
    return failed_pages(page_outcomes(plan, responses))


def response_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recorded page and probe body decoded: validity, pagination and item count."""
    responses = recorded.page_responses(spark, tables_dir)
    body = json.parse(F.col("body"))
    return responses.select(
        "fetch_id",
        "status",
        body.isNotNull().alias("is_json"),
        F.coalesce(json.as_object(body).isNotNull() & json.has_key(body, "pagination"), F.lit(False)).alias("has_pagination"),
        json.get(body, "pagination", "pageCurrent", type_="bigint").alias("page_current"),
        json.get(body, "pagination", "pageTotal", type_="bigint").alias("page_total"),
        F.size(json.get(body, "items", type_="array<variant>")).cast("int").alias("item_count"),
    ).withColumn("item_count", F.when(F.col("item_count") >= 0, F.col("item_count")))


# Time zone of the schedule that starts the runs.
SCHEDULE_ZONE = "America/Sao_Paulo"


def run_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates and snapshot name each attempt uses per entity, and whether the
    host's date differs from the schedule's date."""
    specs = tables.specs(spark, tables_dir)
    runs = tables.table(spark, tables_dir, "extract_runs")
    entities = F.array(*[F.struct(F.lit(s.entity).alias("entity"), F.lit(s.file_stem).alias("stem")) for s in specs.values()])
    return runs.select("run_id", "attempt", "host_date", "logical_date", F.explode(entities).alias("e")).select(
        "run_id",
        "attempt",
        F.col("e.entity").alias("entity"),
        "host_date",
        paths.zone_date_text("logical_date", SCHEDULE_ZONE).alias("schedule_date"),
        paths.snapshot_object_name(F.col("e.stem"), F.col("host_date")).alias("snapshot_name"),
    ).withColumn("dates_differ", F.col("host_date") != F.col("schedule_date"))


def live_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts that were not stopped: run_id, attempt, host_date, started_at, ended_at."""
    runs = tables.table(spark, tables_dir, "extract_runs")
    return runs.where(F.col("state") != "stopped").select("run_id", "attempt", "host_date", "started_at", "ended_at")


def asset_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The image requests an extraction makes: one per item of each page it
    fetched successfully (attempts that were not stopped)."""
    specs = tables.specs(spark, tables_dir)
    responses = recorded.page_responses(spark, tables_dir)
    ok_pages = responses.where((F.col("kind") == "page") & ~recorded.request_failed(F.col("status"), F.col("body")))
    ok_pages = ok_pages.join(live_attempts(spark, tables_dir).select("run_id", "attempt"), ["run_id", "attempt"])
    items = ok_pages.select(
        *PAGE_KEY, F.posexplode(json.get(json.parse(F.col("body")), "items", type_="array<variant>")).alias("item_pos", "item")
    )
    resources = _spec_column(specs, "resource")
    return items.select(
        *PAGE_KEY,
        "item_pos",
        json.get("item", "id", type_="bigint").alias("id"),
        json.get("item", "name", type_="string").alias("name"),
    ).withColumn("url", paths.image_url(resources[F.col("entity")], F.col("id")))


def attempt_landings(
    spark: SparkSession,
    tables_dir: str,
    entities: list[str] | None = None,
    run_ids: list[int] | None = None,
    retries: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """What every recorded attempt that was not stopped fetches, and the object it lands per entity.

    Returns the outcomes of the planned pages, and one row per attempt and entity:
    host_date, started_at, landed_at, object_name, n_planned, n_ok and ``failure``,
    the reason why it lands nothing (its probe errored, or all planned pages
    failed). ``retries`` are answers to repeated page requests, with the columns
    of the page responses.
    """
    specs = tables.specs(spark, tables_dir)
    wanted = F.lit(True)
    if entities is not None:
        wanted = wanted & F.col("entity").isin(entities)
    if run_ids is not None:
        wanted = wanted & F.col("run_id").isin(run_ids)
    responses = recorded.page_log(spark, tables_dir).where(wanted)
    if retries is not None:
        responses = responses.unionByName(retries.where(wanted))
    attempts = live_attempts(spark, tables_dir)
    totals = discover_page_totals(responses).join(attempts, ["run_id", "attempt"])
    plan = plan_pages(totals.select(*ATTEMPT_KEY, "page_total", "error"), specs)
    # Several outputs read the outcomes, so they are stored once.
    outcomes = sinks.stored(page_outcomes(plan, responses), "outcomes")
    counts = outcomes.groupBy(*ATTEMPT_KEY).agg(
        F.count(F.lit(1)).alias("n_planned"), F.count_if("ok").alias("n_ok")
    )
    stems = _spec_column(specs, "file_stem")
    per_attempt = (
        totals.join(counts, ATTEMPT_KEY, "left")
        .select(
            *ATTEMPT_KEY,
            "host_date",
            "started_at",
            F.coalesce("ended_at", "started_at").alias("landed_at"),
            "error",
            F.coalesce("n_planned", F.lit(0)).alias("n_planned"),
            F.coalesce("n_ok", F.lit(0)).alias("n_ok"),
        )
        .withColumn("object_name", paths.snapshot_object_name(stems[F.col("entity")], F.col("host_date")))
        .withColumn(
            "failure",
            F.when(F.col("error").isNotNull(), F.concat(F.lit("probe: "), F.col("error")))
            .when((F.col("n_planned") > 0) & (F.col("n_ok") == 0), F.lit("every planned page failed")),
        )
    )
    return outcomes, per_attempt


def land_snapshots(
    spark: SparkSession,
    tables_dir: str,
    entities: list[str] | None = None,
    run_ids: list[int] | None = None,
    retries: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Plan the snapshot objects the recorded runs land.

    For every attempt that was not stopped and every entity, the succeeded
    planned pages in page order form one object named by the host date. An
    attempt whose probe errored, or whose planned pages all failed, lands
    nothing and is reported. One that planned no page lands an empty object. A
    later attempt replaces a same-name object whole.

    Returns (pages, failures, rejects): the lake rows of the final objects
    (object_name, page_pos, page_no, run_id, attempt, landed_at, content), the
    attempts that landed nothing, and the failed pages.
    """
    outcomes, per_attempt = attempt_landings(spark, tables_dir, entities, run_ids, retries)
    failures = per_attempt.where(F.col("failure").isNotNull()).select(*ATTEMPT_KEY, "object_name", "failure")
    winners = latest_per_key(
        per_attempt.where(F.col("failure").isNull()),
        "object_name",
        [F.col("started_at").desc(), F.col("run_id").desc(), F.col("attempt").desc()],
    )
    # Only the keys of the pages are numbered; the bodies join them once.
    keys = outcomes.where("ok").select(*PAGE_KEY).join(winners.select(*ATTEMPT_KEY, "object_name", "landed_at"), ATTEMPT_KEY)
    numbered = position_within(keys, ["object_name"], "page_no", "page_pos")
    landed = outcomes.where("ok").select(*PAGE_KEY, F.col("body").alias("content")).join(numbered, PAGE_KEY).select(
        "object_name", "page_no", "run_id", "attempt", "landed_at", "content", "page_pos"
    )
    none = F.lit(None).cast("int")
    empty = winners.where(F.col("n_planned") == 0).select(
        "object_name", none.alias("page_no"), "run_id", "attempt", "landed_at", F.lit("[]").alias("content"), none.alias("page_pos")
    )
    return landed.unionByName(empty), failures, failed_pages(outcomes)


def read_landed(spark: SparkSession, pages_dir: str) -> DataFrame:
    """The landed page table; empty when no object has landed yet."""
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LAKE_SCHEMA)
    return spark.read.schema(f"{columns}, page_no int, run_id bigint, attempt int").parquet(pages_dir)


def write_landing(spark: SparkSession, landed: DataFrame, failures: DataFrame, rejects: DataFrame, lake_dir: str) -> str:
    """Store landed objects and the failure reports beside them.

    The page table (``pages``) is partitioned by object name and written with
    dynamic partition overwrite, so landing an object replaces that object
    only. Large objects are spread over several tasks. From there each object
    is also written as one JSON array file below ``objects``, for readers
    outside Spark.
    """
    pages_dir = f"{lake_dir}/pages"
    (
        landed.select("object_name", "page_pos", "landed_at", "content", "page_no", "run_id", "attempt")
        .hint("rebalance", "object_name")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("object_name")
        .parquet(pages_dir)
    )
    names = landed.select("object_name").distinct()
    write_objects(read_landed(spark, pages_dir).join(names, "object_name", "left_semi"), f"{lake_dir}/objects")
    sinks.write_table(failures, f"{lake_dir}/_landing_failures")
    sinks.write_table(rejects, f"{lake_dir}/_failed_pages")
    return pages_dir


def snapshot_fetch_land(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Fetch every run's planned pages from the recorded API and land one dated
    snapshot object per entity; returns the stored pages, read back."""
    root = lake_dir or new_work_dir(spark, "lake")
    landed, failures, rejects = land_snapshots(spark, tables_dir)
    pages_dir = write_landing(spark, landed, failures, rejects, root)
    return read_landed(spark, pages_dir).where(F.col("page_no").isNotNull()).select(
        "object_name", "page_pos", "page_no", "run_id", "attempt"
    )


def landed_items(outcomes: DataFrame) -> DataFrame:
    """Items of the pages that succeeded: the run, page, 0-based position, id and name."""
    ok = outcomes.where(F.col("ok"))
    items = ok.select(*PAGE_KEY, F.posexplode(json.get(json.parse(F.col("body")), "items", type_="array<variant>")).alias("item_pos", "item"))
    return items.select(
        *PAGE_KEY,
        "item_pos",
        json.get("item", "id", type_="bigint").alias("id"),
        json.get("item", "name", type_="string").alias("name"),
    )


def page_retry_rounds(
    spark: SparkSession, tables_dir: str, max_rounds: int = 5, lake_dir: str | None = None
) -> DataFrame:
    """Re-request failed pages in bounded rounds, then land the completed snapshots.

    Round 0 is the first request of every planned page. Each later round, up to
    ``max_rounds``, asks again for the pages that still lack a good answer; its
    answers come from the log of repeated requests. Then every attempt's good
    pages land as in ``snapshot_fetch_land``, so an object holds the pages of
    one attempt only.

    Returns one row per planned page of the attempts that were not stopped:
    rounds_tried, succeeded_round (NULL when the rounds ran out) and succeeded.
    """
    specs = tables.specs(spark, tables_dir)
    retries = recorded.page_retries(spark, tables_dir, max_rounds)
    landed, failures, rejects = land_snapshots(spark, tables_dir, retries=retries.drop("round"))
    write_landing(spark, landed, failures, rejects, lake_dir or new_work_dir(spark, "lake"))

    responses = recorded.page_responses(spark, tables_dir)
    totals = discover_page_totals(responses).join(live_attempts(spark, tables_dir), ["run_id", "attempt"], "left_semi")
    answers = responses.where(F.col("kind") == "page").withColumn("round", F.lit(0)).unionByName(retries)
    good = ~recorded.request_failed(F.col("status"), F.col("body"))
    rounds = answers.select(*PAGE_KEY, "round", good.alias("ok")).groupBy(*PAGE_KEY).agg(
        F.max("round").alias("rounds_tried"), F.min(F.when(F.col("ok"), F.col("round"))).alias("succeeded_round")
    )
    return plan_pages(totals, specs).join(rounds, PAGE_KEY, "left").select(
        *PAGE_KEY,
        F.coalesce("rounds_tried", F.lit(0)).alias("rounds_tried"),
        "succeeded_round",
        F.col("succeeded_round").isNotNull().alias("succeeded"),
    )
