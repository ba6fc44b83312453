"""From lake rows to snapshot pages and items.

A snapshot is a '.json' object below an entity prefix whose text is a JSON
array of page envelopes ``{"pagination": {...}, "items": [...]}``. Its
``file_date`` is the first YYYY-MM-DD in the name below the prefix, its pages
are numbered by array position from 1 (``page_no``) and the items of a page
by array position from 0 (``item_pos``).

All parsing is JVM-side (``try_parse_json`` into VARIANT). Three modes decide
what happens to a snapshot with no valid calendar date or a text that is not
valid JSON:

* ``strict``  – the job fails, naming the object (``raise_error`` in the plan,
  so no extra pass over the data is needed);
* ``lenient`` – an undated snapshot gets a NULL ``file_date``; invalid JSON is
  skipped;
* ``skip``    – both kinds of object are skipped.

Skipped objects are listed by ``rejected_snapshots``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelake.config import EntitySpec
from pagelake.functions import json
from pagelake.functions import paths
from pagelake.operators.ordinal import position_within
from pagelake.sources.lake import json_objects

MODES = ("strict", "undated", "lenient", "skip")


def _reason(date_text: Column, file_date: Column, text_ok: Column) -> Column:
    return (
        F.when(date_text.isNull(), F.lit("no date"))
        .when(file_date.isNull(), F.lit("bad date"))
        .when(~text_ok, F.lit("bad json"))
    )


def parsed_rows(
    rows: DataFrame, prefix: str | None = None, strict: bool = False, dated: bool = True, keep: list[str] | None = None
) -> DataFrame:
    """Parse each lake row once.

    Gives object_name, page_pos, landed_at, date_text, file_date (text of a real
    date, else NULL), ``_arr`` (the pages of a whole-text row), ``_page`` (the
    page of a page row) and text_ok (the row's part of the object is valid).

    With ``strict`` the parsed values raise an error naming the object when it
    has no real date or invalid JSON. The check lives inside the value that is
    read anyway, so it costs no extra pass and no second parse. Without
    ``dated`` the name's date is taken as it stands, and may be missing. Columns
    named in ``keep`` are passed on.
    """
    whole = F.col("page_pos").isNull()
    date_text = paths.date_text("object_name", prefix)
    file_date = F.when(paths.calendar_date(date_text).isNotNull(), date_text)
    arr = F.when(whole, json.array_of("content"))
    page = F.when(~whole, json.parse("content"))
    text_ok = F.when(whole, arr.isNotNull()).otherwise(page.isNotNull())
    if strict:
        reason = _reason(date_text, file_date, text_ok) if dated else F.when(~text_ok, F.lit("bad json"))
        # A filter on names may run after this check, so the check looks at them itself.
        read = F.col("object_name").endswith(".json") & F.col("object_name").startswith(prefix or "")
        reason = F.when(read, reason)
        message = F.concat(F.lit("invalid snapshot "), F.col("object_name"), F.lit(": "), reason)
        arr = F.when(reason.isNotNull(), F.raise_error(message)).otherwise(arr)
        page = F.when(reason.isNotNull(), F.raise_error(message)).otherwise(page)
    return rows.select(
        "object_name",
        "page_pos",
        "landed_at",
        date_text.alias("date_text"),
        (file_date if dated else date_text).alias("file_date"),
        arr.alias("_arr"),
        page.alias("_page"),
        text_ok.alias("text_ok"),
        *(keep or []),
    )


def item_count() -> Column:
    """Items on the pages of a parsed lake row; a page without an items array has none."""

    def on_page(page: Column) -> Column:
        return F.coalesce(F.size(json.get(page, "items", type_="array<variant>")), F.lit(0)).cast("bigint")

    all_pages = F.aggregate("_arr", F.lit(0).cast("bigint"), lambda total, page: total + on_page(page))
    return F.when(F.col("page_pos").isNull(), all_pages).otherwise(on_page(F.col("_page")))


def _bad_objects(parsed: DataFrame, mode: str) -> DataFrame:
    """Objects a lenient or skipping read leaves out (one row per object)."""
    bad = ~F.col("text_ok")
    if mode == "skip":
        bad = bad | F.col("file_date").isNull()
    return parsed.where(bad).select("object_name").distinct()


def pages_of(rows: DataFrame, prefix: str | None = None, mode: str = "strict", block: int | None = None) -> DataFrame:
    """One row per stored page of valid snapshots among lake rows.

    Columns: file_name, file_date, landed_at, page_no, page (VARIANT).
    Page rows are numbered by the rank of their ``page_pos`` inside the object,
    so a missing page leaves no gap in ``page_no``. The numbering reads only
    names and positions, never the page text.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    strict = mode in ("strict", "undated")
    parsed = parsed_rows(rows, prefix, strict=strict, dated=mode != "undated")
    if not strict:
        parsed = parsed.join(_bad_objects(parsed, mode), "object_name", "left_anti")

    kwargs = {"block": block} if block else {}
    positions = rows.where(F.col("page_pos").isNotNull()).select("object_name", "page_pos")
    numbers = position_within(positions, ["object_name"], "page_pos", "page_no", **kwargs)
    paged = (
        parsed.where(F.col("page_pos").isNotNull())
        .join(numbers, ["object_name", "page_pos"])
        .select(F.col("object_name").alias("file_name"), "file_date", "landed_at", "page_no", F.col("_page").alias("page"))
    )
    whole = parsed.where(F.col("page_pos").isNull()).select(
        F.col("object_name").alias("file_name"), "file_date", "landed_at", F.posexplode("_arr").alias("_pos", "page")
    ).select("file_name", "file_date", "landed_at", (F.col("_pos") + 1).alias("page_no"), "page")
    return paged.unionByName(whole)


def snapshot_pages(lake: DataFrame, prefix: str, mode: str = "strict") -> DataFrame:
    """Pages of the '.json' snapshots below a prefix, at any depth."""
    return pages_of(json_objects(lake, prefix), prefix, mode)


def explode_items(pages: DataFrame) -> DataFrame:
    """One row per item of every page; an empty or missing ``items`` gives none.

    Keeps the page columns and adds item_pos (0-based) and item (VARIANT).
    """
    items = json.get("page", "items", type_="array<variant>")
    cols = [c for c in pages.columns if c != "page"]
    return pages.select(*cols, "page", F.posexplode(items).alias("item_pos", "item"))


def item_columns(spec: EntitySpec, item: str = "item") -> list[Column]:
    """The entity's item fields, typed; NULL where the item lacks one."""
    return [json.get(item, name, type_=type_).alias(name) for name, type_ in spec.item_fields]


def snapshot_items(lake: DataFrame, spec: EntitySpec, mode: str = "strict") -> DataFrame:
    """Flat items of an entity with lineage: file_name, file_date, landed_at,
    page_no, item_pos, page_total, then the entity's item fields."""
    items = explode_items(snapshot_pages(lake, spec.prefix, mode))
    return items.select(
        "file_name",
        "file_date",
        "landed_at",
        "page_no",
        "item_pos",
        json.get("page", "pagination", "pageTotal", type_="bigint").alias("page_total"),
        *item_columns(spec),
    )


def rejected_snapshots(lake: DataFrame, prefix: str, mode: str = "skip") -> DataFrame:
    """Snapshots a lenient or skipping read leaves out: object_name, reason."""
    parsed = parsed_rows(json_objects(lake, prefix), prefix)
    reason = _reason(F.col("date_text"), F.col("file_date"), F.col("text_ok"))
    if mode == "lenient":
        reason = F.when(~F.col("text_ok"), F.lit("bad json"))
    return (
        parsed.select("object_name", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("object_name")
        .agg(F.min("reason").alias("reason"))
    )


def page_shape_ok(page: Column) -> Column:
    """A page is an object holding both 'pagination' and 'items'."""
    return json.has_key(page, "pagination") & json.has_key(page, "items")


def object_summary(rows: DataFrame, prefix: str | None = None) -> DataFrame:
    """One row per lake object: object_name, landed_at, date_text, file_date,
    text_ok (valid JSON array), n_pages, bad_page (an element is not a page)."""
    parsed = parsed_rows(rows, prefix)
    whole = F.col("page_pos").isNull()
    n_pages = F.when(whole, F.coalesce(F.size("_arr"), F.lit(0))).otherwise(F.lit(1))
    bad_page = F.when(whole, F.coalesce(F.exists("_arr", lambda p: ~page_shape_ok(p)), F.lit(False))).otherwise(
        F.coalesce(~page_shape_ok(F.col("_page")), F.lit(True))
    )
    return parsed.groupBy("object_name").agg(
        F.min("landed_at").alias("landed_at"),
        F.first("date_text").alias("date_text"),
        F.first("file_date").alias("file_date"),
        F.bool_and("text_ok").alias("text_ok"),
        F.sum(n_pages).cast("int").alias("n_pages"),
        F.bool_or(bad_page).alias("bad_page"),
    )
