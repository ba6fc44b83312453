"""Shared helpers for the tests: small lakes and result comparison."""

from __future__ import annotations

import datetime as dt
import json
import math

from pagelake.sources.lake import LAKE_SCHEMA


def lake_rows(spark, objects: dict[str, list | str], landed: dict[str, dt.datetime] | None = None, whole: set[str] = frozenset()):
    """A lake page table from {object_name: [page, ...]} or {object_name: raw text}.

    Objects named in ``whole`` (and raw texts) are stored as one row holding
    the whole object text; the others one row per page.
    """
    rows = []
    base = dt.datetime(2024, 6, 24, 9, 0, 0)
    for i, (name, pages) in enumerate(objects.items()):
        at = (landed or {}).get(name, base + dt.timedelta(days=i))
        if isinstance(pages, str):
            rows.append((name, None, at, pages))
        elif name in whole:
            rows.append((name, None, at, json.dumps(pages, ensure_ascii=False)))
        else:
            for pos, page in enumerate(pages, start=1):
                rows.append((name, pos, at, json.dumps(page, ensure_ascii=False)))
    return spark.createDataFrame(rows, LAKE_SCHEMA)


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def tuples(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)
