"""Lake checks and per-snapshot reports on hand-made lakes."""

from __future__ import annotations

import datetime as dt

from pagelake.plans import lake_reports
from tests.helpers import lake_rows


def page(current, total, items, count_total=None):
    pagination = {"pageCurrent": current, "pageTotal": total}
    if count_total is not None:
        pagination["countTotal"] = count_total
    return {"pagination": pagination, "items": items}


def test_validation_reasons_in_order(spark):
    lake = lake_rows(spark, {
        "clube/raw/notes.txt": "free text",
        "clube/raw/latest.json": [page(1, 1, [])],
        "clube/raw/clube_2024-13-45.json": [page(1, 1, [])],
        # A deliberately truncated snapshot, made up for this test.
        "clube/raw/clube_2024-06-24.json": '[{"pagination": {',
        "clube/raw/clube_2024-06-25.json": '[{"items": []}]',
        "clube/raw/clube_2024-06-26.json": "[]",
        "clube/raw/clube_2024-06-27.json": [page(1, 1, [{"id": 1}])],
    })
    got = {r["object_name"]: r["reason"] for r in lake_reports.validation_reasons(lake).collect()}
    assert got == {
        "clube/raw/notes.txt": "not json name",
        "clube/raw/latest.json": "no date",
        "clube/raw/clube_2024-13-45.json": "bad date",
        "clube/raw/clube_2024-06-24.json": "bad json",
        "clube/raw/clube_2024-06-25.json": "bad page",
    }


def test_late_snapshot_found_by_landing_time(spark, scratch):
    landed = {
        "clube/raw/clube_2024-06-24.json": dt.datetime(2024, 6, 24, 9),
        "clube/raw/clube_2024-06-26.json": dt.datetime(2024, 6, 26, 9),
        "clube/raw/clube_2024-06-25.json": dt.datetime(2024, 6, 27, 9),
        "liga/raw/liga_2024-06-20.json": dt.datetime(2024, 6, 28, 9),
    }
    lake = lake_rows(spark, {name: [page(1, 1, [])] for name in landed}, landed=landed)
    lake.write.parquet(f"{scratch}/lake_pages.parquet")
    rows = lake_reports.late_snapshots(spark, scratch).collect()
    assert [(r["object_name"], r["newer_date"], r["delay_days"]) for r in rows] == [
        ("clube/raw/clube_2024-06-25.json", "2024-06-26", 2)
    ]
