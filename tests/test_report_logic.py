"""Lake, history and request reports on a small invented lake whose answers are worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from pagelake.plans import audit, bronze, extract, history, lake_reports
from tests.helpers import lake_rows

SPECS = "entity string, resource string, prefix string, file_stem string, items_per_page int, fetch_assets boolean, build_bronze boolean, key_field string"
FETCH = "fetch_id bigint, run_id bigint, attempt int, entity string, {}, url string, requested_at timestamp, elapsed_ms int, status int, error string, body {}, logged_at timestamp"
T0 = dt.datetime(2024, 8, 19, 9, 0, 30)
RAW = "clube/raw/clube_2024-06-"


def page(*items: dict, current: int = 1, total: int = 1, count: int | None = None) -> dict:
    return {"pagination": {"pageCurrent": current, "pageTotal": total, "countTotal": count}, "items": list(items)}


def club(id_: int | None, name: str | None, league: int | None = 1) -> dict:
    return {"id": id_, "name": name, "league": league}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Clubs on three days, one broken and one misdated object, one run with a failed page, and images."""
    root = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([("clubs", "clubs", "clube/", "clube", 2, True, True, "id"), ("nations", "nations", "país/", "país", 2, False, True, "id")], SPECS).write.parquet(f"{root}/entity_specs.parquet")
    lake_rows(spark, {
        f"{RAW}24.json": [page(club(1, "A"), club(2, "B"), total=2, count=3), page(club(2, "B"), club(3, "é"), current=2, total=2, count=3)],
        f"{RAW}25.json": [page(club(1, "A"), club(3, "é "), total=3, count=2)],
        f"{RAW}26.json": [page(club(1, "A", 2), club(4, "D"), club(None, "?"), count=2), page(current=2)],
        "país/raw/país_2024-06-24.json": [page({"id": 9, "name": "N"}, count=1)],
        "clube/notes.txt": "not a snapshot",
    }).write.parquet(f"{root}/lake_pages.parquet")
    runs = [(1, 1, 1, T0, T0, T0 + dt.timedelta(hours=1), "2024-08-19", "success")]
    spark.createDataFrame(runs, "attempt_id bigint, run_id bigint, attempt int, logical_date timestamp, started_at timestamp, ended_at timestamp, host_date string, state string").write.parquet(f"{root}/extract_runs.parquet")
    url, body = "https://cards-api.example/v2/clubs?page=", json.dumps(page(club(1, "Z"), club(None, "x"), total=2))
    pages = [(1, "probe", 1, 10, 200, body), (2, "page", 1, 20, 200, body), (3, "page", 2, 30, 429, '{"error": 1}'), (3, "page", 2, 30, 429, '{"error": 1}')]
    spark.createDataFrame([(i, 1, 1, "clubs", k, n, f"{url}{n}", T0 + dt.timedelta(seconds=i * 10), ms, s, None, b, T0) for i, k, n, ms, s, b in pages],
                          FETCH.format("kind string, page_no int", "string")).write.parquet(f"{root}/page_fetches.parquet")
    jpeg, png = b"\xff\xd8\xff", b"\x89PNG\r\n\x1a\n"
    images = [(1, 1, 1, 200, jpeg + b"1"), (2, 1, 3, 200, png), (3, 2, 1, 200, jpeg + b"22"), (4, 2, 4, 404, b"no"), (5, 2, None, 200, jpeg)]
    rows = [(i, r, 1, "clubs", item, "n", 1, "u", T0 + dt.timedelta(seconds=i), 5, s, None, b, T0, "image/jpeg") for i, r, item, s, b in images]
    spark.createDataFrame(rows, FETCH.format("item_id bigint, item_name string, page_no int", "binary") + ", content_type string").write.parquet(f"{root}/asset_fetches.parquet")
    return root


def found(frame, *columns) -> set[tuple]:
    rows = [tuple(r) for r in frame.select(*(columns or frame.columns)).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_counts_per_day_and_object(spark, folder):
    assert found(lake_reports.daily_item_counts(spark, folder)) == {
        ("clube", "2024-06-24", 1, 2, 4, 3, 0), ("clube", "2024-06-25", 1, 1, 2, 2, 0), ("clube", "2024-06-26", 1, 2, 3, 2, 1), ("país", "2024-06-24", 1, 1, 1, 1, 0),
    }
    assert found(lake_reports.count_reconciliation(spark, folder), "object_name", "declared", "n_items", "n_ids", "matches") == {
        (f"{RAW}24.json", 3, 4, 3, True), (f"{RAW}25.json", 2, 2, 2, True), (f"{RAW}26.json", 2, 3, 2, True), ("país/raw/país_2024-06-24.json", 1, 1, 1, True),
    }
    assert found(lake_reports.snapshot_completeness(spark, folder)) == {
        (f"{RAW}24.json", "2024-06-24", 2, 0, 2, 0, 4, 3), (f"{RAW}25.json", "2024-06-25", 1, 0, 3, 2, 2, 2), (f"{RAW}26.json", "2024-06-26", 2, 1, 1, 0, 3, 2),
    }
    assert found(lake_reports.within_snapshot_duplicates(spark, folder, "clubs")) == {(f"{RAW}24.json", "2024-06-24", 2, 2, 1, 1)}
    assert found(lake_reports.file_count(spark, folder, "clube/")) == {("clube/", 4, 3, False)}
    assert found(lake_reports.file_count(spark, folder, "none/")) == {("none/", 0, 0, True)}


def test_fields_names_and_dates(spark, folder):
    drift = found(lake_reports.schema_drift_report(spark, folder, "clubs"))
    assert drift == {("id", "integer", "2024-06-24", "2024-06-26", 8), ("id", "null", "2024-06-26", "2024-06-26", 1),
                     ("name", "string", "2024-06-24", "2024-06-26", 9), ("league", "integer", "2024-06-24", "2024-06-26", 9)}
    assert found(lake_reports.name_variants(spark, folder, "clubs")) == {(3, "é", 2, "2024-06-24", "2024-06-25")}
    assert found(lake_reports.snapshot_relayout(spark, folder)) == {("2024-06-24", 1, 1, 2), ("2024-06-24", 2, 2, 2), ("2024-06-25", 1, 1, 2), ("2024-06-26", 1, 1, 3), ("2024-06-26", 2, 2, 0)}
    profile = found(bronze.field_profile(spark, folder))
    assert ("name", 5, 0, 5, 1, 3) in profile and ("id", 5, 1, 4, None, None) in profile


def test_history_of_records(spark, folder):
    versions = found(history.record_versions(spark, folder), "id", "valid_from", "valid_to", "league", "is_current")
    assert {v for v in versions if v[0] == 1} == {(1, "2024-06-24", "2024-06-26", 1, False), (1, "2024-06-26", None, 2, True)}
    assert {v[:3] for v in versions if v[0] in (2, 3)} == {(2, "2024-06-24", None), (3, "2024-06-24", "2024-06-25"), (3, "2024-06-25", None)}
    assert found(history.snapshot_diff(spark, folder), "file_date", "id", "change") == {
        ("2024-06-25", 2, "removed"), ("2024-06-25", 3, "changed"), ("2024-06-26", 1, "changed"), ("2024-06-26", 3, "removed"), ("2024-06-26", 4, "added"), ("2024-06-26", None, "added"),
    }
    assert found(bronze.stale_records(spark, folder), "id", "last_seen", "newest_date", "days_missing") == {(2, "2024-06-24", "2024-06-26", 2), (3, "2024-06-25", "2024-06-26", 1)}
    refreshed = found(bronze.bronze_refresh_all(spark, folder), "entity", "id", "file_date")
    assert ("nations", 9, "2024-06-24") in refreshed and len(refreshed) == 6
    everything = found(bronze.bronze_sample(spark, folder, fraction=1.0), "id")
    assert len(everything) == 5 and found(bronze.bronze_sample(spark, folder, fraction=0.5), "id") <= everything


def test_requests_and_responses(spark, folder):
    assert found(extract.response_parse(spark, folder), "fetch_id", "is_json", "has_pagination", "page_total", "item_count") == {(1, True, True, 2, 2), (2, True, True, 2, 2), (3, True, False, None, None)}
    assert found(extract.asset_requests(spark, folder), "item_pos", "id", "url") == {(0, 1, "https://cards-api.example/v2/clubs/1/image"), (1, None, "https://cards-api.example/v2/clubs/None/image")}
    assert found(extract.run_dates(spark, folder), "entity", "schedule_date", "snapshot_name", "dates_differ") == {
        ("clubs", "2024-08-19", "clube/raw/clube_2024-08-19.json", False), ("nations", "2024-08-19", "país/raw/país_2024-08-19.json", False)}
    minutes = found(audit.requests_per_minute(spark, folder), F.minute("minute"), "requests", "rate_limited", "failed")
    assert minutes == {(0, 7, 0, 1), (1, 1, 1, 1)}
    assert found(audit.fetch_latency_quantiles(spark, folder), "kind", "n", "p50", "p99") == {("probe", 1, 10.0, 10.0), ("page", 2, 20.0, 30.0), ("asset", 5, 5.0, 5.0)}
