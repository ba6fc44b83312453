"""Jobs that relate entities, landing, retries and the resumable replay, on small invented tables."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from pagelake.functions import json as json_columns
from pagelake.plans import bronze, extract, history
from pagelake.sources import tables
from tests.helpers import lake_rows, rows_of

T0 = dt.datetime(2024, 8, 19, 9, 0)


def page(*items):
    return {"pagination": {"pageTotal": 1}, "items": list(items)}


LAKE = {
    "jogador/raw/jogador_2024-07-01.json": [page({"id": 1, "name": "Ana", "club": 7, "rating": 80}, {"id": 2, "name": "Bo"}), page({"id": 1, "club": 9})],
    "jogador/raw/jogador_2024-07-02.json": [page({"id": 1, "name": "Ana", "club": 8, "league": 5, "rating": 81.5}, {"id": None, "name": "?", "club": 8})],
    "jogador/raw/jogador_2024-07-03.json": [page({"id": 1, "name": "Ana", "club": None, "league": 5}, {"id": 2, "name": "Bo", "club": 7, "rating": 70})],
    "clube/raw/clube_2024-07-01.json": [page({"id": 7, "name": "Old", "league": 5}, {"id": 8, "name": "Eight"}, {"id": None, "name": "none"})],
    "clube/raw/clube_2024-07-03.json": [page({"id": 7, "name": "New", "league": 6})],
    "liga/raw/latest.json": [page({"id": 5, "name": "Five", "nation": 1})],
    "liga/raw/liga_2024-07-01.json": [],
    "liga/raw/liga_2024-07-02.json": "[{",
    "clube/raw/notes.txt": "plain",
    "país/raw/país_2024-07-01.json": "[]",
}


@pytest.fixture()
def store(spark, tmp_path, data_dir):
    def write(objects=LAKE, whole=frozenset(), name="tables"):
        folder = str(tmp_path / name)
        lake_rows(spark, objects, whole=whole).write.mode("overwrite").parquet(f"{folder}/lake_pages.parquet")
        tables.table(spark, f"{data_dir}/sf0.001", "entity_specs").write.mode("overwrite").parquet(f"{folder}/entity_specs.parquet")
        return folder

    return write


def test_large_arrays_are_parsed_by_element(spark):
    texts = ['[{"a": 1}, {"b": [2, "x"]}, 3]', "[]", '[{"a": 1}, {"b"', '{"a": 1}', "nonsense", None]
    # A text this short parses whole, so the second way is taken by itself here.
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    whole = frame.select(F.to_json(json_columns.array_of("text")).alias("v")).collect()
    apart = frame.select(F.to_json(json_columns.elements_of("text")).alias("v")).collect()
    assert [r["v"] for r in apart] == [r["v"] for r in whole] == ['[{"a":1},{"b":[2,"x"]},3]', "[]", None, None, None, None]


def test_replay_resumed_after_new_snapshots_equals_a_fresh_one(spark, store, tmp_path):
    clubs = {k: v for k, v in LAKE.items() if k.startswith("clube/") and k.endswith(".json")}
    work = str(tmp_path / "work")
    first = rows_of(history.daily_backfill(spark, store(clubs), work_dir=work))
    assert first == [("2024-07-01", 3, 3, 0), ("2024-07-03", 3, 0, 1)]
    clubs["clube/raw/clube_2024-07-02.json"] = [page({"id": 7, "name": "Mid", "league": 5})]
    clubs["clube/raw/clube_2024-07-04.json"] = [page({"id": 9, "name": "Nine"})]
    folder = store(clubs, name="later")
    resumed = rows_of(history.daily_backfill(spark, folder, work_dir=work))
    assert resumed == [("2024-07-01", 3, 3, 0), ("2024-07-02", 3, 0, 1), ("2024-07-03", 3, 0, 1), ("2024-07-04", 4, 1, 0)]
    assert resumed == rows_of(history.daily_backfill(spark, folder))


def test_landing_completed_by_retries(spark, store, tmp_path):
    folder = store()
    body = json.dumps({"pagination": {"pageTotal": 3}, "items": [{"id": 1, "name": "a"}]})
    none = json.dumps({"pagination": {"pageTotal": 0}, "items": []})
    first = [
        (1, 1, 1, "clubs", "probe", 1, 200, body), (2, 1, 1, "clubs", "page", 1, 200, body), (3, 1, 1, "clubs", "page", 2, 500, "down"),
        (4, 2, 1, "clubs", "probe", 1, 200, body), (5, 2, 1, "clubs", "page", 3, 200, body),
        (6, 3, 1, "clubs", "probe", 1, 200, none),
    ]
    again = [(1, 1, 1, "clubs", "page", 2, 500, "down", 1), (2, 1, 1, "clubs", "page", 2, 200, body, 2), (3, 2, 1, "clubs", "page", 1, 429, "{}", 1)]
    rest = [F.lit(T0).alias("requested_at"), F.lit(T0).alias("logged_at"), F.lit(1).alias("elapsed_ms"), F.lit("u").alias("url"), F.lit(None).cast("string").alias("error")]
    columns = "fetch_id bigint, run_id bigint, attempt int, entity string, kind string, page_no int, status int, body string"
    spark.createDataFrame(first, columns).select("*", *rest).write.parquet(f"{folder}/page_fetches.parquet")
    retries = spark.createDataFrame(again, columns + ", round int").select("*", *rest).drop("kind").withColumnRenamed("fetch_id", "retry_id")
    retries.union(retries).write.parquet(f"{folder}/page_retries.parquet")
    # Runs 2 and 3 share a host date: the later one, without any page, replaces the earlier.
    runs = [(1, 1, "2024-08-19", T0, T0, "success"), (2, 1, "2024-08-20", T0, T0, "success"), (3, 1, "2024-08-20", T0 + dt.timedelta(days=1), None, "success")]
    runs_schema = "run_id bigint, attempt int, host_date string, started_at timestamp, ended_at timestamp, state string"
    spark.createDataFrame(runs, runs_schema).write.parquet(f"{folder}/extract_runs.parquet")

    lake = str(tmp_path / "lake")
    got = rows_of(extract.page_retry_rounds(spark, folder, lake_dir=lake))
    assert got == [
        (1, 1, "clubs", 1, 0, 0, True), (1, 1, "clubs", 2, 2, 2, True), (1, 1, "clubs", 3, 0, None, False),
        (2, 1, "clubs", 1, 1, None, False), (2, 1, "clubs", 2, 0, None, False), (2, 1, "clubs", 3, 0, 0, True),
    ]
    raw = tmp_path / "lake" / "objects" / "clube" / "raw"
    assert (raw / "clube_2024-08-19.json").read_text() == f"[{body},{body}]"
    assert (raw / "clube_2024-08-20.json").read_text() == "[]"
    plain = rows_of(extract.snapshot_fetch_land(spark, folder, lake_dir=lake))
    assert plain == [("clube/raw/clube_2024-08-19.json", 1, 1, 1, 1)]
    assert (raw / "clube_2024-08-19.json").read_text() == f"[{body}]"
    built = bronze.bronze_build(spark, folder, files=f"{lake}/objects")
    assert [(r["id"], r["file_date"]) for r in built.collect()] == [(1, "2024-08-19")]
