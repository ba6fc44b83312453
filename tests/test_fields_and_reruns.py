"""Tables with any item fields, and current tables that follow overwritten snapshots, on invented lakes."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from pagelake.functions import json as decode
from pagelake.operators import fields
from pagelake.plans import bronze, reruns
from tests.helpers import lake_rows

SPECS = "entity string, resource string, prefix string, file_stem string, items_per_page int, fetch_assets boolean, build_bronze boolean, key_field string"


def page(*items: dict) -> dict:
    return {"pagination": {"pageTotal": 1}, "items": list(items)}


def given_tables(spark, folder: str, objects: dict) -> str:
    """A folder with a lake and one entity that the library has no field list for."""
    spark.createDataFrame([("cups", "cups", "copa/", "copa", 20, True, True, "id")], SPECS).write.parquet(f"{folder}/entity_specs.parquet")
    lake_rows(spark, objects).write.parquet(f"{folder}/lake_pages.parquet")
    return folder


def test_every_field_becomes_a_column(spark, scratch):
    folder = given_tables(spark, f"{scratch}/in", {
        "copa/raw/copa_2024-06-24.json": [page({"id": 1, "gone": True, "size": 81}, {"id": 2, "only": None})],
        "copa/raw/copa_2024-06-25.json": [page({"id": 1, "size": 81.5, "Größe m": [{"x": 1.0}, "a"], "deep": {"a": {"b": ""}}, "mix": 4}, {"id": 3, "mix": "x"})],
        "copa/raw/broken_2024-06-26.json": "[{",
    })
    found = {tuple(r)[1:] for r in bronze.all_fields_bronze(spark, folder, f"{scratch}/lake").collect()}
    assert found == {
        (1, "id", "1"), (1, "size", "81.5"), (1, "Größe m.0.x", "1"), (1, "Größe m.1", "a"), (1, "deep.a.b", ""), (1, "mix", "4"),
        (2, "id", "2"), (3, "id", "3"), (3, "mix", "x"),
    }
    table = spark.read.parquet(f"{scratch}/lake/copa/bronze")
    assert dict(table.dtypes) == {
        "id": "bigint", "gone": "boolean", "size": "double", "only": "string", "Größe m": "array<string>", "deep": "struct<a:struct<b:string>>",
        "mix": "string", "file_name": "string", "file_date": "string",
    }
    assert table.count() == 3 and table.where("gone is null").count() == 3


def test_a_field_named_like_a_column_is_an_error(spark):
    items = spark.createDataFrame([('{"File_Name": 1}', "x")], "t string, file_name string").select(decode.parse("t").alias("item"), "file_name")
    with pytest.raises(ValueError, match="File_Name"):
        fields.typed_columns(items, fields.schemas(items, "file_name")["x"], ["file_name"])


def test_equal_numbers_are_equal_text(spark):
    texts = ["81", "81.0", "8.1e1", "81.00", '"81.0"', "0.50", "1e20", "-0.5", "100", "true", "null", "[1]"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", decode.scalar_text(decode.parse("t")).alias("s")).collect()
    assert [r["s"] for r in rows] == ["81"] * 4 + ["81.0", "0.5", "1" + "0" * 20, "-0.5", "100", "true", None, None]
    same = spark.createDataFrame([('{"b":"1.0,","a":[8.1e1]}',), ('{"a":[81],"b":"1.0,"}',), ('{"a":[81],"b":"1,"}',)], "t string")
    assert same.select(decode.canonical(decode.parse("t"))).distinct().count() == 2
    assert spark.createDataFrame([('{"a":1,"a":2}',)], "t string").select(decode.get(decode.parse("t"), "a", type_="int")).first()[0] == 2


def test_tables_equal_a_rebuild_after_every_landing(spark, scratch):
    """Runs land on a small lake: one fails, one overwrites a stored day, two share a day."""
    folder = given_tables(spark, f"{scratch}/in", {
        "copa/raw/copa_2024-08-18.json": [page({"id": 1, "name": "a"}, {"id": 2, "name": "b"})],
        "copa/raw/copa_2024-08-19.json": [page({"id": 1, "name": "A"}, {"id": 3, "name": "c"}), page({"name": "none"})],
    })
    landings = [
        (1, "2024-08-19", [page({"id": 1, "name": "A"}), page({"id": 4, "name": "d"})]),
        (2, "2024-08-20", [page({"id": 2, "name": "B"})]),
        (3, "2024-08-20", [page({"id": 5, "name": "e"}, {"id": 2, "name": "B"})]),
        (4, "2024-08-20", None),
    ]
    url, rows = "https://cards-api.example/v2/cups?page=1", []
    for run, _, pages in landings:
        body = json.dumps({"pagination": {"pageTotal": len(pages or [0])}})
        rows.append((run * 10, run, "probe", 1, 200, body))
        rows += [(run * 10 + n, run, "page", n, 200, json.dumps(p)) for n, p in enumerate(pages or [], 1)]
    log = spark.createDataFrame(rows, "fetch_id bigint, run_id bigint, kind string, page_no int, status int, body string")
    at = F.timestamp_seconds("fetch_id")
    log.select("*", F.lit(1).alias("attempt"), F.lit("cups").alias("entity"), F.lit(url).alias("url"), at.alias("requested_at"), F.lit(1).alias("elapsed_ms"),
               F.lit(None).cast("string").alias("error"), at.alias("logged_at")).write.parquet(f"{folder}/page_fetches.parquet")
    runs = spark.createDataFrame([(r, d) for r, d, _ in landings], "run_id bigint, host_date string")
    start_time = F.timestamp_seconds("run_id")
    runs.select("run_id", F.lit(1).alias("attempt"), "host_date", start_time.alias("started_at"), start_time.alias("ended_at"), F.lit("success").alias("state")).write.parquet(f"{folder}/extract_runs.parquet")

    changes = {tuple(r)[2:3] + tuple(r)[4:] for r in reruns.rerun_corrections(spark, folder, f"{scratch}/lake").collect()}
    assert changes == {
        (1, 3, "removed", "2024-08-19", None), (1, None, "removed", "2024-08-19", None), (1, 4, "added", None, "2024-08-19"), (3, 5, "added", None, "2024-08-20"),
    }
    log, start = spark.read.parquet(f"{scratch}/lake/landings"), spark.read.parquet(f"{scratch}/lake/bronze_start").where("entity = 'cups'")
    objects = {
        "copa/raw/copa_2024-08-18.json": [page({"id": 1, "name": "a"}, {"id": 2, "name": "b"})],
        "copa/raw/copa_2024-08-19.json": [page({"id": 1, "name": "A"}, {"id": 3, "name": "c"}), page({"name": "none"})],
    }
    spec = bronze.tables.specs(spark, folder)["cups"]
    for landing, (_, date, pages) in enumerate([(0, "", None), *landings[:3]]):
        objects |= {f"copa/raw/copa_{date}.json": pages} if pages else {}
        rebuilt = bronze.build_current(lake_rows(spark, objects), spec, "lenient").select("id", "name", "file_date", "file_name")
        kept = reruns.table_after(log, start, "cups", landing).select("id", "name", "file_date", "file_name")
        assert sorted(map(repr, kept.collect())) == sorted(map(repr, rebuilt.collect()))
