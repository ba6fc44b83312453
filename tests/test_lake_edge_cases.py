"""Lake reports on small, invented lakes with odd names and shapes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pagelake.operators.ordinal import global_rank
from pagelake.plans import lake_reports
from pagelake.sources import tables
from tests.helpers import lake_rows

PAGE = {"pagination": {"pageTotal": 1, "pageCurrent": 1}, "items": [{"id": 1, "name": "a"}]}


@pytest.fixture()
def stored_lake(spark, scratch, data_dir):
    """Store a lake and the entity settings as input tables; returns their folder."""

    def store(objects):
        lake_rows(spark, objects).write.parquet(f"{scratch}/lake_pages.parquet")
        tables.table(spark, f"{data_dir}/sf0.001", "entity_specs").write.parquet(f"{scratch}/entity_specs.parquet")
        return scratch

    return store


def test_rank_keeps_every_row_of_a_wide_frame(spark):
    wide = spark.range(0, 1_200_000, 1, 40).select(
        F.pmod(F.xxhash64("id"), F.lit(10_000_019)).alias("v"), "id", *[F.sha2(F.concat("id", F.lit(i)).cast("string"), 256).alias(f"c{i}") for i in range(3)]
    )
    ranked = global_rank(wide, [F.col("v"), F.col("id")], "rank")
    found = ranked.agg(F.count("*"), F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()
    assert tuple(found) == (1_200_000, 1_200_000, 1, 1_200_000)
    picked = {r["id"]: (r["v"], r["rank"]) for r in ranked.where("id % 400000 = 7").collect()}
    for id_, (v, rank) in picked.items():
        assert rank == 1 + wide.where((F.col("v") < v) | ((F.col("v") == v) & (F.col("id") < id_))).count()


def test_schema_of_deeply_nested_items(spark, stored_lake):
    value = 1
    for depth in range(11):
        value = {f"f{depth}": value}
    folder = stored_lake({"clube/raw/clube_2024-07-01.json": [{"items": [{"id": 1, "deep": value}]}]})
    found = {r["field"]: r["data_type"] for r in lake_reports.item_schema(spark, folder, "clubs").collect()}
    assert found["deep"] == "".join(f"STRUCT<f{d}: " for d in range(10, -1, -1)) + "BIGINT" + ">" * 11


def test_undated_names_and_empty_objects(spark, stored_lake):
    folder = stored_lake({
        "clube/raw/latest.json": [PAGE],
        "clube/raw/clube_2024-13-45.json": [{"pagination": {}, "items": []}, {"items": []}],
        "clube/raw/clube_2024-07-02.json": [{"pagination": {}, "items": []}],
    })
    scanned = {(r["file_name"], r["file_date"], r["page_no"]) for r in lake_reports.snapshot_scan(spark, folder).collect()}
    assert scanned == {
        ("clube/raw/latest.json", None, 1),
        ("clube/raw/clube_2024-13-45.json", "2024-13-45", 1),
        ("clube/raw/clube_2024-13-45.json", "2024-13-45", 2),
        ("clube/raw/clube_2024-07-02.json", "2024-07-02", 1),
    }
    keys = sorted((r["file_name"], r["page_no"], r["key"]) for r in lake_reports.pagination_key_rows(spark, folder).collect() if r["key"])
    assert keys == [("clube/raw/latest.json", 1, "pageCurrent"), ("clube/raw/latest.json", 1, "pageTotal")]
    assert lake_reports.pagination_key_rows(spark, folder).where("key is null").count() == 1
    assert [tuple(r) for r in lake_reports.approx_distinct_ids(spark, folder).collect()] == [("clube", "2024-07-02", 0.0)]


def test_flat_items_keep_repeats(spark, stored_lake):
    folder = stored_lake({"clube/raw/clube_2024-07-01.json": [PAGE, PAGE], "clube/raw/clube_2024-07-02.json": [{"items": []}]})
    rows = lake_reports.flat_items(spark, folder)
    assert rows.columns == ["file_name", "file_date", "page_no", "item_pos", "page_total", "id", "name", "league", "founded"]
    assert sorted((r["page_no"], r["item_pos"], r["page_total"], r["id"]) for r in rows.collect()) == [(1, 0, 1, 1), (2, 0, 1, 1)]
