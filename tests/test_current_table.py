"""The current table of an entity built from hand-made snapshot lakes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pagelake.config import EntitySpec
from pagelake.operators import snapshots
from pagelake.operators.ordinal import global_rank, position_within
from pagelake.plans import bronze
from tests.helpers import lake_rows, rows_of

CLUBS = EntitySpec(entity="clubs", resource="clubs", prefix="clube/", file_stem="clube")
CLUBS_WITH_STATS = EntitySpec(
    entity="clubs", resource="clubs", prefix="clube/", file_stem="clube",
    fields=(("id", "bigint"), ("name", "string"), ("league", "bigint"), ("stats", "struct<rating:bigint>")),
)


def page(current, total, items):
    return {"pagination": {"pageCurrent": current, "pageTotal": total}, "items": items}


MINI_LAKE = {
    "clube/raw/clube_2024-06-24.json": [
        page(1, 2, [{"id": 1, "name": "Alpha", "league": 10}, {"id": 2, "name": "Beta", "league": 10}]),
        page(2, 2, [{"id": 3, "name": "São Gama", "league": 20}]),
    ],
    "clube/raw/clube_2024-06-25.json": [
        page(1, 3, [{"id": 1, "name": "Alpha FC", "league": None}, {"id": 4, "name": "Delta", "league": 20, "stats": {"rating": 81}}]),
        page(2, 3, [{"id": 4, "name": "Delta again", "league": 30}]),
        page(3, 3, []),
    ],
    "clube/raw/clube_2024-06-26.json": "[]",
    "clube/raw/notes.txt": "plain text, not a snapshot",
}

EXPECTED = [
    (1, "Alpha FC", None, None, "clube/raw/clube_2024-06-25.json", "2024-06-25"),
    (2, "Beta", 10, None, "clube/raw/clube_2024-06-24.json", "2024-06-24"),
    (3, "São Gama", 20, None, "clube/raw/clube_2024-06-24.json", "2024-06-24"),
    (4, "Delta", 20, (81,), "clube/raw/clube_2024-06-25.json", "2024-06-25"),
]


def test_mini_lake_current_table(spark):
    lake = lake_rows(spark, MINI_LAKE)
    got = rows_of(bronze.build_current(lake, CLUBS_WITH_STATS))
    assert got == sorted(EXPECTED, key=repr)


def test_whole_text_objects_read_like_page_rows(spark):
    lake = lake_rows(spark, MINI_LAKE, whole=set(MINI_LAKE))
    got = rows_of(bronze.build_current(lake, CLUBS_WITH_STATS))
    assert got == sorted(EXPECTED, key=repr)


def test_pages_items_and_counts(spark):
    lake = lake_rows(spark, MINI_LAKE)
    pages = snapshots.snapshot_pages(lake, "clube/")
    assert pages.count() == 5
    assert snapshots.explode_items(pages).count() == 6


def test_page_numbers_skip_missing_positions(spark):
    # Positions 1, 3 and 7 stored: the pages are the first, second and third.
    rows = [
        ("clube/raw/clube_2024-06-24.json", pos, dt.datetime(2024, 6, 24), f'{{"pagination":{{"pageCurrent":{pos}}},"items":[{{"id":{pos}}}]}}')
        for pos in (1, 3, 7)
    ]
    lake = spark.createDataFrame(rows, "object_name string, page_pos int, landed_at timestamp, content string")
    pages = snapshots.snapshot_pages(lake, "clube/")
    got = sorted((r["page_no"], r["file_name"]) for r in pages.collect())
    assert [p for p, _ in got] == [1, 2, 3]


def test_same_date_objects_tie_on_page_then_position_then_name(spark):
    lake = lake_rows(spark, {
        "clube/raw/b/clube_2024-06-24.json": [page(1, 1, [{"id": 9, "name": "from b"}])],
        "clube/raw/a/clube_2024-06-24.json": [page(1, 1, [{"id": 8, "name": "x"}, {"id": 9, "name": "from a"}])],
    })
    got = {r["id"]: r["name"] for r in bronze.build_current(lake, CLUBS).collect()}
    assert got == {8: "x", 9: "from b"}


def test_null_ids_are_one_key(spark):
    lake = lake_rows(spark, {
        "clube/raw/clube_2024-06-24.json": [page(1, 1, [{"id": None, "name": "first"}, {"id": None, "name": "second"}])],
    })
    rows = bronze.build_current(lake, CLUBS).collect()
    assert [(r["id"], r["name"]) for r in rows] == [(None, "first")]


def test_strict_mode_fails_naming_undated_snapshot(spark):
    lake = lake_rows(spark, {
        "clube/raw/latest.json": [page(1, 1, [{"id": 1, "name": "a"}])],
        "clube/raw/clube_2024-06-24.json": [page(1, 1, [{"id": 2, "name": "b"}])],
    })
    with pytest.raises(Exception, match="clube/raw/latest.json"):
        bronze.build_current(lake, CLUBS).collect()


def test_strict_mode_fails_on_impossible_date_and_bad_json(spark):
    bad_date = lake_rows(spark, {"clube/raw/clube_2024-13-45.json": [page(1, 1, [{"id": 1}])]})
    with pytest.raises(Exception, match="bad date"):
        bronze.build_current(bad_date, CLUBS).collect()
    # A deliberately truncated snapshot text, made up for this test.
    truncated = lake_rows(spark, {"clube/raw/clube_2024-06-24.json": '[{"pagination": {"pageTotal": 1}, "items": [{"id": 1'})
    with pytest.raises(Exception, match="bad json"):
        bronze.build_current(truncated, CLUBS).collect()


def test_lenient_mode_ranks_undated_last_and_skips_bad_json(spark):
    lake = lake_rows(spark, {
        "clube/raw/latest.json": [page(1, 1, [{"id": 1, "name": "undated"}, {"id": 5, "name": "only undated"}])],
        "clube/raw/clube_2024-06-24.json": [page(1, 1, [{"id": 1, "name": "dated"}])],
        "clube/raw/clube_2024-06-25.json": '[{"items": [',
    })
    got = {r["id"]: (r["name"], r["file_date"]) for r in bronze.build_current(lake, CLUBS, mode="lenient").collect()}
    assert got == {1: ("dated", "2024-06-24"), 5: ("only undated", None)}
    rejected = snapshots.rejected_snapshots(lake, "clube/", mode="lenient").collect()
    assert [(r["object_name"], r["reason"]) for r in rejected] == [("clube/raw/clube_2024-06-25.json", "bad json")]


def test_date_is_taken_below_the_prefix(spark):
    lake = lake_rows(spark, {"clube/raw/clube_2024-06-24.json": [page(1, 1, [{"id": 1, "name": "a"}])]})
    text = snapshots.parsed_rows(lake, "clube/").select("date_text").first()[0]
    assert text == "2024-06-24"


def test_position_within_matches_row_number_across_blocks(spark):
    rows = [("a", p) for p in (1, 2, 5, 9, 10, 17, 33)] + [("b", p) for p in (4, 8, 100)]
    df = spark.createDataFrame(rows, "g string, p int")
    got = sorted((r["g"], r["p"], r["n"]) for r in position_within(df, ["g"], "p", "n", block=4).collect())
    expected = []
    for g in ("a", "b"):
        ps = sorted(p for gg, p in rows if gg == g)
        expected += [(g, p, i + 1) for i, p in enumerate(ps)]
    assert got == sorted(expected)


def test_global_rank_is_a_dense_total_order(spark):
    df = spark.range(0, 500).select((F.col("id") * 7919 % 500).alias("v")).repartition(7)
    ranked = global_rank(df, [F.col("v").desc()], "r").collect()
    assert sorted((r["r"], r["v"]) for r in ranked) == [(i + 1, 499 - i) for i in range(500)]


def test_as_of_keeps_older_snapshots_and_fails_on_undated(spark):
    lake = lake_rows(spark, MINI_LAKE)
    got = {r["id"]: r["name"] for r in bronze.build_current(lake, CLUBS, as_of="2024-06-24").collect()}
    assert got == {1: "Alpha", 2: "Beta", 3: "São Gama"}
    undated = lake_rows(spark, {**MINI_LAKE, "clube/raw/latest.json": [page(1, 1, [{"id": 9}])]})
    with pytest.raises(Exception, match="latest.json"):
        bronze.build_current(undated, CLUBS, as_of="2024-06-24").collect()
