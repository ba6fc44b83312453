"""Page discovery, plans, failed pages, image storage and export round trips."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import functions as F

from pagelake import sinks
from pagelake.config import EntitySpec
from pagelake.functions import paths
from pagelake.plans import extract
from tests.helpers import rows_of

SPECS = {"clubs": EntitySpec(entity="clubs", resource="clubs", prefix="clube/", file_stem="clube")}
T0 = dt.datetime(2024, 8, 19, 9, 0)
SCHEMA = "fetch_id bigint, run_id bigint, attempt int, entity string, kind string, page_no int, requested_at timestamp, status int, error string, body string"


def envelope(total, current=1, items=()):
    total_text = "null" if total is None else str(total)
    items_text = ",".join(f'{{"id":{i},"name":"n{i}"}}' for i in items)
    return f'{{"pagination":{{"pageCurrent":{current},"pageTotal":{total_text}}},"items":[{items_text}]}}'


def probe(run, status, body):
    return (run * 100, run, 1, "clubs", "probe", 1, T0, status, None, body)


def test_probe_outcomes_give_page_totals(spark):
    rows = [
        probe(1, 500, "<html>down</html>"),
        probe(2, 200, envelope(None)),
        probe(3, 200, envelope(0)),
        probe(4, 200, '{"items": []}'),
        probe(5, 200, envelope(3)),
    ]
    totals = extract.discover_page_totals(spark.createDataFrame(rows, SCHEMA))
    got = {r["run_id"]: (r["probe_ok"], r["page_total"], r["error"]) for r in totals.collect()}
    assert got == {
        1: (False, 1, None),
        2: (True, 1, None),
        3: (True, 0, None),
        4: (True, None, "no pagination"),
        5: (True, 3, None),
    }
    plan = extract.plan_pages(totals, SPECS)
    planned = sorted((r["run_id"], r["page_no"], r["url"]) for r in plan.collect())
    assert planned == [
        (1, 1, "https://cards-api.example/v2/clubs?page=1"),
        (2, 1, "https://cards-api.example/v2/clubs?page=1"),
        (5, 1, "https://cards-api.example/v2/clubs?page=1"),
        (5, 2, "https://cards-api.example/v2/clubs?page=2"),
        (5, 3, "https://cards-api.example/v2/clubs?page=3"),
    ]


def test_failed_pages_and_landed_items(spark):
    rows = [
        probe(5, 200, envelope(4)),
        (501, 5, 1, "clubs", "page", 1, T0, 200, None, envelope(4, 1, [1, 2])),
        (502, 5, 1, "clubs", "page", 2, T0, 500, None, "<html>error</html>"),
        (503, 5, 1, "clubs", "page", 3, T0, 200, None, '{"pagination": {"pageCur'),
        # page 4 has no recorded answer
    ]
    responses = spark.createDataFrame(rows, SCHEMA)
    outcomes = extract.page_outcomes(extract.plan_pages(extract.discover_page_totals(responses), SPECS), responses)
    failed = sorted((r["page_no"], r["reason"]) for r in extract.failed_pages(outcomes).collect())
    assert failed == [(2, "http 500"), (3, "bad body"), (4, "no response")]
    items = sorted((r["page_no"], r["item_pos"], r["id"]) for r in extract.landed_items(outcomes).collect())
    assert items == [(1, 0, 1), (1, 1, 2)]


def test_blob_url_encodes_each_segment(spark):
    df = spark.createDataFrame([("país", 17), ("clube", 3)], "stem string, id bigint")
    got = sorted(r[0] for r in df.select(paths.blob_url(F.col("stem"), F.col("id"))).collect())
    assert got == [
        "https://storage.example/lake/clube/imagens/3.jpg",
        "https://storage.example/lake/pa%C3%ADs/imagens/17.jpg",
    ]


def test_csv_round_trip_keeps_awkward_text(spark, scratch):
    # Names made up for this test: quotes, commas, a line break, padding and emptiness.
    rows = [(1, 'a"b,c', 10), (2, " p ", None), (3, "line\nbreak", 30), (4, "", 40), (5, None, 50), (6, "Ação ζ", 60)]
    df = spark.createDataFrame(rows, "id bigint, name string, league bigint")
    sinks.write_csv(df, f"{scratch}/out")
    back = spark.read.schema(df.schema).options(**sinks.CSV_READ_OPTIONS).csv(f"{scratch}/out")
    expected = [(i, (None if n == "" else n), lg) for i, n, lg in rows]
    assert rows_of(back) == sorted(expected, key=repr)
    with open(next(p for p in (os.path.join(f"{scratch}/out", f) for f in os.listdir(f"{scratch}/out")) if p.endswith(".csv")), encoding="utf-8") as fh:
        assert fh.readline().strip() == "id,name,league"


def test_json_records_keep_null_fields(spark):
    df = spark.createDataFrame([(1, None, "São")], "id bigint, league bigint, name string")
    text = sinks.records_as_json(df, "id").first()["json"]
    assert '"league":null' in text and "São" in text
