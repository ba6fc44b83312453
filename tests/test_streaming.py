"""The incremental current table equals the batch build, whatever the arrival order."""

from __future__ import annotations

import datetime as dt
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pagelake.config import EntitySpec
from pagelake.operators.latest import latest_per_key
from pagelake.plans import bronze
from pagelake.streaming import bronze_stream
from tests.helpers import lake_rows, rows_of

CLUBS = EntitySpec(entity="clubs", resource="clubs", prefix="clube/", file_stem="clube")


def page(items):
    return {"pagination": {"pageCurrent": 1, "pageTotal": 1}, "items": items}


HISTORY = {
    "clube/raw/clube_2024-06-24.json": [page([{"id": 1, "name": "old"}, {"id": 2, "name": "two"}])],
    "clube/raw/clube_2024-06-25.json": [page([{"id": 1, "name": "new"}, {"id": None, "name": "nameless"}])],
    "clube/raw/clube_2024-06-26.json": [page([{"id": 3, "name": "three"}])],
}


def land(spark, lake, folder, order):
    """Write each object to its own file, stamped in the given order."""
    for i, name in enumerate(order):
        path = f"{folder}/obj{i:03d}"
        lake.where(F.col("object_name") == name).coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                t = 1_700_000_000 + i
                os.link(os.path.join(path, f), f"{folder}/{i:03d}.parquet")
                os.utime(f"{folder}/{i:03d}.parquet", (t, t))


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_stream_with_late_older_snapshot_equals_batch(spark, scratch):
    lake = lake_rows(spark, HISTORY)
    expected = rows_of(bronze.build_current(lake, CLUBS))
    # Newest first: the older snapshots arrive late and must not win.
    land(spark, lake, f"{scratch}/landing", sorted(HISTORY, reverse=True))
    run(bronze_stream.start_incremental_bronze(
        spark, f"{scratch}/landing", CLUBS, f"{scratch}/table", f"{scratch}/ckpt", max_files_per_trigger=1
    ))
    assert rows_of(bronze_stream.current_bronze(spark, f"{scratch}/table", CLUBS)) == expected


def test_replayed_batch_changes_nothing(spark, scratch):
    lake = lake_rows(spark, HISTORY)
    land(spark, lake, f"{scratch}/landing", sorted(HISTORY))
    run(bronze_stream.start_incremental_bronze(spark, f"{scratch}/landing", CLUBS, f"{scratch}/table", f"{scratch}/ckpt"))
    before = rows_of(bronze_stream.current_bronze(spark, f"{scratch}/table", CLUBS))
    # Apply the whole history again as a new batch id: the table is unchanged.
    bronze_stream.merge_batch(spark, lake, 10_000, CLUBS, f"{scratch}/table")
    assert rows_of(bronze_stream.current_bronze(spark, f"{scratch}/table", CLUBS)) == before


def test_change_feed_emits_insert_and_update_only(spark, scratch):
    lake = lake_rows(spark, HISTORY)
    land(spark, lake, f"{scratch}/landing", sorted(HISTORY))
    run(bronze_stream.start_change_feed(
        spark, f"{scratch}/landing", CLUBS, f"{scratch}/table", f"{scratch}/events", f"{scratch}/ckpt"
    ))
    events = sorted(
        (r["id"] if r["id"] is not None else -1, r["file_date"], r["change"])
        for r in bronze_stream.read_events(spark, f"{scratch}/events", CLUBS).collect()
    )
    assert events == [
        (-1, "2024-06-25", "insert"),
        (1, "2024-06-24", "insert"),
        (1, "2024-06-25", "update"),
        (2, "2024-06-24", "insert"),
        (3, "2024-06-26", "insert"),
    ]


rows_strategy = st.lists(
    st.tuples(st.sampled_from([1, 2, 3, None]), st.sampled_from(["2024-06-24", "2024-06-25"]), st.integers(1, 3), st.integers(0, 3), st.sampled_from(["a", "b"])),
    min_size=1,
    max_size=25,
)


@settings(max_examples=15, deadline=None)
@given(left=rows_strategy, right=rows_strategy)
def test_latest_per_key_merges_like_one_pass(spark, left, right):
    schema = "id bigint, file_date string, page_no int, item_pos int, file_name string"
    a = spark.createDataFrame(left, schema)
    b = spark.createDataFrame(right, schema)
    one_pass = rows_of(latest_per_key(a.unionByName(b), "id"))
    merged = rows_of(latest_per_key(latest_per_key(a, "id").unionByName(b), "id"))
    assert merged == one_pass
    assert rows_of(latest_per_key(latest_per_key(a, "id"), "id")) == rows_of(latest_per_key(a, "id"))
