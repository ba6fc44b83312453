"""Plan shape of the current-table build."""

from __future__ import annotations

import os

from pagelake.plans import bronze
from pagelake.sources import tables


def test_current_table_plan(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    spec = tables.specs(spark, folder)["clubs"]
    df = bronze.build_current(tables.lake(spark, folder), spec)
    plan = df._jdf.queryExecution().executedPlan().toString()
    # The ranking is pre-limited on the map side before the id shuffle.
    assert "WindowGroupLimit" in plan and "Partial" in plan
    # The prefix and suffix filters reach the Parquet scan.
    assert "StringStartsWith(object_name,clube/)" in plan
    assert "StringEndsWith(object_name,.json)" in plan
    # No Python runs in this build.
    assert "Python" not in plan and "ArrowEval" not in plan
