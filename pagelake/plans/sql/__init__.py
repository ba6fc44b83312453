"""Reference SQL (DuckDB dialect) for queries whose result SQL can state.

Each file computes what one job returns, over the input tables registered as
views under their table names; the tests compare the job with it.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def load(name: str) -> str:
    return (HERE / f"{name}.sql").read_text(encoding="utf-8")
