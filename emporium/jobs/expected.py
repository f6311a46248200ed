"""Expected results kept beside the jobs: DuckDB statements that state what a job returns.

Each ``<job>.sql`` file in this folder reads the raw feeds as views named
after them (``raw_orders``, ``raw_order_items``, ...).  Tests run the job and
the statement over the same files and compare the rows.  ``{{name}}`` stands for
the rows of another statement, such as ``{{clean_orders}}``.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).resolve().parent


def expected_sql(name: str) -> str:
    text = (_HERE / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda other: f"(\n{expected_sql(other[1])})", text)


def expected_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
