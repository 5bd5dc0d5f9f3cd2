"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each query is a ``.sql`` file in ``sql/`` named for what it computes, over views
named like the tables. ``{name}`` placeholders inline another file as a subquery.
The test suite runs them with DuckDB and compares the Spark jobs' output.
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def load_sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        text = fh.read()
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return re.sub(r"\{(\w+)\}", lambda m: load_sql(m.group(1)), body).strip()


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
