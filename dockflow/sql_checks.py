"""Reference SQL for queries whose result SQL can state exactly.

Each ``operators/sql/NAME.sql`` computes, in DuckDB over views named after the tables,
what query NAME returns.  They are independent re-statements used to test the Spark
plans; the library never runs them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Map of query name to its reference SQL text."""
    folder = resources.files("dockflow.operators") / "sql"
    out = {}
    for item in sorted(folder.iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text(encoding="utf-8")
    return out
