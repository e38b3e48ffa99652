"""Reference SQL (DuckDB dialect) that states what several queries return.

Each ``sql/<query>.sql`` file computes one query's result directly from the raw tables,
registered as views under their own names (``raw_employers`` and so on). The tests run them in
DuckDB and compare with the Spark results. They pin ``as_of`` to 2025-06-30 and ``run_ts`` to
midnight UTC that day, the defaults of ``carelens.params``.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Map of query name to its reference SQL text."""
    folder = resources.files("carelens.plans") / "sql"
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
