"""Reference SQL (DuckDB dialect) stating what some named queries return.

Each ``sql/<query>.sql`` file computes the same rows as the Spark job of
that name, over views named after the input tables. The tests run both
and compare them; the Spark jobs never use this SQL.
"""

from __future__ import annotations

from importlib import resources


def _load() -> dict[str, str]:
    folder = resources.files("airtide.plans") / "sql"
    return {p.name[:-4]: p.read_text(encoding="utf-8") for p in folder.iterdir() if p.name.endswith(".sql")}


ALL: dict[str, str] = _load()
