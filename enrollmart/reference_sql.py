"""DuckDB reference SQL for queries whose result plain SQL can state.

Each ``enrollmart/sql/<query>.sql`` file computes what the job of the same
name returns, over the tables registered as views under their own names.
The tests compare each job with its SQL.
"""

from __future__ import annotations

from importlib import resources


def _load() -> dict[str, str]:
    folder = resources.files("enrollmart") / "sql"
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }


QUERIES: dict[str, str] = _load()
