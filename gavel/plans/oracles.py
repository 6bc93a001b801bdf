"""DuckDB statements of what some jobs return, used as independent checks.

Each ``sql/<job>.sql`` file reads the marketplace tables as views named after
them (``auction_orders`` for orders) and returns the job's columns.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    folder = resources.files("gavel.plans").joinpath("sql")
    out = {}
    for f in sorted(folder.iterdir(), key=lambda p: p.name):
        if f.name.endswith(".sql"):
            out[f.name[: -len(".sql")]] = f.read_text(encoding="utf-8")
    return out
