"""Reference SQL (DuckDB dialect) stating what some reports return.

Each ``<report>.sql`` file computes the same result as the report of that name
over views named after the raw tables; tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def load_all() -> dict[str, str]:
    out = {}
    for item in resources.files(__package__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text(encoding="utf-8")
    return out
