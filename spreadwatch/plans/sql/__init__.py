"""SQL (DuckDB dialect) stating what some jobs return.

Each ``.sql`` file here is named after the job it checks; the test suite
runs it over the same tables and compares the results with the job's.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    folder = resources.files(__package__)
    return {
        entry.name.removesuffix(".sql"): entry.read_text()
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
