"""SQL statements (DuckDB dialect) stating what some jobs return, used as tests.

Each ``<job>.sql`` file beside this module runs over the tables registered as
views under their names and returns the job's rows.
"""

from __future__ import annotations

from importlib import resources


def oracle_statements() -> dict[str, str]:
    """Job name -> SQL text, for every ``.sql`` file in this package."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
