"""Reference SQL (DuckDB dialect) stating what each query returns, for testing the jobs.

Each ``<query>.sql`` file reads the fleet tables as views named after them,
at the jobs' default parameters.
"""

from __future__ import annotations

from importlib import resources


def query_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file in this package."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return dict(sorted(out.items()))
