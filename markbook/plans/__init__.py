"""Report, analytics, data-quality, request-handling and model jobs.

Queries whose result plain SQL can state have that SQL (DuckDB dialect, over
the ten tables as views under their own names) in a ``<query>.sql`` file in
this folder; the test suite checks each query against it.
"""

from __future__ import annotations

from importlib import resources


def query_sql(name: str) -> str:
    """The SQL statement of what query ``name`` returns."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def queries_with_sql() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
