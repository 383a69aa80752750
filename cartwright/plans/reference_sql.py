"""Reference SQL (DuckDB dialect) stating what each report returns, used to test the reports.

Each query has its own file in ``sql/``, named after the report; the SQL reads the retail tables
as views named after the tables.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    folder = resources.files("cartwright.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return (resources.files("cartwright.plans") / "sql" / f"{name}.sql").read_text()
