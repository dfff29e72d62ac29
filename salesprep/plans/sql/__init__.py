"""DuckDB statements that state what each order query returns.

They run over the six source tables registered as views under their own
names and serve as an independent check of the Spark plans: the tests
compare both results row for row. ``_shared.sql`` holds the common steps
(conformed feeds, unions, detail tables, summaries) as named subqueries.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the queries that have a DuckDB statement."""
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )


def duckdb_statement(name: str) -> str:
    """The complete DuckDB statement for query ``name``."""
    shared = "\n".join(
        line for line in _read("_shared").splitlines() if not line.startswith("--")
    )
    return f"WITH {shared}\nSELECT * FROM (\n{_read(name).strip().rstrip(';')}\n) AS result"
