"""Plain-SQL statements of what the jobs return, one file per job, written
for DuckDB over the input tables registered as views under their names.
They are independent checks of the Spark plans."""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL text of one job."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    """Names of the jobs that have a SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
