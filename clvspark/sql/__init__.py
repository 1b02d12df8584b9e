"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<job>.sql`` file computes the job's result over views named after the
input tables. The tests compare the Spark jobs with these results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of the reference query for the named job."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the jobs that have a reference query."""
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
