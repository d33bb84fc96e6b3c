"""Reference SQL definitions of the jobs, in the DuckDB dialect.

They are written for clarity, not scale, and share no code with the Spark jobs; the tests compare the two. Each
expects views named `<table>_snapshot`, `<table>_later_snapshot` and `<table>_topic`.
"""

from __future__ import annotations

from importlib.resources import files


def list_sql_jobs(package: str) -> list[str]:
    """Return the names of the jobs in a package that have a SQL definition."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(package).joinpath("sql").iterdir()
    )


def load_sql_definition(package: str, job: str) -> str:
    """Load a job's query from its package's `sql` folder and prepend the shared CTEs."""
    return with_shared_ctes(_text(package, job))


def with_shared_ctes(query: str) -> str:
    """Prepend the CTEs for decoded messages and current rows from `decode_and_replay.sql` to a query."""
    return f"{_text('rowtide.operators', 'decode_and_replay')}SELECT * FROM (\n{query})"


def _text(package: str, name: str) -> str:
    return files(package).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
