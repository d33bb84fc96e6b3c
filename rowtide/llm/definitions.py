"""Reference SQL definitions of some of the queries, in the DuckDB dialect, over views named after the tables."""

from importlib.resources import files


def load_sql_definition(query_name: str) -> str:
    return (
        files(__package__)
        .joinpath("sql", f"{query_name}.sql")
        .read_text(encoding="utf-8")
    )
