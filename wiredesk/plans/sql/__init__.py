"""Reference SQL for the queries, written for DuckDB over views named after the tables."""

from importlib.resources import files


def load_statement(name: str) -> str:
    """Load the statement in ``<name>.sql`` and prepend the shared CTEs from ``common.sql``."""
    common, body = (
        files(__name__).joinpath(f"{stem}.sql").read_text("utf-8")
        for stem in ("common", name)
    )
    return f"{common}SELECT * FROM (\n{body})"
