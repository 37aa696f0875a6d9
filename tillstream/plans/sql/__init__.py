"""Reference implementations of the queries in DuckDB SQL, run against the archive tables."""

from __future__ import annotations

from importlib.resources import files

_SHARED_SQL_NAME = "decoded_hubs"


def names() -> list[str]:
    sql_names = (
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )
    return sorted(name for name in sql_names if name != _SHARED_SQL_NAME)


def load_statement(name: str) -> str:
    return with_shared_definitions(_read_sql_file(name))


def with_shared_definitions(query: str) -> str:
    """Prepend the shared decoded hub definitions to ``query`` to form a complete statement."""
    return f"{_read_sql_file(_SHARED_SQL_NAME)}\nSELECT * FROM (\n{query})"


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text("utf-8")
