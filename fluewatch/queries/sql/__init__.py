"""Reference implementations of the queries in plain DuckDB SQL over the input tables.

The statements are written for clarity rather than speed, and the tests validate the Spark jobs against them.
A file's `-- uses:` directive lists the other files it depends on. An entry of the form `name = file` substitutes
another file for that dependency, which lets the same report SQL run over different readings.
"""

from importlib.resources import files

_SQL_DIR = files(__name__)
_USES_DIRECTIVE = "-- uses:"


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL statement."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Return a self-contained SELECT for the query, with dependencies inlined as CTEs. Timestamps are naive UTC."""
    ctes: dict[str, str] = {}

    def add_cte(alias: str, source: str) -> None:
        if alias in ctes:
            return
        query_file = _SQL_DIR / f"{source}.sql"
        sql = (
            query_file
            if query_file.is_file()
            else _SQL_DIR / "shared" / f"{source}.sql"
        ).read_text(encoding="utf-8")
        for line in sql.splitlines():
            for entry in (
                line.removeprefix(_USES_DIRECTIVE).split(",")
                if line.startswith(_USES_DIRECTIVE)
                else ()
            ):
                dependency, _, override = (
                    token.strip() for token in entry.partition("=")
                )
                add_cte(dependency, override or dependency)
        ctes[alias] = sql

    add_cte(name, name)
    return (
        "WITH "
        + ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
