"""Reference implementations of the jobs in plain DuckDB SQL, not designed to scale.

The statements in `sql/` read the input tables by name. A statement declares dependencies on other statements with
`-- uses: a, b` on its first line.
"""

from importlib.resources import files

_USES_PREFIX = "-- uses:"


def has_statement(name: str) -> bool:
    """Return whether the job has a reference SQL statement."""
    return _sql_path(name).is_file()


def build_statement(name: str) -> str:
    """Build a self-contained query that includes all its dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for cte_name, sql in _load_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _sql_path(name: str):
    return files(__package__) / "sql" / f"{name}.sql"


def _load_with_dependencies(name: str) -> dict[str, str]:
    sql = _sql_path(name).read_text(encoding="utf-8")
    statements = {}
    if sql.startswith(_USES_PREFIX):
        for dependency in sql.splitlines()[0].removeprefix(_USES_PREFIX).split(","):
            statements |= _load_with_dependencies(dependency.strip())
    return statements | {name: sql}
