"""Reference implementations of the queries in DuckDB SQL over the input tables.

The statements favour clarity over scalability, which makes them an independent check on the Spark jobs.
Each file declares its dependencies in a line ``-- uses: first, second``. An entry ``first as table``
shadows an input table with that result in all subsequent CTEs, and an entry ``(first)`` nests that statement
so that its CTEs stay in their own scope.
"""

from importlib.resources import files
from importlib.resources.abc import Traversable

_DEPENDENCY_PREFIX = "-- uses:"


def has_plain_sql(name: str) -> bool:
    """Return whether a query has reference SQL. Approximate queries and ML models have none."""
    return _get_sql_file(name).is_file()


def plain_sql(name: str) -> str:
    """Build a self-contained SQL statement for a query, with its dependencies inlined as CTEs."""
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_with_dependencies(name).items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"


def _get_sql_file(name: str) -> Traversable:
    return files(__package__) / "sql" / f"{name}.sql"


def _load_with_dependencies(name: str) -> dict[str, str]:
    sql = _get_sql_file(name).read_text(encoding="utf-8")
    deps = next(
        (
            line.removeprefix(_DEPENDENCY_PREFIX).split(",")
            for line in sql.splitlines()
            if line.startswith(_DEPENDENCY_PREFIX)
        ),
        [],
    )
    ctes: dict[str, str] = {}
    for entry in deps:
        dep, _, table = entry.strip().partition(" as ")
        ctes |= (
            {dep[1:-1]: plain_sql(dep[1:-1])}
            if dep.startswith("(")
            else _load_with_dependencies(dep)
        )
        if table:
            ctes[table] = f"SELECT * FROM {dep}"
    return ctes | {name: sql}
