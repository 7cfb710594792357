"""Independent reference implementations of each query in DuckDB SQL over the raw tables.

Tests compare the Spark results with these statements. SQL files support two header directives:
``-- uses: a, b`` declares the statements a file depends on, and ``-- raw_orders: c`` makes the
file and its dependencies read from statement ``c`` instead of the exported orders.
"""

from importlib import resources


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    files = (entry.name for entry in resources.files(__name__).iterdir())
    return sorted(file.removesuffix(".sql") for file in files if file.endswith(".sql"))


def build_statement(name: str) -> str:
    """Build a runnable SQL statement with all of its dependencies inlined as CTEs."""
    ctes = {
        "raw_orders": build_statement(source)
        for source in _parse_header(name, "raw_orders")
    }
    ctes |= _resolve_dependencies(name) | {name: _read_sql(name)}
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}\n"


def _resolve_dependencies(name: str) -> dict[str, str]:
    ctes = {}
    for dependency in _parse_header(name, "uses"):
        if _parse_header(dependency, "raw_orders"):
            ctes[dependency] = build_statement(dependency)
        else:
            ctes |= _resolve_dependencies(dependency) | {
                dependency: _read_sql(dependency)
            }
    return ctes


def _parse_header(name: str, key: str) -> list[str]:
    prefix = f"-- {key}: "
    lines = (line for line in _read_sql(name).splitlines() if line.startswith(prefix))
    return [entry for line in lines for entry in line.removeprefix(prefix).split(", ")]


def _read_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
