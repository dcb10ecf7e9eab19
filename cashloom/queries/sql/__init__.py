"""DuckDB SQL reference implementations of the queries over the billing tables, used in tests.

Each query module has its own folder, and ``shared`` holds the steps used by multiple statements.
The statements favour readability over performance, use different techniques from the Spark code,
and assume the default business time. A ``-- with: a, b`` directive on a file's first line declares
the other statements that it depends on as CTEs.
"""

from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
_WITH_DIRECTIVE = "-- with:"


def build_statement(name: str) -> str:
    """Build the complete SQL for the named statement, including its dependencies as CTEs."""
    ctes: dict[str, str] = {}
    _collect_ctes(name, ctes)
    cte_sql = ",\n".join(
        f"{cte_name} AS (\n{body}\n)" for cte_name, body in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


def has_statement(name: str) -> bool:
    """Return whether the named SQL exists. Estimates, models and results with new ids have none."""
    return name in _SQL_FILES


def _collect_ctes(name: str, ctes: dict[str, str]) -> None:
    if name in ctes:
        return
    body = _SQL_FILES[name].read_text(encoding="utf-8").strip()
    if body.startswith(_WITH_DIRECTIVE):
        header, body = body.split("\n", 1)
        for dependency in header.removeprefix(_WITH_DIRECTIVE).split(","):
            _collect_ctes(dependency.strip(), ctes)
    ctes[name] = body
