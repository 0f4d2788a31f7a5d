"""Reference SQL definitions, used to validate query results against DuckDB.

Each ``sql/NAME.sql`` file is stored next to the code it describes and contains one SELECT. A
``-- uses: a, b`` line declares its dependencies: other SQL files that it references as tables.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parents[1].glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    return name in _find_sql_files()


def load_definition(name: str) -> str:
    """Load a query's SQL definition with its dependencies included."""
    return with_dependencies(_find_sql_files()[name].read_text(encoding="utf-8"))


def with_dependencies(statement: str) -> str:
    """Prepend the statement's transitive dependencies as common table expressions."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\w+", " ".join(_USES_PATTERN.findall(sql))):
            if name not in dependencies:
                dependency_sql = _find_sql_files()[name].read_text(encoding="utf-8")
                collect_dependencies(dependency_sql)
                dependencies[name] = dependency_sql

    collect_dependencies(statement)
    ctes = [
        f"{name} AS (\n{sql})"
        for name, sql in {**dependencies, "answer": statement}.items()
    ]
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM answer"
