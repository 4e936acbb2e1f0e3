"""Registry of the predefined queries and their reference SQL."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from linemill.plans import (
    links,
    models,
    posts,
    ranks,
    reports,
    streams,
    structure,
    titles,
    upkeep,
    visits,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    reports,
    upkeep,
    titles,
    links,
    ranks,
    structure,
    posts,
    visits,
    streams,
    models,
)

_SQL_DIR = resources.files(__package__) / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.*)\n", re.MULTILINE)


def queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def sql_definitions() -> dict[str, str]:
    """Return self-contained DuckDB SQL over the input tables for each query with a SQL file."""
    sql_files = {name: _SQL_DIR / f"{name}.sql" for name in queries()}
    return {
        name: expand_sql(file.read_text(encoding="utf-8"))
        for name, file in sql_files.items()
        if file.is_file()
    }


def expand_sql(sql: str) -> str:
    """Prepend the common table expressions (CTEs) that a statement depends on.

    The ``-- uses:`` line lists them by file name in ``sql/parts``. A statement that defines
    additional CTEs must start with a comma.
    """
    ctes: dict[str, str] = {}
    body = _collect_ctes(sql, ctes)
    return "WITH RECURSIVE\n" + ",\n".join(ctes.values()) + "\n" + body


def _collect_ctes(sql: str, ctes: dict[str, str]) -> str:
    """Add required CTEs to ``ctes`` in dependency order; return ``sql`` without ``-- uses:``."""
    for name in (
        name for line in _USES_PATTERN.findall(sql) for name in line.split(", ")
    ):
        if name not in ctes:
            cte_sql = (_SQL_DIR / "parts" / f"{name}.sql").read_text(encoding="utf-8")
            ctes[name] = _collect_ctes(cte_sql, ctes)
    return _USES_PATTERN.sub("", sql).strip()
