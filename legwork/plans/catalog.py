"""Catalog of the named queries and their reference SQL."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from legwork.plans import (
    dimensions,
    fleet,
    ingest,
    learning,
    legs,
    network,
    positions,
    quality,
    service,
    streams,
)

_SQL_DIR = files("legwork.plans") / "sql"


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    modules = (
        ingest,
        dimensions,
        quality,
        network,
        fleet,
        positions,
        legs,
        service,
        streams,
        learning,
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def resolve_sql_steps(name: str) -> dict[str, str]:
    """Return the SQL statements for `name` and its transitive `-- uses:` dependencies, dependencies first."""
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    steps = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            steps |= resolve_sql_steps(dependency)
    return steps | {name: sql}


def build_reference_sql(name: str) -> str:
    """Build a single DuckDB statement that reproduces the query's result from the input tables.

    Reference SQL documents a query and validates it on small datasets. It favours clarity over speed,
    for example by comparing all pairs where Spark uses a grid index.
    """
    ctes = ",\n".join(
        f"{step} AS MATERIALIZED (\n{sql})"
        for step, sql in resolve_sql_steps(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
