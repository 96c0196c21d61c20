"""Registry of all jobs and the SQL specs that define their expected results."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from comptoir.plans import (
    changes,
    customers,
    delivery,
    estimates,
    marts,
    payments,
    predictions,
    products,
    quality,
    revenue,
    streams,
    views,
    warehouse,
)

_JOB_MODULES = (
    *(warehouse, marts, views, quality),
    *(revenue, delivery, products, payments, customers),
    *(changes, streams, estimates, predictions),
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

_SQL_FOLDER = files(__package__) / "sql"
_USES_PATTERN = re.compile(r"^-- Uses: (.+)$", re.MULTILINE)


def list_jobs_with_sql_spec() -> list[str]:
    """Return the names of the jobs that have a SQL spec."""
    return [name for name in JOBS if (_SQL_FOLDER / f"{name}.sql").is_file()]


def load_sql_spec(job_name: str) -> str:
    """Return a single DuckDB query over the raw tables that produces the job's result with default options."""
    return prepend_sql_dependencies(_read_sql_file(job_name))


def prepend_sql_dependencies(sql: str) -> str:
    """Prepend the SQL files listed in ``-- Uses:`` lines as CTEs, including transitive dependencies."""
    ctes: dict[str, str] = {}

    def collect_dependencies(query: str) -> None:
        for name in (
            name for line in _USES_PATTERN.findall(query) for name in line.split(", ")
        ):
            if name not in ctes:
                collect_dependencies(_read_sql_file(name))
                ctes[name] = f"{name} AS (\n{_read_sql_file(name)})"

    collect_dependencies(sql)
    return (
        "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{sql})"
        if ctes
        else sql
    )


def _read_sql_file(name: str) -> str:
    return (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
