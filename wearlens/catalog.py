"""Discover this package's jobs and their SQL specifications by name."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame

from wearlens import plans, streaming


@cache
def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public ``(spark, data_dir) -> DataFrame`` functions in ``plans`` and ``streaming``, keyed by name."""
    jobs_by_name = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, member in vars(importlib.import_module(module.name)).items():
                if (
                    inspect.isfunction(member)
                    and member.__module__ == module.name
                    and _is_job(member)
                ):
                    jobs_by_name[name] = member
    return jobs_by_name


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    ]
    is_public = not function.__name__.startswith("_")
    return (
        is_public
        and required == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return a statement's transitive ``-- uses:`` dependencies in topological order."""
    uses_match = re.search(r"^-- uses: (.*)$", _load_sql_files()[name], re.MULTILINE)
    direct_deps = uses_match.group(1).split(", ") if uses_match else []
    return list(
        dict.fromkeys(
            cte for dep in direct_deps for cte in (*_resolve_dependencies(dep), dep)
        )
    )


def specification(name: str) -> str:
    """Build a DuckDB query over the input tables that returns the same rows as the named job."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_files()[cte]})"
        for cte in (*_resolve_dependencies(name), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def specifications() -> dict[str, str]:
    """Return the SQL specification of every job that has one, keyed by job name."""
    return {name: specification(name) for name in jobs() if name in _load_sql_files()}
