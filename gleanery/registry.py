"""Query discovery and lookup by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

from gleanery import plans, streaming

Query = Callable[..., DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return all queries in the ``plans`` and ``streaming`` packages, keyed by name."""
    queries = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            if module.name.endswith(".queries"):
                queries |= get_module_queries(import_module(module.name))
    return queries


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``module``, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_equivalent_sql(query: Query) -> str | None:
    """Return the DuckDB SQL equivalent to ``query`` with its default parameters, or None if there is none."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return path.read_text("utf-8") if path.exists() else None
