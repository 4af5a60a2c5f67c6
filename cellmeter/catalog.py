"""Discover the jobs and queries available to the CLI by scanning the package."""

import inspect
import pkgutil
from collections.abc import Callable, Iterator
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

_PACKAGES = (
    "billing",
    "calls",
    "customers",
    "feeds",
    "forex",
    "models",
    "plans",
    "streaming",
    "towers",
    "usage",
)


def jobs() -> dict[str, ModuleType]:
    """Return all modules with a ``Settings`` class and a ``run`` function, keyed by name."""
    return {
        module.__name__.rpartition(".")[2]: module
        for module in _iter_modules()
        if hasattr(module, "Settings") and hasattr(module, "run")
    }


def queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in ``queries`` modules, keyed by name."""
    return {
        name: function
        for module in _iter_modules()
        if module.__name__.endswith(".queries")
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _iter_modules() -> Iterator[ModuleType]:
    for name in _PACKAGES:
        package = import_module(f"cellmeter.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            yield import_module(module.name)
