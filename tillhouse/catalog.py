"""Registry of built-in queries by name. Each takes a SparkSession and a data directory."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "tillhouse.plans.bronze",
    "tillhouse.plans.silver",
    "tillhouse.plans.gold",
    "tillhouse.plans.runs",
    "tillhouse.reports",
    "tillhouse.monitoring",
    "tillhouse.streaming",
    "tillhouse.models",
)


def get_package_queries(package: str) -> dict[str, Query]:
    """Return the public functions defined in a package's ``queries`` module, keyed by name."""
    module = import_module(f"{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_queries() -> dict[str, Query]:
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }
