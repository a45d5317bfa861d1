"""The ready-made queries by name: the public functions of each package's ``queries`` module."""

from __future__ import annotations

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

PACKAGES = ("plans", "sources", "matching", "reports", "graph", "learning", "streaming")

# Takes a session and a data folder.
Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    modules = [import_module(f"peermatch.{package}.queries") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
