"""Preconfigured job runs over a directory of Parquet tables.

Every plan is a function of ``(spark, data_dir)``. It configures a job for those tables, runs it
and returns the job's output, read back from its targets.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]


def all_plans() -> dict[str, Plan]:
    """Return all plans in this package, keyed by name."""
    modules = [
        import_module(f"{__name__}.{info.name}")
        for info in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def get_plan_sql(plan: Plan) -> str | None:
    """Return the equivalent DuckDB query, if the plan's module defines ``<PLAN_NAME>_SQL``."""
    return getattr(inspect.getmodule(plan), f"{plan.__name__.upper()}_SQL", None)
