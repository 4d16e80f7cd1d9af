"""Registry of built-in plans, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from mastwatch.plans import (
    counting,
    failures,
    ingest,
    learning,
    monitoring,
    results,
    routing,
    voltage,
    windows,
)

PLAN_MODULES = (
    counting,
    ingest,
    routing,
    windows,
    results,
    failures,
    voltage,
    monitoring,
    learning,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in PLAN_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
