"""Registry of built-in queries by name: the public functions of each package's ``queries`` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from patronage.analytics import queries as analytics
from patronage.etl import queries as etl
from patronage.features import queries as features
from patronage.incremental import queries as incremental
from patronage.models import queries as models
from patronage.plans import queries as plans
from patronage.quality import queries as quality
from patronage.sketches import queries as sketches
from patronage.streaming import queries as streaming

# Each query takes a session and a data folder.
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        plans,
        etl,
        features,
        quality,
        analytics,
        incremental,
        streaming,
        sketches,
        models,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
