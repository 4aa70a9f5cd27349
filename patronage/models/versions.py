"""Model versioning, so that retraining never overwrites a model and scoring never reads a partially written one."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from patronage.sources.filesystem import create_text, list_names

_COMPLETION_MARKER = ".complete"


@contextmanager
def new_version(spark: SparkSession, model_path: str) -> Iterator[str]:
    """Yield an unused version path under ``model_path``, and commit it as the latest version if the block succeeds."""
    versions = [
        name.removesuffix(_COMPLETION_MARKER) for name in list_names(spark, model_path)
    ]
    path = f"{model_path}/{1 + max(map(int, filter(str.isdecimal, versions)), default=0):06d}"
    yield path
    create_text(spark, path + _COMPLETION_MARKER, "")


def get_latest_version_path(spark: SparkSession, model_path: str) -> str:
    """Return the path of the latest completed version under ``model_path``."""
    markers = [
        name
        for name in list_names(spark, model_path)
        if name.endswith(_COMPLETION_MARKER)
    ]
    if not markers:
        raise FileNotFoundError(f"No model has been trained at {model_path}.")
    return f"{model_path}/{markers[-1].removesuffix(_COMPLETION_MARKER)}"
