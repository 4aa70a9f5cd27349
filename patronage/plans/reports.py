"""Helpers for publishing reports to a job's output directory."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType

from patronage.session import run_concurrently

log = logging.getLogger(__name__)

# Limits log output only; the written report is never truncated.
_MAX_LOGGED_ROWS = 20


def publish_report(report: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Overwrite ``reports/<name>`` with the report as JSON Lines, log its non-array columns and read it back."""
    path = f"{output_dir}/reports/{name}"
    report.write.json(path, mode="overwrite", ignoreNullFields=False)
    published = report.sparkSession.read.schema(report.schema).json(path)
    if log.isEnabledFor(logging.INFO):
        non_array_cols = [
            field.name
            for field in report.schema
            if not isinstance(field.dataType, ArrayType)
        ]
        for row in published.select(non_array_cols).take(_MAX_LOGGED_ROWS):
            log.info(
                "%s %s", name, json.dumps(row.asDict(), default=str, ensure_ascii=False)
            )
    return published


def publish_reports(
    spark: SparkSession, output_dir: str, **reports: Callable[[], DataFrame]
) -> dict[str, DataFrame]:
    """Build and publish reports concurrently, and return the published DataFrames keyed by name."""

    def publish(name: str) -> DataFrame:
        return publish_report(reports[name](), output_dir, name)

    return dict(
        zip(
            reports,
            run_concurrently(spark, *(partial(publish, name) for name in reports)),
        )
    )
