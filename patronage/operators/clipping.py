"""Sigma clipping: remove the values far from a group's mean, again and again until none is left to remove.

The work is done on a histogram of distinct values rather than on rows. Each pass runs across the cluster and
retires the groups that lose nothing. A group that goes on, but whose histogram fits a task, is finished there,
which saves a job for each of its remaining passes.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, sqrt, try_divide

from patronage.functions.numbers import ROUNDING_TOLERANCE, exceeds_with_tolerance
from patronage.operators.joins import join_lookup
from patronage.sources.scratch import checkpoint, stage

_RESULT_SCHEMA = "group string, passes bigint, kept bigint, mean double, deviation double, maximum double"


def clip_outliers(
    rows: DataFrame,
    group: Column,
    value: Column,
    z_limit: float,
    max_task_values: int = 1_000_000,
) -> DataFrame:
    """One row per text ``group`` that has a value, describing those within ``z_limit`` sample deviations.

    The columns are ``passes`` that removed something, ``kept``, ``removed``, ``mean``, ``deviation`` and
    ``maximum``. There is no limit on the number of passes.
    """

    def finish(histogram: pa.Table) -> pa.Table:
        return _clip_in_memory(histogram, z_limit)

    def beyond_limit(name: str) -> Column:
        return exceeds_with_tolerance(
            F.abs(col(name) - col("mean")), z_limit * col("deviation")
        ).eqNullSafe(True)

    histogram = checkpoint(
        rows.filter(value.isNotNull())
        .groupBy(group.alias("group"), value.alias("value"))
        .count()
    )
    remaining = histogram.withColumn("passes", lit(0).cast("bigint"))
    unsettled = beyond_limit("minimum") | beyond_limit("maximum")
    is_large = col("values") > max_task_values
    results = []
    while True:
        described = _summarize_histogram(remaining)
        results.append(described.filter(~unsettled).drop("values", "minimum"))

        limits = described.filter(unsettled).select(
            "group", "values", "mean", "deviation"
        )
        inside = join_lookup(remaining, limits, "group", spread_by="value").filter(
            ~beyond_limit("value")
        )
        inside = inside.select(
            *histogram.columns, (col("passes") + 1).alias("passes"), "values"
        )
        results.append(
            inside.filter(~is_large)
            .groupBy("group")
            .applyInArrow(finish, _RESULT_SCHEMA)
        )
        if limits.filter(is_large).isEmpty():
            break
        remaining = checkpoint(inside.filter(is_large).drop("values"))

    totals = histogram.groupBy("group").agg(F.sum("count").alias("total"))
    clipped = reduce(DataFrame.unionByName, results).join(totals, "group")
    return clipped.withColumn("removed", col("total") - col("kept")).drop("total")


def _summarize_histogram(histogram: DataFrame) -> DataFrame:
    means = stage(
        histogram.groupBy("group").agg(expr("sum(value * count) / sum(count) AS mean"))
    )
    scatter = F.sum(col("count") * F.pow(col("value") - col("mean"), 2))
    return stage(
        join_lookup(histogram, means, "group", spread_by="value")
        .groupBy("group", "passes", "mean")
        .agg(
            count("*").alias("values"),
            F.sum("count").alias("kept"),
            sqrt(try_divide(scatter, F.sum("count") - 1)).alias("deviation"),
            F.min("value").alias("minimum"),
            F.max("value").alias("maximum"),
        )
    )


def _clip_in_memory(histogram: pa.Table, z_limit: float) -> pa.Table:
    histogram = histogram.sort_by("value")
    values = histogram["value"].to_numpy()
    counts = histogram["count"].to_numpy()
    passes = histogram["passes"][0].as_py()
    with np.errstate(all="ignore"):
        while True:
            kept = counts.sum()
            mean = (values * counts).sum() / kept
            deviation = np.sqrt((counts * (values - mean) ** 2).sum() / (kept - 1))
            outside = np.abs(values - mean) > z_limit * deviation * (
                1 + ROUNDING_TOLERANCE
            )
            if not outside.any():
                break
            values, counts, passes = values[~outside], counts[~outside], passes + 1
    return pa.table(
        {
            "group": histogram["group"][:1],
            "passes": [passes],
            "kept": [kept],
            "mean": [mean],
            "deviation": pa.array([deviation if kept > 1 else None], pa.float64()),
            "maximum": [values[-1]],
        }
    )
