"""Exact quantiles without a global sort.

Spark's exact ``percentile`` and ``median`` collect all distinct values of a group in one task. This module
uses two passes instead: the first builds a fine-grained histogram to locate the bucket containing each target
rank, and the second ranks only the distinct values in that bucket.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, expr, posexplode, struct

from patronage.functions.columns import alias_columns

# Log-scale buckets, each 0.1% wide: a few thousand cover monetary amounts, 1.5 million cover all doubles.
_BUCKETS_PER_LOG_UNIT = 1024
_PARTS_PER_BUCKET = 2**16


class Quantile(NamedTuple):
    """The mean of a column's sorted values at ``floor((n - 1) * fraction + offset)`` for each offset in ``nudges``."""

    column: str
    fraction: float
    nudges: tuple[float, ...]


def nearest_rank(column: str, fraction: float) -> Quantile:
    """Define a quantile that takes the nearest value without interpolating, e.g. 3 for 1, 2, 3, 4 at 0.8."""
    return Quantile(column, float(fraction), (0.5,))


def median(column: str) -> Quantile:
    """Define the median: the middle value, or the mean of the two middle values."""
    return Quantile(column, 0.5, (0.0, 0.5))


def exact_quantiles(
    df: DataFrame,
    quantiles: Mapping[str, Quantile],
    group_by: Sequence[str] = (),
    *,
    weight: str | None = None,
    refine: bool = False,
) -> DataFrame:
    """Compute ``quantiles`` as doubles, ignoring nulls. Returns one row per group that has a non-null value.

    Without ``group_by`` there is always one row. ``df`` is scanned twice, so it should be materialized or
    checkpointed. One row per group and quantile is broadcast, so group by low-cardinality columns such as
    country or month. ``weight`` names an optional frequency weight column. For continuous values that, unlike
    cents or counts, may all be distinct, ``refine`` subdivides the target bucket before ranking.
    """
    columns = list(dict.fromkeys(quantile.column for quantile in quantiles.values()))
    measures = array(*(col(name).cast("double") for name in columns))
    values = (
        df.select(
            *group_by,
            expr(f"{weight or 1} AS weight"),
            posexplode(measures).alias("measure", "value"),
        )
        .filter("value IS NOT NULL")
        .withColumn("bucket", _bucket(_BUCKETS_PER_LOG_UNIT))
    )
    targets_sql = ", ".join(
        f"({quantile_id}, {columns.index(quantile.column)}, {quantile.fraction!r}D, {offset!r}D)"
        for quantile_id, quantile in enumerate(quantiles.values())
        for offset in quantile.nudges
    )
    # A struct join key makes the join null-safe for the grouping columns.
    join_key = struct(*group_by, "measure", "bucket").alias("key")

    cumulative_window = Window.partitionBy(*group_by, "measure").orderBy("bucket")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    target_buckets = (
        values.groupBy(*group_by, "measure", "bucket")
        .agg(F.sum("weight").alias("count"))
        .withColumns(
            {
                "through": F.sum("count").over(cumulative_window),
                "total": F.sum("count").over(total_window),
            }
        )
        .selectExpr(
            "*",
            f"inline(array({targets_sql})) AS (number, of_measure, fraction, nudge)",
        )
        .withColumn(
            "index", expr("floor((total - 1) * fraction + nudge) - (through - count)")
        )
        .filter("measure = of_measure AND index >= 0 AND index < count")
        .select(join_key, struct(*group_by, "number", "nudge").alias("target"), "index")
    )
    candidates = values.select(join_key, "value", "weight").join(
        broadcast(target_buckets), "key"
    )
    if refine:
        candidates = candidates.withColumn(
            "part", _bucket(_BUCKETS_PER_LOG_UNIT * _PARTS_PER_BUCKET)
        )
        candidates = candidates.drop("index").join(
            broadcast(_locate_target_indexes(candidates, "part")), ["target", "part"]
        )
    target_values = _locate_target_indexes(candidates, "value").select(
        "target.*", "value"
    )
    aggregates = {
        name: expr(f"avg(value) FILTER (WHERE number = {quantile_id})")
        for quantile_id, name in enumerate(quantiles)
    }
    return target_values.groupBy(*group_by).agg(*alias_columns(aggregates))


def _bucket(buckets_per_log_unit: int) -> Column:
    return expr(f"rint(signum(value) * log1p(abs(value)) * {buckets_per_log_unit})")


def _locate_target_indexes(candidates: DataFrame, bucket_col: str) -> DataFrame:
    """For each target, return the ``bucket_col`` value containing its ``index`` and the index within that bucket."""
    return (
        candidates.groupBy("target", "index", bucket_col)
        .agg(F.sum("weight").alias("count"))
        .withColumn(
            "through",
            F.sum("count").over(Window.partitionBy("target").orderBy(bucket_col)),
        )
        .filter("index >= through - count AND index < through")
        .selectExpr("target", bucket_col, "index - (through - count) AS index")
    )
