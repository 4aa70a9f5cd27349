"""Window calculations that scale to large or skewed groups.

Spark sorts each window partition in a single task, which does not scale to an account with a third of all
purchases or to a global customer ranking. These operators produce the same results in three steps:

1. Hash-sampled rows serve as cut points that split large groups into slices of similar size. Rows tied
   with a cut point form their own slice, which needs no sorting and is salted across tasks.
2. A regular window function runs within each slice.
3. Aggregates over the group's other slices are joined in from a table with one row per slice.

The number of cut points, and therefore the size of both broadcast tables, is bounded by the session's shuffle
partition count and does not grow with the data.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lag,
    lit,
    min_by,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from patronage.functions.columns import alias_columns
from patronage.operators.search import with_search_position
from patronage.session import get_shuffle_partitions
from patronage.sources.scratch import stage

_CUTS_PER_PARTITION = 8
_MAX_CUTS = 2**16 - 1

# Window frames supported by ``with_running_sums``, mapped to their end bound relative to the current slice.
_FRAME_END_BOUNDS = {
    "earlier": -1,
    "to_date": Window.currentRow,
    "overall": Window.unboundedFollowing,
}


def with_previous(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add a ``previous`` struct with the ``order_by`` and ``carry`` columns of the group's preceding row.

    It is null for the first row of each group. ``order_by`` must be unique within a group.
    """
    entry = struct(*order_by, *carry)
    sliced = _assign_slices(df, group_by, order_by)
    windowed = sliced.withColumn(
        "_within", lag(entry).over(_slice_window(group_by).orderBy(*order_by))
    )
    joined = _with_cross_slice_aggregates(
        windowed, sliced, F.max, {"entry": entry}, ["earlier"]
    )
    return joined.select(
        *df.columns, coalesce("_within", "_earlier_entry").alias("previous")
    )


def with_running_max(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], column: str
) -> DataFrame:
    """Add ``highest``, the running maximum of ``column`` per group, including the current row and its ties."""
    sliced = _assign_slices(df, group_by, order_by)
    windowed = sliced.withColumn(
        "_within", F.max(column).over(_slice_window(group_by).orderBy(*order_by))
    )
    joined = _with_cross_slice_aggregates(
        windowed, sliced, F.max, {"max": col(column)}, ["earlier", "to_date"]
    )
    return joined.select(
        *df.columns,
        expr("if(_on_cut, _to_date_max, greatest(_earlier_max, _within)) AS highest"),
    )


def with_running_sums(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    values: Mapping[str, Column],
    frames: Sequence[str] = ("to_date",),
) -> DataFrame:
    """Add one struct per window frame in ``frames`` with the sums of ``values``, which should be integers.

    ``earlier`` covers the group's rows before the current row and its ties, ``to_date`` also includes those, and
    ``overall`` covers the entire group. Empty frames sum to 0. If ``group_by`` is empty, the table is one group.
    """
    sliced = _assign_slices(df, group_by, order_by)
    windowed = _sums_within_slices(sliced, group_by, order_by, values, frames)
    sum_templates = {
        "earlier": "nvl(_earlier_{0}, 0) + if(_on_cut, 0, nvl(earlier.{0}, 0))",
        "to_date": "if(_on_cut, nvl(_to_date_{0}, 0), nvl(_earlier_{0}, 0) + nvl(to_date.{0}, 0))",
        "overall": "coalesce(_overall_{0}, overall.{0}, 0)",
    }
    structs = {
        frame: struct(
            *(expr(f"{sum_templates[frame].format(name)} AS {name}") for name in values)
        )
        for frame in frames
    }
    joined = _with_cross_slice_aggregates(
        windowed, sliced, F.sum, values, sorted({"earlier", *frames})
    )
    return joined.select(*df.columns, *alias_columns(structs))


def _slice_window(group_by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*group_by, "_slice", "_spread")


def _sums_within_slices(
    sliced: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    values: Mapping[str, Column],
    frames: Sequence[str],
) -> DataFrame:
    window = _slice_window(group_by).orderBy(*order_by)
    start = Window.unboundedPreceding
    # A frame can exclude the current row's ties only with a single integer sort key. Other keys need a second window.
    has_integer_sort_key = [dict(sliced.dtypes)[name] for name in order_by] == [
        "bigint"
    ]
    frame_windows = {
        "earlier": (
            window.rangeBetween(start, -1)
            if has_integer_sort_key
            else window.rowsBetween(start, -1)
        ),
        "to_date": window,
        "overall": window.rowsBetween(start, Window.unboundedFollowing),
    }
    sums = {
        frame: struct(
            *(
                F.sum(value).over(frame_windows[frame]).alias(name)
                for name, value in values.items()
            )
        )
        for frame in frames
    }
    if "earlier" not in frames:
        return sliced.withColumns(sums)
    if has_integer_sort_key:
        # Nulls sort first and have no preceding rows, but Spark includes them in each other's range frames.
        return sliced.withColumns(
            {**sums, "earlier": when(col(order_by[0]).isNotNull(), sums["earlier"])}
        )
    sums_before_ties = min_by("earlier", "_number").over(
        window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    return sliced.withColumns(
        {**sums, "_number": row_number().over(window)}
    ).withColumn("earlier", sums_before_ties)


def _assign_slices(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``_group`` and a ``_slice`` id that increases with ``order_by`` and is null for unsplit groups."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    max_cuts = min(2 * _CUTS_PER_PARTITION * num_partitions - 1, _MAX_CUTS)
    row_hash = xxhash64(*df.columns)

    staged = stage(df if group_by else df.withColumn("_all", lit(0)))
    sample_interval = 2 * staged.count() // max_cuts + 1
    keyed = staged.withColumns(
        {
            "_group": struct(*(group_by or ["_all"])),
            "_place": struct(*order_by),
            "_lot": row_hash,
        }
    )
    cut_points = (
        keyed.filter(f"_lot % {sample_interval} = 0")
        .orderBy("_lot", "_group", "_place")
        .limit(max_cuts)
        .groupBy("_group")
        .agg(expr("sort_array(collect_list(DISTINCT _place)) AS _cuts"))
    )
    with_cut_points = keyed.drop("_lot").join(broadcast(cut_points), "_group", "left")
    return (
        with_search_position(with_cut_points, "_passed", "_cuts", "_place", max_cuts)
        .withColumn("_on_cut", expr("get(_cuts, _passed - 1) <=> _place"))
        .select(
            *df.columns,
            "_group",
            "_on_cut",
            expr(
                "CASE WHEN _cuts IS NOT NULL THEN 2 * _passed - int(_on_cut) END AS _slice"
            ),
            when(
                col("_on_cut"),
                pmod(F.hash(row_hash), _CUTS_PER_PARTITION * num_partitions),
            ).alias("_spread"),
        )
    )


def _with_cross_slice_aggregates(
    windowed: DataFrame,
    sliced: DataFrame,
    agg_func: Callable[[Column | str], Column],
    values: Mapping[str, Column],
    frames: Sequence[str],
) -> DataFrame:
    """Add ``_<frame>_<value>`` columns to ``windowed``, aggregating each value over the entire slices in each frame."""
    per_slice = sliced.dropna(subset="_slice").groupBy("_group", "_slice")
    per_slice = per_slice.agg(
        *(agg_func(value).alias(name) for name, value in values.items())
    )
    group_window = Window.partitionBy("_group").orderBy("_slice")
    frame_windows = {
        frame: group_window.rowsBetween(
            Window.unboundedPreceding, _FRAME_END_BOUNDS[frame]
        )
        for frame in frames
    }
    aggregates = {
        f"_{frame}_{name}": agg_func(name).over(window)
        for frame, window in frame_windows.items()
        for name in values
    }
    return windowed.join(
        broadcast(per_slice.select("_group", "_slice", *alias_columns(aggregates))),
        ["_group", "_slice"],
        "left",
    )
