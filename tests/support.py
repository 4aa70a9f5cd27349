"""Shared test helpers."""

from __future__ import annotations

import math
import statistics
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patronage.sql_definitions import render_definition


def frame(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a small DataFrame through Arrow so that Spark has size statistics for it."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table, schema)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def run_sql_definition(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL definition against the tables in ``data_dir``."""
    return run_sql(render_definition(name), data_dir)


def collect_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return _sort_rows(zip(*(column.to_pylist() for column in _as_arrow(table).columns)))


def assert_rows(actual: DataFrame | pa.Table, expected: list[tuple]) -> None:
    """Assert that the rows match in any order, with a float tolerance for differences in summation order."""
    actual = _as_arrow(actual)
    assert actual.num_rows == len(expected)
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), _sort_rows(expected)
    ):
        mismatches = [
            name
            for name, *pair in zip(
                actual.column_names, actual_row, expected_row, strict=True
            )
            if not _values_match(*pair)
        ]
        assert not mismatches, f"{mismatches} differ:\n{actual_row}\n{expected_row}"


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that the column names match, then compare the rows with ``assert_rows``."""
    actual = _as_arrow(actual)
    expected = _as_arrow(expected)
    assert actual.column_names == expected.column_names
    assert_rows(actual, collect_sorted_rows(expected))


def get_physical_plan(rows: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as plan:
        rows.explain("formatted")
    return plan.getvalue()


@contextmanager
def traffic(spark: SparkSession) -> Iterator[Counter]:
    """Collect stage metrics for the jobs run in the block. The yielded counter is populated on exit.

    ``shuffled_rows`` and ``written_rows`` are summed over all stages; ``result_bytes`` is the maximum of any stage.
    """
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, sc.statusTracker().getJobIdsForGroup(job_group)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if sc.statusTracker().getStageInfo(stage_id):
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics["shuffled_rows"] += stage.shuffleWriteRecords()
            metrics["written_rows"] += stage.outputRecords()
            metrics["result_bytes"] = max(metrics["result_bytes"], stage.resultSize())


def prefetch_results(
    request: pytest.FixtureRequest, compute: Callable[..., object]
) -> Callable[..., object]:
    """Submit ``compute`` with the parameters of each selected test that uses the calling module-scoped fixture.

    Cases run concurrently because one small job leaves most cores idle. Return a function that looks up a
    case's result by its parameters.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    request.addfinalizer(lambda: pool.shutdown(cancel_futures=True))
    futures = [pool.submit(compute, **case) for case in cases]
    return lambda **case: futures[cases.index(case)].result()


def fail_after(step: Callable[..., object]) -> Callable[..., None]:
    """Wrap a job step so that it raises after completing its writes, simulating an application crash."""

    def failing_step(*args: object) -> None:
        step(*args)
        raise ConnectionError

    return failing_step


def reference_sigma_clip(values: list[int]) -> tuple:
    """Apply iterative three-sigma clipping in exact arithmetic.

    Return the iteration, retained and removed counts, then the mean, standard deviation and maximum of the
    retained values.
    """
    retained, iterations = values, 0
    while True:
        count, total, sum_squares = (
            len(retained),
            sum(retained),
            sum(value * value for value in retained),
        )
        threshold = 9 * count * (count * sum_squares - total**2)
        inliers = [
            value
            for value in retained
            if (count * value - total) ** 2 * (count - 1) <= threshold
        ]
        if len(inliers) == count:
            stddev = statistics.stdev(retained) if count > 1 else None
            return (
                iterations,
                count,
                len(values) - count,
                total / count,
                stddev,
                float(max(retained)),
            )
        retained, iterations = inliers, iterations + 1


def _as_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    # Floats come last in the sort key so that rounding errors do not affect the order.
    return sorted(
        rows,
        key=lambda row: (
            repr([value for value in row if not isinstance(value, float)]),
            repr(row),
        ),
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right
