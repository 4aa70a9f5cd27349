"""Intermediate results, kept in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A result that several branches of a job read is computed once and put there, never on an executor's own
disk, so it survives the loss of any executor.
"""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import lit

from patronage.functions.columns import alias_columns
from patronage.session import with_one_file_per_task
from patronage.sources.filesystem import TemporaryFolder

# Parquet options that roughly halve a large table. Spark then underestimates its size, so avoid them for lookups.
COMPACT_WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

# Row groups are not splittable, and a compact one at the default 128 MB has too many rows for a task to sort in memory.
_COMPACT_STAGE_OPTIONS = {
    **COMPACT_WRITE_OPTIONS,
    "parquet.block.size": str(16 * 2**20),
}

_scratch_scope: ContextVar[ExitStack | None] = ContextVar(
    "short_lived_scratch", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting it on the context if needed. Only local mode has a default."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="patronage-")
    current_folder = context.getCheckpointDir()
    if current_folder is None or urlparse(folder).path.strip("/") not in current_folder:
        context.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder in shared storage, deleted when the application or ``short_lived_scratch`` exits."""
    folder = TemporaryFolder(spark, get_checkpoint_folder(spark), prefix)
    if scope := _scratch_scope.get():
        scope.callback(folder.remove)
    return folder.path


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete the scratch folders created in this context on exit, so that they do not accumulate in a long run."""
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly materialize ``rows`` and truncate their lineage. Best when every consumer reads most of the columns.

    Spark checkpoints cannot be deleted on demand, so inside ``short_lived_scratch`` the rows are staged instead.
    """
    if _scratch_scope.get():
        return stage(rows)
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(
    rows: DataFrame, divided_by: Sequence[str] = (), *, compact: bool = False
) -> DataFrame:
    """Eagerly materialize ``rows`` as Parquet, enabling column pruning and accurate size estimates for joins.

    ``compact`` files are highly compressed, so each task reads at most one of them.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'stage')}/rows"
    rows.write.options(**(_COMPACT_STAGE_OPTIONS if compact else {})).parquet(
        path, partitionBy=list(divided_by) or None
    )
    staged_df = spark.read.schema(rows.schema).parquet(path)
    if not compact:
        return staged_df
    # The empty left side binds the result to the caller's session; the other session only controls file splitting.
    return staged_df.limit(0).union(
        with_one_file_per_task(spark).read.schema(rows.schema).parquet(path)
    )


def stage_with_metrics(
    rows: DataFrame,
    divided_by: Sequence[str] = (),
    *,
    compact: bool = False,
    **aggregates: Column,
) -> tuple[DataFrame, dict[str, object]]:
    """Like ``stage``, but also compute ``aggregates`` as observed metrics during the write, avoiding an extra scan."""
    observation = Observation()
    return (
        stage(
            rows.observe(observation, *alias_columns(aggregates)),
            divided_by,
            compact=compact,
        ),
        observation.get,
    )


def stage_with_totals(
    rows: DataFrame,
    divided_by: Sequence[str] = (),
    *,
    compact: bool = False,
    **aggregates: Column,
) -> tuple[DataFrame, DataFrame]:
    """Like ``stage_with_metrics``, but return the metrics as a one-row DataFrame. They must be numbers or strings."""
    staged_df, metrics = stage_with_metrics(
        rows, divided_by, compact=compact, **aggregates
    )
    totals = {
        name: lit(metrics[name]).cast(data_type)
        for name, data_type in staged_df.agg(*alias_columns(aggregates)).dtypes
    }
    return staged_df, rows.sparkSession.range(0, 1, numPartitions=1).select(
        *alias_columns(totals)
    )
