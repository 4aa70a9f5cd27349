"""CSV files with headers: a sink, a typed source, and a validating source for raw exports.

Values round-trip unchanged: nulls stay distinct from empty strings, and whitespace, commas, quotes, backslashes
and line breaks are preserved. Columns are resolved by name from each file's header, which is read on the executors.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    format_string,
    from_json,
    get,
    lit,
    regexp_replace,
    spark_partition_id,
    struct,
    substring,
    when,
)
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from patronage.functions.columns import verbatim
from patronage.operators.joins import fits_broadcast
from patronage.operators.ranges import repartition_by_range
from patronage.sources.csv_lines import file_headers, parse_records
from patronage.sources.csv_records import MalformedInput, read_records
from patronage.sources.filesystem import (
    create_text,
    is_file,
    list_names,
    read_text,
    rename_files,
)
from patronage.sources.scratch import stage_with_metrics

_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    # Keeps each file small enough for one task to read back.
    "maxRecordsPerFile": 2_000_000,
}

_READ_BACK_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
    "unescapedQuoteHandling": "RAISE_ERROR",
    # By default Spark reads "" as null. A sentinel of Unicode non-characters preserves empty strings.
    "nullValue": "\ufdd0null\ufdd0",
}

# Sidecar file in which ``write_csv`` lists the columns once a write completes. Spark's readers ignore it.
_COLUMNS_FILE = "_columns.json"

_FAULTS_SHOWN, _CHARACTERS_SHOWN = 5, 200


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the folder ``path`` with CSV files with headers. Sorted rows stay sorted in file-name order."""
    _write_files(df, path)
    _mark_finished(df, path)


def write_sorted(
    df: DataFrame,
    path: str,
    order_by: Sequence[str],
    drop_columns: Sequence[str] = (),
    compression: str | None = None,
) -> None:
    """Write a materialized table like ``write_csv``, sorted by ``order_by`` and excluding ``drop_columns``.

    If the partitions cover non-overlapping ranges of a single integer key, each is sorted locally with no shuffle.
    This is the case for a range-partitioned table read through ``with_one_file_per_task``.
    """
    if fits_broadcast(df) or not _try_write_ranges(
        df, path, order_by, drop_columns, compression
    ):
        _write_files(
            repartition_by_range(df, order_by, df)
            .sortWithinPartitions(*order_by)
            .drop(*drop_columns),
            path,
            compression,
        )
    _mark_finished(df.drop(*drop_columns), path)


def write_export(
    df: DataFrame, path: str, order_by: Sequence[str], compression: str | None = None
) -> None:
    """Write a table as CSV files sorted by the ``order_by`` columns, which are omitted from the output."""
    write_sorted(df, path, order_by, order_by, compression)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read cleaned CSV files, returning the columns of ``schema`` followed by any extra columns as strings.

    A folder written by ``write_csv`` needs no validation and is read directly. Other files are loaded and
    validated by ``load_csv``, which raises if a value cannot be cast to its declared type.
    """
    if is_file(spark, f"{path}/{_COLUMNS_FILE}"):
        types = {field.name: field.dataType for field in schema}
        names = json.loads(read_text(spark, f"{path}/{_COLUMNS_FILE}"))
        _check_header(path, names, schema)
        file_schema = StructType(
            [StructField(name, types.get(name, StringType())) for name in names]
        )
        return declared_first(
            spark.read.options(**_READ_BACK_OPTIONS).csv(path, file_schema), schema
        )

    fields_to_cast = [
        field
        for field in schema
        if field.dataType not in (StringType(), LongType(), DoubleType())
    ]
    casts = {
        field.name: col(field.name).try_cast(field.dataType) for field in fields_to_cast
    }
    checks = [
        when(cast.isNull(), concat(lit(f"malformed {name}: "), name))
        for name, cast in casts.items()
    ]
    return (
        load_csv(spark, path, schema, "_line_no", checks)
        .withColumns(casts)
        .drop("_line_no")
    )


def load_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    order_column: str,
    checks: Sequence[Column],
) -> DataFrame:
    """Validate and stage every record, parsing the numeric columns.

    The result has the columns of ``schema``, any extra columns, and ``order_column``, which increases by file name
    and then by position in the file. Each of ``checks`` is an additional row-level validation that evaluates to an
    error message or null.

    Raises:
        MalformedInput: On a bad header, a misplaced quote, a wrong number of fields, or a malformed value.
    """
    lines, header_candidates = read_records(spark, path)
    headers = file_headers(header_candidates, schema)
    extra_columns = _get_extra_columns(headers, schema)
    if order_column.lower() in map(str.lower, [*schema.names, *extra_columns]):
        raise MalformedInput(
            f"{path} already has a column {order_column}; choose another order_column."
        )

    records = parse_records(lines, headers, schema, extra_columns, non_finite=True)
    # Stage the result so that the text is parsed only once and later scans can prune columns.
    staged_df, metrics = stage_with_metrics(
        records.select(
            *schema.names,
            *(
                get("optional", i).alias(f"other_{i}")
                for i in range(len(extra_columns))
            ),
            "line_no",
            _error_message(checks).alias("complaint"),
        ),
        compact=True,
        faulty=count("complaint"),
    )
    if metrics["faulty"]:
        examples = (
            staged_df.dropna(subset="complaint")
            .orderBy("line_no")
            .select("complaint")
            .take(_FAULTS_SHOWN)
        )
        details = "".join(f"\n  {message!r}" for (message,) in examples)
        raise MalformedInput(
            f"{path} has {metrics['faulty']} malformed record(s), such as:{details}"
        )
    return staged_df.drop("complaint").toDF(*schema.names, *extra_columns, order_column)


def declared_first(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in schema order, followed by any extra columns."""
    extra_columns = [name for name in df.columns if name not in schema.names]
    return df.select(*schema.names, *map(verbatim, extra_columns))


def _write_files(df: DataFrame, path: str, compression: str | None = None) -> None:
    df.write.options(**_WRITE_OPTIONS).csv(
        path, mode="overwrite", compression=compression
    )


def _mark_finished(df: DataFrame, path: str) -> None:
    create_text(df.sparkSession, f"{path}/{_COLUMNS_FILE}", json.dumps(df.columns))


def _try_write_ranges(
    df: DataFrame,
    path: str,
    order_by: Sequence[str],
    drop_columns: Sequence[str],
    compression: str | None,
) -> bool:
    """Try to write globally sorted output by sorting within partitions and renaming the files in key order.

    Returns whether it succeeded. Collects one row per partition to the driver.
    """
    if [dict(df.dtypes).get(name) for name in order_by] != ["bigint"]:
        return False
    key = col(order_by[0])
    partition_id = spark_partition_id()
    by_partition = df.select(key.alias("key"), partition_id.alias("task")).groupBy(
        "task"
    )
    ranges = by_partition.agg(
        expr("min(key) low"), expr("max(key) high"), expr("any(key IS NULL) nulls")
    ).collect()
    if not ranges or any(part.nulls for part in ranges):
        return False
    ranges.sort(key=lambda part: (part.low, part.high))
    if any(part.high > next_part.low for part, next_part in pairwise(ranges)):
        return False

    # Partitioning may differ between actions, so check each row against its partition's bounds during the write.
    bounds = {part.task: (part.low, part.high) for part in ranges}
    bounds_json = json.dumps([bounds.get(i) for i in range(max(bounds) + 1)])
    partition_bounds = get(
        from_json(lit(bounds_json), "array<array<bigint>>"), partition_id
    )
    sorted_df = df.sortWithinPartitions(key).select(
        struct("*").alias("row"), partition_bounds.alias("own")
    )
    in_range = col("row")[order_by[0]].between(col("own")[0], col("own")[1])
    out_of_range_count = count_if(~in_range.eqNullSafe(True))
    observation = Observation()
    _write_files(
        sorted_df.observe(observation, out_of_range_count.alias("strays"))
        .select("row.*")
        .drop(*drop_columns),
        path,
        compression,
    )
    if observation.get["strays"]:
        return False

    partition_ranks = {part.task: rank for rank, part in enumerate(ranges, 1)}
    matches = filter(
        None,
        (
            re.fullmatch(r"part-(\d+)(-.*)", name)
            for name in list_names(df.sparkSession, path)
        ),
    )
    renames = {
        match[0]: f"part-{partition_ranks.get(int(match[1]), 0):09d}{match[2]}"
        for match in matches
    }
    rename_files(df.sparkSession, path, renames)
    return True


def _get_extra_columns(headers: DataFrame, schema: StructType) -> list[str]:
    """Return the undeclared columns in order of appearance. Collects one row per distinct header, not per file."""
    layouts = sorted(
        headers.groupBy("names")
        .agg(F.min("file_name").alias("file"))
        .select("file", "names")
        .collect()
    )
    for file, names in layouts:
        _check_header(file, names, schema)
    extra_columns = list(
        dict.fromkeys(
            name for _, names in layouts for name in names if name not in schema.names
        )
    )
    if len({name.lower() for name in extra_columns}) < len(extra_columns):
        raise MalformedInput(
            f"The headers spell a column in different cases: {', '.join(extra_columns)}."
        )
    return extra_columns


def _check_header(file: str, names: Sequence[str] | None, schema: StructType) -> None:
    if names is None:
        raise MalformedInput(
            f"A quote in the header of {file} is misplaced or never closed."
        )
    if missing := [name for name in schema.names if name not in names]:
        raise MalformedInput(f"The header of {file} lacks {', '.join(missing)}.")
    if len({name.lower() for name in names}) < len(names):
        raise MalformedInput(f"The header of {file} repeats a name.")


def _error_message(checks: Sequence[Column]) -> Column:
    error = col("fault")
    file = col("file_name")
    record = substring("line_text", 1, _CHARACTERS_SHOWN)
    return (
        when(error.isNull(), concat(coalesce(*checks, lit(None)), lit(" in "), file))
        .when(
            error == "bad_quoting",
            format_string("A quote in %s is misplaced or unclosed: %s", file, record),
        )
        .when(
            error == "wrong_field_count",
            format_string("wrong number of fields: %s in %s", record, file),
        )
        .otherwise(
            format_string(
                "%s: %s in %s",
                regexp_replace(error, "^(.*?)_", "$1 "),
                "malformed_text",
                file,
            )
        )
    )
