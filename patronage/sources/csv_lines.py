"""Parsing of CSV files loaded as a table with one row per record (``line_no``, ``file_name``, ``line_text``).

Each file has its own header and therefore its own column order. Records are parsed independently, so a malformed
record cannot corrupt adjacent ones and a large file can be parsed in parallel. Strict loading, the quarantine and
file-level validation all share this parser, so they agree on which records are valid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    broadcast,
    coalesce,
    col,
    get,
    lit,
    min_by,
    nvl,
    regexp_replace,
    size,
    transform,
    when,
)
from pyspark.sql.types import StructType

from patronage.functions.columns import alias_columns
from patronage.functions.csv_text import unquote_field, parse_numbers, split_fields
from patronage.operators.joins import fits_broadcast, join_lookup
from patronage.sources.csv_records import read_records
from patronage.sources.scratch import stage

LINE_COLUMNS = ("line_no", "file_name", "line_text")

# The column layouts of this many files take about 20 MB, regardless of Spark's size estimate.
_MAX_BROADCAST_FILES = 2**16


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read and stage the files under ``path`` as one row per record, keeping multiline quoted fields in one row."""
    return stage(read_records(spark, path).every, compact=True)


def file_headers(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return one row per file with the column ``names`` from its first record, or null if its quoting is invalid.

    ``header_ok`` is true if the header contains every column of ``schema`` and has no duplicate names.
    """
    first_lines = lines.groupBy("file_name").agg(
        F.min("line_no").alias("header_line_no"),
        min_by("line_text", "line_no").alias("header"),
    )
    fields = split_fields(regexp_replace("header", "\\A\ufeff", ""))
    headers = first_lines.withColumn(
        "names", transform(fields, lambda name: nvl(unquote_field(name), lit("")))
    )
    has_all_columns = size(array_except(lit(schema.names), "names")) == 0
    has_unique_names = size(array_distinct("names")) == size("names")
    return stage(
        headers.withColumn(
            "header_ok", col("names").isNotNull() & has_all_columns & has_unique_names
        ).drop("header")
    )


def parse_records(
    lines: DataFrame,
    headers: DataFrame,
    schema: StructType,
    optional_columns: Sequence[str] = (),
    *,
    non_finite: bool = False,
) -> DataFrame:
    """Parse each non-empty data record into its raw text, its values with numbers cast, and a ``fault`` error code.

    ``fault`` is null for a valid record. Otherwise it is the first of ``bad_header``, ``bad_quoting``,
    ``wrong_field_count`` and ``malformed_<column>`` that applies, and the parsed values are undefined. For
    ``malformed_<column>``, ``malformed_text`` holds the invalid value. The ``optional`` array holds the string values
    of ``optional_columns``, with null where a file lacks the column. ``non_finite`` is passed to ``parse_numbers``.
    """
    columns = [*schema.names, *optional_columns]
    positions = {
        f"place_{i}": (array_position("names", name) - 1).cast("int")
        for i, name in enumerate(columns)
    }
    layouts = headers.select(
        "file_name",
        "header_line_no",
        "header_ok",
        size("names").alias("width"),
        *alias_columns(positions),
    )
    aliases = [*schema.names, *(f"optional_{i}" for i in range(len(optional_columns)))]
    non_empty_lines = lines.filter(col("line_text") != "")
    if fits_broadcast(layouts) or headers.count() <= _MAX_BROADCAST_FILES:
        with_layout = non_empty_lines.join(broadcast(layouts), "file_name")
    else:
        with_layout = join_lookup(
            non_empty_lines, layouts, "file_name", spread_by="line_no"
        )
    records = (
        with_layout.filter(col("line_no") > col("header_line_no"))
        .withColumn("fields", split_fields(col("line_text")))
        .withColumns(
            {
                alias: get("fields", position)
                for alias, position in zip(aliases, positions)
            }
        )
        .withColumns({alias: unquote_field(col(alias)) for alias in aliases})
    )
    number_exprs = parse_numbers(schema, non_finite=non_finite)
    # Project the numbers as columns to parse them once. Inline expressions would be re-evaluated in each branch below.
    records = records.withColumns(
        {f"number_{name}": number for name, number in number_exprs.items()}
    )
    numbers = {name: col(f"number_{name}") for name in number_exprs}
    malformed = {
        name: when((col(name) != "") & number.isNull(), col(name))
        for name, number in numbers.items()
    }
    error = (
        when(~col("header_ok"), "bad_header")
        .when(col("fields").isNull(), "bad_quoting")
        .when(size("fields") != col("width"), "wrong_field_count")
    )
    for name, text in malformed.items():
        error = error.when(text.isNotNull(), f"malformed_{name}")
    results = {
        "optional": array(*aliases[len(schema) :]).cast("array<string>"),
        "fault": error,
        "malformed_text": coalesce(*malformed.values(), lit(None).cast("string")),
    }
    return records.withColumns(numbers | results).select(
        *LINE_COLUMNS, *schema.names, *results
    )
