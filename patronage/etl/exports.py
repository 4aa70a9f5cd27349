"""Strict loading of raw CSV exports: every record is validated before any is used."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit
from pyspark.sql.types import StructType

from patronage.etl.cleaning import unparseable_time
from patronage.sources.csv_files import load_csv
from patronage.sources.schemas import RAW_CUSTOMERS, RAW_TRANSACTIONS


def load_customers(
    spark: SparkSession, path: str, order_column: str = "row_no"
) -> DataFrame:
    """Load a customer export as typed, uncleaned records. ``path`` is a file, directory or glob pattern.

    Adds ``order_column``, which numbers the records by file name, then by position in the file.

    Raises:
        MalformedInput: On a malformed header, record, number or date, even in a row that cleaning would drop.
    """
    return _load_export(spark, path, RAW_CUSTOMERS, order_column)


def load_transactions(
    spark: SparkSession, path: str, order_column: str = "row_no"
) -> DataFrame:
    """Load a transaction export as typed, uncleaned records, numbered and validated as in ``load_customers``."""
    return _load_export(spark, path, RAW_TRANSACTIONS, order_column)


def _load_export(
    spark: SparkSession, path: str, schema: StructType, order_column: str
) -> DataFrame:
    time_parse_error = concat(lit("malformed date or time: "), unparseable_time(schema))
    return load_csv(spark, path, schema, order_column, [time_parse_error])
