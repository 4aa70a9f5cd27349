"""Parquet table I/O. A data directory holds each input table as a file or folder called ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronage.sources.filesystem import is_file
from patronage.sources.schemas import INPUT_TABLES


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int = 256 * 2**30
) -> DataFrame:
    """Read an input table as a file stream, in micro-batches of about ``bytes_per_batch``."""
    # By default Spark skips files a week older than the newest, but late data must always be processed.
    options = {"maxBytesPerTrigger": bytes_per_batch, "maxFileAge": "99999d"}
    reader = spark.readStream.schema(INPUT_TABLES[name]).options(**options)
    path = f"{data_dir}/{name}.parquet"
    if is_file(spark, path):
        # The file stream source can only watch a directory.
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return reader.parquet(path)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_col: str) -> DataFrame:
    """Overwrite only the partitions present in ``df`` and return the full table."""
    writer = df.hint("rebalance", partition_col).write.partitionBy(partition_col)
    writer.option("partitionOverwriteMode", "dynamic").parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)
