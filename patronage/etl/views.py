"""The two base views of a data directory's cleaned transactions, shared by the built-in queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronage.etl import cleaning, enrichment
from patronage.sources.tables import read_table


def load_enriched_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cleaned transactions with country, inferred currency and EUR amount, including orphans."""
    customers = cleaning.clean_customers(read_table(spark, data_dir, "raw_customers"))
    return enrichment.clean_and_enrich_transactions(
        read_table(spark, data_dir, "raw_transactions"), customers
    )


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the final transactions with ``customer_country``, so reports do not need a second join."""
    return load_enriched_transactions(spark, data_dir).filter(enrichment.has_customer())
