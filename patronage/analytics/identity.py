"""Identity resolution: cluster accounts that are likely related based on shared email addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from patronage.etl.cleaning import get_valid_customers
from patronage.functions.numbers import to_cents, total_eur
from patronage.operators.components import connected_components
from patronage.operators.joins import join_lookup
from patronage.settings import DEFAULTS, Settings
from patronage.sources.scratch import stage


def identity_clusters(
    raw_customers: DataFrame, transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each customer's cluster of accounts linked transitively by shared emails, with its size and spend.

    All valid raw rows are used, since a later duplicate with a different email often provides the link. The
    cluster id is the lowest customer id in the cluster.
    """
    accounts = get_valid_customers(raw_customers, settings)
    components = connected_components(_build_email_edges(accounts)).withColumnRenamed(
        "node", "customer_id"
    )
    spend = transactions.groupBy("customer_id").agg(F.sum(to_cents()).alias("cents"))
    members = stage(
        accounts.select("customer_id")
        .distinct()
        .join(components, "customer_id", "left")
        .join(spend, "customer_id", "left")
        .withColumn("component", coalesce("component", "customer_id"))
    )
    clusters = members.groupBy("component").agg(
        F.min("customer_id").alias("cluster_id"),
        count("*").alias("cluster_size"),
        total_eur("cents").alias("cluster_spend_eur"),
    )
    return join_lookup(members, clusters, "component", spread_by="customer_id").drop(
        "component", "cents"
    )


def _build_email_edges(accounts: DataFrame) -> DataFrame:
    """Link accounts to one hub per email (a star graph), so placeholder addresses avoid a quadratic edge count."""
    account_emails = accounts.filter(col("email") != "").select("customer_id", "email")
    hubs = account_emails.groupBy("email").agg(
        F.min("customer_id").alias("hub"), F.max("customer_id").alias("last")
    )
    shared_emails = hubs.filter(col("hub") < col("last"))
    return join_lookup(
        account_emails, shared_emails, "email", spread_by="customer_id"
    ).select("customer_id", "hub")
