"""Customer and transaction analytics on Apache Spark.

The names exported here cover the main pipeline from raw exports to the customer feature table. The
subpackages hold the reports, incremental loads, streams and models that build on it.
"""

import sys

from pyspark import cloudpickle

from patronage.etl.cleaning import clean_customers, clean_transactions
from patronage.etl.enrichment import (
    add_amount_in_eur,
    final_transactions,
    infer_currency,
    remove_orphans,
)
from patronage.etl.exports import load_customers, load_transactions
from patronage.features.flags import add_customer_flags
from patronage.features.rfm import rfm_features
from patronage.features.table import (
    customer_features,
    enrich_with_customers,
    feature_summary,
)
from patronage.plans.cleaning_job import run_cleaning
from patronage.plans.end_to_end import run_all, run_with_quarantine
from patronage.plans.feature_job import run_features, run_features_from_files
from patronage.quality.profiles import customer_profile, transaction_profile
from patronage.session import start_session
from patronage.settings import Settings
from patronage.sources.csv_lines import read_lines
from patronage.sources.csv_records import MalformedInput

# Pickle the NumPy helpers that run inside tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "MalformedInput",
    "Settings",
    "add_amount_in_eur",
    "add_customer_flags",
    "clean_customers",
    "clean_transactions",
    "customer_features",
    "customer_profile",
    "enrich_with_customers",
    "feature_summary",
    "final_transactions",
    "infer_currency",
    "load_customers",
    "load_transactions",
    "read_lines",
    "remove_orphans",
    "rfm_features",
    "run_all",
    "run_cleaning",
    "run_features",
    "run_features_from_files",
    "run_with_quarantine",
    "start_session",
    "transaction_profile",
]
