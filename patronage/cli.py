"""Customer and transaction analytics on Apache Spark."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from patronage.catalog import QUERIES
from patronage.etl.cleaning import clean_customers
from patronage.etl.views import purchases
from patronage.incremental import aggregates, customer_changes, ledger
from patronage.incremental.loads import Load, apply_loads
from patronage.models.jobs import MODEL_JOBS
from patronage.plans.cleaning_job import run_cleaning
from patronage.plans.end_to_end import run_all, run_with_quarantine
from patronage.plans.feature_job import run_features_from_files
from patronage.session import start_session
from patronage.settings import DEFAULTS, Settings
from patronage.sources.csv_lines import read_lines
from patronage.sources.csv_records import MalformedInput
from patronage.sources.scratch import stage
from patronage.sources.store import Store
from patronage.sources.tables import read_table, stream_table
from patronage.streaming import customers, daily, onboarding, transactions
from patronage.streaming.runner import process_available, start_stream

log = logging.getLogger(__name__)

LOAD_JOBS = {
    "customers": ledger.merge_customers,
    "latest-customers": customer_changes.upsert_latest,
    "customer-history": customer_changes.update_history,
    "transactions": ledger.merge_transactions,
    "features": aggregates.refresh_features,
    "monthly-revenue": aggregates.restate_revenue,
}

STREAM_JOBS = {
    "transactions": transactions.update_transactions,
    "daily-revenue": daily.update_revenue,
    "features": customers.update_features,
    "churn-alerts": customers.update_alerts,
    "onboarding": onboarding.update_onboarding,
    "feed-quality": daily.update_feed_quality,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("patronage").setLevel(
        logging.WARNING if args.quiet else logging.INFO
    )
    try:
        settings = _resolve_settings(args)
    except (OSError, TypeError, ValueError) as error:
        parser.error(f"unusable settings: {error}")
    try:
        args.run(SparkSession.getActiveSession() or start_session(), args, settings)
    except (AnalysisException, FileNotFoundError, MalformedInput) as error:
        log.error("%s", error)
        return 1
    return 0


def _run(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    """Clean two CSV exports and build the customer feature table."""
    if args.quarantine:
        lines = [
            read_lines(spark, path) for path in (args.customers, args.transactions)
        ]
        run_with_quarantine(*lines, args.output_dir, settings)
    else:
        run_all(spark, args.customers, args.transactions, args.output_dir, settings)


def _clean(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    """Clean two CSV exports."""
    run_cleaning(spark, args.customers, args.transactions, args.output_dir, settings)


def _features(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> None:
    """Build the customer feature table from the output of an earlier cleaning run."""
    run_features_from_files(spark, args.cleaned_dir, args.output_dir, settings)


def _load(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    """Merge one named load of raw Parquet tables into a store, skipping it if already applied."""
    tables = [
        spark.read.parquet(path) for path in (args.customers, args.transactions) if path
    ]
    apply_loads(
        Store(spark, args.store),
        [Load.of(args.load_name, *tables)],
        LOAD_JOBS[args.job],
        settings,
    )


def _stream(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    """Stream the feeds in a data folder into a store, resuming from the last checkpoint."""
    stream = stream_table(spark, args.data_dir, "transaction_feed")
    update = STREAM_JOBS[args.job]
    if args.job == "onboarding":
        stream = onboarding.union_feeds(
            stream_table(spark, args.data_dir, "customer_feed"), stream
        )
    if args.job != "feed-quality":
        known_customers = stage(
            clean_customers(read_table(spark, args.data_dir, "raw_customers"), settings)
        )
        update = partial(update, customers=known_customers, settings=settings)
    if args.every:
        start_stream(
            stream, Store(spark, args.store), update, args.every, args.expire
        ).awaitTermination()
    else:
        process_available(stream, Store(spark, args.store), update, args.expire)


def _superseded(spark: SparkSession, args: argparse.Namespace, _: Settings) -> None:
    """List a store's unreferenced folders. Run only when no load is in progress."""
    for folder in Store(spark, args.store).superseded():
        print(folder)


def _train(spark: SparkSession, args: argparse.Namespace, _: Settings) -> None:
    """Train a model on the purchases in a data folder and save it as the latest version at the model path."""
    MODEL_JOBS[args.model]().train(purchases(spark, args.data_dir), args.model_path)


def _score(spark: SparkSession, args: argparse.Namespace, _: Settings) -> None:
    """Apply a saved model to the purchases in a data folder and write the result to a new Parquet folder."""
    MODEL_JOBS[args.model]().score(
        purchases(spark, args.data_dir), args.model_path
    ).write.parquet(args.output)


def _query(spark: SparkSession, args: argparse.Namespace, _: Settings) -> None:
    """Run a built-in query on a data folder and write its result to a new Parquet folder."""
    QUERIES[args.query](spark, args.data_dir).write.parquet(args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="patronage", description=__doc__)
    parser.add_argument(
        "--quiet", action="store_true", help="log only warnings and errors"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    settings_parser = argparse.ArgumentParser(
        add_help=False, argument_default=argparse.SUPPRESS
    )
    settings_parser.add_argument(
        "--settings",
        type=Path,
        help="TOML file of settings; the options below override it",
    )
    settings_parser.add_argument(
        "--infer-missing-currency", action=argparse.BooleanOptionalAction
    )
    settings_parser.add_argument("--reference-date", type=date.fromisoformat)
    settings_parser.add_argument("--high-value-percentile", type=float)
    settings_parser.add_argument("--churn-days", type=int)

    def add_command(
        name: str, handler: Callable[..., None], *paths: str, **choices: Sequence[str]
    ) -> argparse.ArgumentParser:
        parents = (
            []
            if handler in (_query, _superseded, _train, _score)
            else [settings_parser]
        )
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        for argument, values in choices.items():
            subparser.add_argument(
                argument, choices=values, metavar=argument, help=", ".join(values)
            )
        for argument in paths:
            subparser.add_argument(argument)
        subparser.set_defaults(run=handler)
        return subparser

    run_parser = add_command("run", _run, "customers", "transactions", "output_dir")
    run_parser.add_argument(
        "--quarantine",
        action="store_true",
        help="set faulty records aside instead of failing",
    )
    add_command("clean", _clean, "customers", "transactions", "output_dir")
    add_command("features", _features, "cleaned_dir", "output_dir")
    load_parser = add_command(
        "load", _load, "store", "load_name", "customers", job=list(LOAD_JOBS)
    )
    load_parser.add_argument(
        "transactions", nargs="?", help="not needed by the jobs about customers alone"
    )
    stream_parser = add_command(
        "stream", _stream, "data_dir", "store", job=list(STREAM_JOBS)
    )
    stream_parser.add_argument(
        "--every",
        help="keep running and look for new files this often, such as '5 minutes'",
    )
    stream_parser.add_argument(
        "--expire",
        action="store_true",
        help="remove the folders that this run has superseded",
    )
    add_command("superseded", _superseded, "store")
    add_command("train", _train, "data_dir", "model_path", model=list(MODEL_JOBS))
    add_command(
        "score", _score, "data_dir", "model_path", "output", model=list(MODEL_JOBS)
    )
    add_command("query", _query, "data_dir", "output", query=list(QUERIES))
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def _resolve_settings(args: argparse.Namespace) -> Settings:
    base = (
        Settings.from_toml(args.settings.read_text(encoding="utf-8"))
        if "settings" in args
        else DEFAULTS
    )
    overrides = {
        field.name: getattr(args, field.name)
        for field in dataclasses.fields(base)
        if field.name in args
    }
    return dataclasses.replace(base, **overrides)
