"""Tests that incremental tables match a full rebuild regardless of how loads are batched, replayed or interrupted."""

from datetime import date, datetime
from functools import partial

import pytest
from pyspark.sql.functions import to_date

from patronage import MalformedInput, cli
from patronage.etl.views import purchases
from patronage.features.snapshots import backfill_snapshots
from patronage.incremental import aggregates, customer_changes, ledger
from patronage.incremental.loads import Load, apply_loads, split_into_loads
from patronage.sources.store import Store
from patronage.sources.tables import read_table
from tests.datasets import to_arrow
from tests.support import (
    assert_same_table,
    run_sql_definition,
    collect_sorted_rows,
    fail_after,
)


@pytest.fixture
def table(spark, awkward_data):
    return partial(read_table, spark, awkward_data)


@pytest.fixture
def export(table):
    return Load.of("export", table("raw_customers"), table("raw_transactions"))


@pytest.fixture
def feed_loads(table):
    return split_into_loads(table("customer_feed"), table("transaction_feed"), count=3)


def apply_with_failure_and_replay(spark, path, loads, merge):
    """Apply the loads, failing just before the third commits, then retry and replay the second under a new name."""
    apply_loads(Store(spark, str(path)), loads[:2], merge)
    with pytest.raises(ConnectionError):
        apply_loads(Store(spark, str(path)), loads, fail_after(merge))
    apply_loads(
        Store(spark, str(path)), [*loads, loads[1]._replace(name="sent again")], merge
    )
    return Store(spark, str(path))


def test_split_into_loads_preserves_message_count(table, feed_loads):
    assert len(feed_loads) == 3
    assert (
        sum(load.transactions.count() for load in feed_loads)
        == table("transaction_feed").count()
    )


def test_upsert_latest_handles_out_of_order_loads(
    spark, tmp_path, awkward_data, export, feed_loads
):
    store = apply_with_failure_and_replay(
        spark, tmp_path, [*feed_loads[::-1], export], customer_changes.upsert_latest
    )
    assert_same_table(
        store.read("current_customers"),
        run_sql_definition("customer_upsert_latest", awkward_data),
    )


def test_version_history_handles_out_of_order_loads(
    spark, tmp_path, awkward_data, export, feed_loads
):
    store = apply_with_failure_and_replay(
        spark, tmp_path, [*feed_loads[::-1], export], customer_changes.update_history
    )
    assert_same_table(
        store.read("customer_history"),
        run_sql_definition("customer_version_history", awkward_data),
    )


def test_restatement_writes_only_affected_month_partitions(spark, tmp_path):
    def make_load(name, customers, transactions):
        return Load.of(
            name,
            *(
                spark.createDataFrame(to_arrow(*table))
                for table in (customers, transactions)
            ),
        )

    sales = [
        (1, 1, 1, 10.0, "EUR", "2024-01-05 10:00:00", None),
        (2, 2, 1, 20.0, "EUR", "2024-02-05 10:00:00", None),
        (3, 3, 2, 40.0, None, "2024-02-06 10:00:00", None),
    ]
    loads = [
        make_load(
            "export",
            ("raw_customers", [(1, 1, "FI", None, None)]),
            ("raw_transactions", sales),
        ),
        make_load(
            "late",
            ("customer_feed", [(1, datetime(2025, 1, 1), 2, "FI", None, None)]),
            ("transaction_feed", []),
        ),
    ]
    loads.append(loads[1]._replace(name="late again"))
    store = apply_loads(Store(spark, str(tmp_path)), loads, aggregates.restate_revenue)
    assert collect_sorted_rows(store.read("monthly_revenue")) == [
        (date(2024, 1, 1), "FI", 1, 10.0, 1, 10.0, False),
        (date(2024, 2, 1), "FI", 2, 60.0, 1, 20.0, True),
    ]
    written_partitions = sorted(
        directory.name for directory in (tmp_path / "monthly_revenue").glob("*/month=*")
    )
    assert written_partitions == [
        "month=2024-01-01",
        "month=2024-02-01",
        "month=2024-02-01",
    ]


def test_snapshot_rerun_overwrites_only_its_partition_and_ignores_later_purchases(
    spark, tmp_path, awkward_data
):
    transactions = purchases(spark, awkward_data)
    snapshot_date = date(2024, 4, 30)
    backfill_snapshots(transactions, str(tmp_path))
    files_before = set(tmp_path.glob("*/*.parquet"))
    snapshots = backfill_snapshots(
        transactions.filter(to_date("timestamp") <= snapshot_date),
        str(tmp_path),
        only=[snapshot_date],
    )
    assert {
        file.parent.name for file in files_before ^ set(tmp_path.glob("*/*.parquet"))
    } == {f"snapshot_date={snapshot_date}"}
    assert_same_table(
        snapshots, run_sql_definition("monthly_feature_snapshots", awkward_data)
    )


def test_cli_applies_loads(spark, tmp_path, awkward_data):
    for name in ("raw_customers", "customer_feed"):
        assert (
            cli.main(
                [
                    "--quiet",
                    "load",
                    "customers",
                    str(tmp_path),
                    name,
                    f"{awkward_data}/{name}.parquet",
                ]
            )
            == 0
        )
    assert_same_table(
        Store(spark, str(tmp_path)).read("customers"),
        run_sql_definition("incremental_customer_load", awkward_data),
    )


def test_merge_prunes_unaffected_key_range_partitions(spark_at_scale, tmp_path):
    def make_load(name, ids):
        sales = [
            (row_no, transaction_id, 1, 10.0, "EUR", None, name)
            for row_no, transaction_id in enumerate(ids)
        ]
        tables = [
            to_arrow("raw_customers", [(1, 1, "FI", None, None)]),
            to_arrow("raw_transactions", sales),
        ]
        return Load.of(name, *map(spark_at_scale.createDataFrame, tables))

    store = apply_loads(
        Store(spark_at_scale, str(tmp_path)),
        [make_load("old", [1, 2**30])],
        ledger.merge_transactions,
    )
    (unaffected_file,) = tmp_path.glob("transactions/*/*/key_range=0/*.parquet")
    original_bytes = unaffected_file.read_bytes()
    unaffected_file.write_text("deliberately corrupted for the test")
    apply_loads(
        store, [make_load("new", [2**30, 2**30 + 1])], ledger.merge_transactions
    )
    unaffected_file.write_bytes(original_bytes)
    stored_df = ledger.read_stored_transactions(store).select(
        "transaction_id", "category"
    )
    assert dict(stored_df.collect()) == {1: "old", 2**30: "old", 2**30 + 1: "new"}


@pytest.mark.parametrize(
    "merge", [customer_changes.upsert_latest, customer_changes.update_history]
)
def test_rejects_second_export_unless_identical(spark, tmp_path, merge):
    def make_export(name, country):
        return Load.of(
            name,
            spark.createDataFrame(
                to_arrow("raw_customers", [(1, 1, country, None, None)])
            ),
        )

    store = apply_loads(
        Store(spark, str(tmp_path)),
        [make_export("first", "DK"), make_export("again", "DK")],
        merge,
    )
    with pytest.raises(MalformedInput, match="second export"):
        apply_loads(store, [make_export("second", "SE")], merge)
