"""Tests for erasing inactive customers from stored outputs. All customer data is synthetic."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from patronage.incremental import erasure
from patronage.sources.schemas import CUSTOMERS, TRANSACTIONS
from patronage.sources.store import Store
from tests.support import frame, collect_sorted_rows, fail_after


@pytest.fixture
def store(spark, tmp_path):
    customers = [
        (1, "FI", None, "gone@example.test"),
        (2, "FI", None, "here@example.test"),
    ]
    sales = [
        (7, 1, 9.0, "EUR", datetime(2020, 1, 1), "a", 9.0),
        (8, 2, 1.0, "EUR", datetime(2024, 1, 1), "a", 1.0),
    ]
    store = Store(spark, str(tmp_path))
    erasure.store_outputs(
        store,
        frame(spark, CUSTOMERS.toDDL(), customers),
        frame(spark, TRANSACTIONS.toDDL(), sales),
    )
    return store


def find_folders_with_customer(customer_id, root):
    files = root.glob("*/*/*.parquet")
    return {
        str(file.parent)
        for file in files
        if customer_id in pq.ParquetFile(file).read()["customer_id"].to_pylist()
    }


def test_retry_erases_customer_from_all_files_and_is_idempotent(
    store, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(erasure, "_erase", fail_after(erasure._erase))
        erasure.erase_inactive(store)
    assert store.read("customers_cleaned").count() == 2

    assert erasure.erase_inactive(store).leftovers == []
    assert find_folders_with_customer(1, tmp_path) == set()
    assert collect_sorted_rows(
        store.read("transactions_cleaned").select("customer_id", "amount_in_eur")
    ) == [(2, 1.0), (None, 9.0)]
    assert collect_sorted_rows(
        store.read("customer_features").select("customer_id", "is_high_value")
    ) == [(2, True)]

    files_before = set(tmp_path.rglob("*"))
    erasure.erase_inactive(store)
    assert set(tmp_path.rglob("*")) == files_before


def test_copies_from_other_runs_are_reported_but_not_deleted(spark, store, tmp_path):
    leftover_dirs = erasure.erase_inactive(Store(spark, str(tmp_path))).leftovers
    assert len(leftover_dirs) == 3
    assert set(leftover_dirs) == find_folders_with_customer(1, tmp_path)
