"""Tests that streaming jobs match the batch results despite out-of-order micro-batches and restarts."""

import shutil
from datetime import date, datetime
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from patronage import cli
from patronage.etl.queries import clean_customers
from patronage.features.rfm import rfm_features
from patronage.incremental.aggregates import update_statistics
from patronage.sources.schemas import TRANSACTIONS
from patronage.sources.scratch import get_checkpoint_folder
from patronage.sources.store import MAX_CHANGES, Store
from patronage.sources.tables import stream_table
from patronage.streaming import customers, daily, onboarding, transactions
from patronage.streaming.runner import process_available, start_stream
from tests.datasets import to_arrow
from tests.support import (
    assert_same_table,
    run_sql_definition,
    frame,
    collect_sorted_rows,
    prefetch_results,
    fail_after,
)

FEEDS = ("customer_feed", "transaction_feed")

# Maps each job name to its update function and a function that reads its result from the store.
JOBS = {
    "stream_etl_transactions": (
        transactions.update_transactions,
        lambda store: transactions.current_transactions(store).select(
            *TRANSACTIONS.names, "feed_no", "received_at"
        ),
    ),
    "stream_daily_revenue": (daily.update_revenue, daily.daily_revenue),
    "stream_customer_features": (customers.update_features, customers.current_features),
    "stream_churn_alerts": (
        customers.update_alerts,
        lambda store: store.read("churn_alerts"),
    ),
    "stream_feed_quality": (
        daily.update_feed_quality,
        lambda store: store.read("feed_quality"),
    ),
    "stream_onboarding_purchases": (
        onboarding.update_onboarding,
        lambda store: store.read("onboarding"),
    ),
}


def create_empty_feeds(folder):
    for feed in FEEDS:
        (folder / f"{feed}.parquet").mkdir(parents=True)
    return folder


def stream_with_mishaps(spark, data_dir, folder, name):
    """Run a job on feeds split into three files that each span the full period, injecting one mid-batch failure."""
    landing_dir, (update_fn, read_result) = (
        create_empty_feeds(folder / name / "landing"),
        JOBS[name],
    )
    if name != "stream_feed_quality":
        update_fn = partial(update_fn, customers=clean_customers(spark, data_dir))

    def write_feed_part(feed, part):
        messages = pq.read_table(f"{data_dir}/{feed}.parquet")
        pq.write_table(
            messages[part::3], landing_dir / f"{feed}.parquet" / f"{part}.parquet"
        )

    def run_stream(update_fn):
        signups, sales = (
            stream_table(spark, str(landing_dir), feed, bytes_per_batch=1)
            for feed in FEEDS
        )
        stream = (
            onboarding.union_feeds(signups, sales)
            if name == "stream_onboarding_purchases"
            else sales
        )
        return process_available(
            stream, Store(spark, str(folder / name / "store")), update_fn
        )

    write_feed_part("transaction_feed", 0)
    run_stream(update_fn)
    for feed, part in [
        ("transaction_feed", 1),
        ("transaction_feed", 2),
        *(("customer_feed", i) for i in range(3)),
    ]:
        write_feed_part(feed, part)
    with pytest.raises(StreamingQueryException, match="ConnectionError"):
        run_stream(fail_after(update_fn))
    return read_result(run_stream(update_fn))


@pytest.fixture(scope="module")
def streamed(request, spark, awkward_data, tmp_path_factory):
    return prefetch_results(
        request,
        partial(
            stream_with_mishaps, spark, awkward_data, tmp_path_factory.mktemp("streams")
        ),
    )


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_with_out_of_order_data_and_restart(
    streamed, awkward_data, name
):
    assert_same_table(streamed(name=name), run_sql_definition(name, awkward_data))


def test_churn_alerts_are_raised_on_inactivity_and_retracted_by_late_data(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path))
    customers_df = frame(
        spark, "customer_id bigint, country string", [(1, "FI"), (2, "FI")]
    )

    def update_and_get_alerts(*sales):
        received_at = datetime(2025, 6, 1)
        rows = [
            (feed_no, received_at, *ids, 1.0, "EUR", f"{day} 12:00:00", None)
            for feed_no, *ids, day in sales
        ]
        customers.update_alerts(
            store,
            spark.createDataFrame(to_arrow("transaction_feed", rows)),
            customers_df,
        )
        return collect_sorted_rows(store.read("churn_alerts"))

    open_alert = (1, date(2025, 1, 1), date(2025, 2, 20), None)
    assert (
        update_and_get_alerts((1, 10, 1, "2025-01-01"), (2, 20, 2, "2025-02-19")) == []
    )
    assert update_and_get_alerts((9, 21, 2, "2025-02-20")) == [open_alert]
    # A duplicate of the latest purchase with a lower feed_no and an earlier date moves the max event time back.
    assert update_and_get_alerts((3, 21, 2, "2025-02-01")) == []
    assert update_and_get_alerts((4, 11, 1, "2025-03-01")) == [
        (*open_alert[:3], date(2025, 3, 1))
    ]
    assert update_and_get_alerts((5, 12, 1, "2025-02-01")) == []


def test_running_stream_picks_up_new_files(spark, tmp_path, awkward_data):
    landing_dir = create_empty_feeds(tmp_path / "landing")
    store = Store(spark, str(tmp_path / "store"))
    stream = stream_table(spark, str(landing_dir), "transaction_feed")
    assert (
        process_available(stream, store, daily.update_feed_quality)
        .read("feed_quality")
        .count()
        == 0
    )

    query = start_stream(
        stream, store, daily.update_feed_quality, every="100 milliseconds"
    )
    try:
        spark.read.parquet(f"{awkward_data}/transaction_feed.parquet").write.mode(
            "append"
        ).parquet(str(landing_dir / "transaction_feed.parquet"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_table(
        store.read("feed_quality"),
        run_sql_definition("stream_feed_quality", awkward_data),
    )


def test_store_restored_without_offsets_processes_all_new_messages(
    spark, tmp_path, awkward_data
):
    landing_dir = create_empty_feeds(tmp_path / "landing")
    messages = pq.read_table(f"{awkward_data}/transaction_feed.parquet")
    update_fn = partial(
        daily.update_revenue, customers=clean_customers(spark, awkward_data)
    )

    def write_and_process(part, store_name):
        pq.write_table(
            messages[part::2],
            landing_dir / "transaction_feed.parquet" / f"{part}.parquet",
        )
        stream = stream_table(spark, str(landing_dir), "transaction_feed")
        return process_available(
            stream, Store(spark, str(tmp_path / store_name)), update_fn
        )

    write_and_process(0, "store")
    shutil.copytree(
        tmp_path / "store",
        tmp_path / "restored",
        ignore=shutil.ignore_patterns("_offsets"),
    )
    assert_same_table(
        daily.daily_revenue(write_and_process(1, "restored")),
        run_sql_definition("stream_daily_revenue", awkward_data),
    )


def test_cli_stream_command_is_idempotent(spark, tmp_path, awkward_data):
    for _ in range(2):
        assert (
            cli.main(
                ["--quiet", "stream", "daily-revenue", awkward_data, str(tmp_path)]
            )
            == 0
        )
    assert_same_table(
        daily.daily_revenue(Store(spark, str(tmp_path))),
        run_sql_definition("stream_daily_revenue", awkward_data),
    )


def test_stored_state_stays_bounded_over_many_batches(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    scratch_dir = Path(urlparse(get_checkpoint_folder(spark)).path)
    initial_paths = set(scratch_dir.rglob("*"))
    sales = [
        (
            n,
            7,
            1.0,
            "EUR",
            datetime(2025, 1, 1 + 3 * (n % 2), n % 24),
            "a",
            1e7 + n * n / 100,
        )
        for n in range(60)
    ]
    create_df = partial(frame, spark, TRANSACTIONS.toDDL())
    for batch_id in range(30):
        store.apply(
            str(batch_id),
            partial(update_statistics, store, create_df(sales[batch_id::30])),
        )

    assert store.read("activity").count() == 2 + 1 + 1
    assert set(scratch_dir.rglob("*")) <= initial_paths
    assert store.expire() == []
    assert all(
        len(list((tmp_path / name).iterdir())) <= MAX_CHANGES
        for name in ("activity", "statistics")
    )
    assert_same_table(customers.current_features(store), rfm_features(create_df(sales)))
