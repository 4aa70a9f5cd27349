"""Tests for the volume of data that jobs shuffle, write and collect. All data is synthetic."""

from datetime import datetime

import pytest

from patronage.etl.exports import load_transactions
from patronage.features.rfm import rfm_features
from patronage.incremental import aggregates
from patronage.incremental.loads import Load, apply_loads
from patronage.operators import joins
from patronage.plans.cleaning_job import run_cleaning
from patronage.plans.end_to_end import run_all
from patronage.plans.feature_job import run_features_from_files
from patronage.session import with_one_file_per_task
from patronage.settings import Settings
from patronage.sources.csv_files import write_export, write_sorted
from patronage.sources.schemas import TRANSACTIONS
from patronage.sources.scratch import stage
from patronage.sources.store import Store
from patronage.streaming.customers import current_features
from tests.support import assert_same_table, frame, traffic

SALES, CUSTOMERS = 40_000, 100


def customers(spark):
    columns = (
        "id customer_id",
        "'FI' country",
        "'2020-01-01' signup_date",
        "string(NULL) email",
    )
    return spark.range(CUSTOMERS).selectExpr("id row_no", *columns)


def make_transactions(spark, start=0, end=SALES):
    """Generate one transaction per customer per day."""
    return spark.range(start, end).selectExpr(
        "id row_no",
        "id transaction_id",
        f"id % {CUSTOMERS} customer_id",
        "double(1 + id % 7) amount",
        "if(id % 10 = 0, NULL, 'EUR') currency",
        f"date_add(date '2022-01-01', int(id DIV {CUSTOMERS})) || ' 12:00:00' timestamp",
        "'food' category",
    )


def make_load(spark, start, end):
    return Load.of(
        f"from {start}", customers(spark), make_transactions(spark, start, end)
    )


def read_output_keys(output_dir):
    return [
        line.split(",")[0]
        for part in sorted(output_dir.glob("*.csv"))
        for line in part.read_text().splitlines()[1:]
    ]


@pytest.fixture(scope="module")
def exports(spark, tmp_path_factory):
    export_dir = tmp_path_factory.mktemp("exports")
    write_export(customers(spark), f"{export_dir}/customers", ["row_no"])
    write_export(
        make_transactions(spark), f"{export_dir}/transactions", ["row_no"], "gzip"
    )
    return f"{export_dir}/customers", f"{export_dir}/transactions"


def test_feature_refresh_does_not_shuffle_history_for_in_order_transactions(
    spark_at_scale, tmp_path
):
    store = Store(spark_at_scale, str(tmp_path))
    apply_loads(
        store, [make_load(spark_at_scale, 0, SALES)], aggregates.refresh_features
    )
    with traffic(spark_at_scale) as metrics:
        apply_loads(
            store,
            [make_load(spark_at_scale, SALES, SALES + CUSTOMERS)],
            aggregates.refresh_features,
        )
    assert 0 < metrics["shuffled_rows"] < SALES / 4
    features = store.read("customer_features").select(
        "transaction_count", "mean_interevent_days"
    )
    assert features.collect() == [(SALES // CUSTOMERS + 1, 1.0)] * CUSTOMERS


def test_incremental_statistics_match_full_recompute(spark, tmp_path):
    def to_transactions_df(rows):
        rows = [
            (
                0,
                customer_id,
                1.0,
                "EUR",
                day and datetime(2025, 1, day),
                category,
                amount_eur,
            )
            for customer_id, day, category, amount_eur in rows
        ]
        return frame(spark, TRANSACTIONS.toDDL(), rows)

    # Customer 1 reaches a standard deviation of exactly half a cent, 2 has a late-arriving transaction,
    # 3 starts with a null timestamp and EUR amount, and 4 changes preferred category.
    first_batch = [
        (1, 1, "a", 0.07),
        (1, 2, "a", 0.07),
        (1, 3, "a", 0.08),
        (2, 1, "a", 1.0),
        (2, 9, "a", 2.0),
    ]
    first_batch += [(3, None, "b", None), (4, 1, "a", 5.0), (4, 4, "b", 7.0)]
    second_batch = [
        (1, 4, "a", 0.07),
        (2, 3, "b", 4.0),
        (3, 2, "a", 3.0),
        (4, 4, "b", 1.0),
        (4, 9, "c", None),
    ]
    store = Store(spark, str(tmp_path))
    for batch in (first_batch, second_batch):
        aggregates.update_statistics(store, to_transactions_df(batch))
    assert_same_table(
        current_features(store),
        rfm_features(to_transactions_df(first_batch + second_batch)),
    )


def test_packed_lookup_matches_left_join_and_enforces_key_limit(
    spark_at_scale, monkeypatch
):
    lookup_df = spark_at_scale.range(-300, 300, 3).selectExpr(
        "id", "get(array('a', 'b'), int(id % 4)) label"
    )
    fact_df = spark_at_scale.range(-400, 400).selectExpr("id `a.b`", "nullif(id, 6) id")
    assert_same_table(
        joins.packed_lookup(lookup_df, "id", "label")(fact_df),
        fact_df.join(lookup_df, "id", "left"),
    )
    monkeypatch.setattr(joins, "_MAX_PACKED_KEYS", 199)
    assert joins.packed_lookup(lookup_df, "id", "label") is None


@pytest.mark.parametrize(
    ("files", "separate"),
    [
        ([range(900, 1000), range(899, 400, -1), range(400)], True),
        ([range(0, 1000, 2), range(1, 1000, 2)], False),
        ([range(500), [None, *range(500, 1000)]], False),
    ],
)
def test_write_sorted_shuffles_only_when_file_key_ranges_overlap(
    spark_at_scale, tmp_path, files, separate
):
    for keys in files:
        df = frame(spark_at_scale, "id bigint, `a.b` int", [(key, 1) for key in keys])
        df.coalesce(1).write.parquet(f"{tmp_path}/table", mode="append")
    with traffic(spark_at_scale) as metrics:
        write_sorted(
            with_one_file_per_task(spark_at_scale).read.parquet(f"{tmp_path}/table"),
            f"{tmp_path}/out",
            ["id"],
        )
    expected = sorted(
        (key for keys in files for key in keys), key=lambda key: (key is not None, key)
    )
    assert read_output_keys(tmp_path / "out") == [
        "" if key is None else str(key) for key in expected
    ]
    assert (metrics["shuffled_rows"] < 10) == separate


def test_features_from_files_shuffle_each_transaction_once(spark, exports, tmp_path):
    run_cleaning(spark, *exports, str(tmp_path))
    with traffic(spark) as metrics:
        features = run_features_from_files(spark, str(tmp_path), str(tmp_path))
    assert SALES <= metrics["shuffled_rows"] < SALES + 5 * CUSTOMERS
    assert (
        features.table.select("transaction_count").collect()
        == [(SALES // CUSTOMERS,)] * CUSTOMERS
    )


def test_candidate_lookup_collects_under_four_bytes_per_key(spark_at_scale, tmp_path):
    store = Store(spark_at_scale, str(tmp_path))
    keys_df = spark_at_scale.range(300_000)
    store.append("sales", spark_at_scale.range(0, 300_000, 1000), ranged_by="id")
    with traffic(spark_at_scale) as metrics:
        assert store.candidates("sales", keys_df.union(keys_df)).count() == 300
    assert 0 < metrics["result_bytes"] < 4 * 300_000


def test_revenue_restatement_collects_under_four_bytes_per_new_transaction(
    spark_at_scale, tmp_path
):
    store = apply_loads(
        Store(spark_at_scale, str(tmp_path)),
        [make_load(spark_at_scale, 0, 10)],
        aggregates.restate_revenue,
    )
    with traffic(spark_at_scale) as metrics:
        apply_loads(
            store, [make_load(spark_at_scale, 5, 200_000)], aggregates.restate_revenue
        )
    assert 0 < metrics["result_bytes"] < 4 * 200_000
    assert (
        sum(row.transactions for row in store.read("monthly_revenue").collect())
        == 200_000
    )


def test_end_to_end_job_shuffles_once_by_transaction_id_and_once_by_customer(
    spark_at_scale, exports, tmp_path
):
    with traffic(spark_at_scale) as metrics:
        features = run_all(spark_at_scale, *exports, str(tmp_path))
    assert SALES <= metrics["shuffled_rows"] < 2.2 * SALES
    assert (
        features.table.select("transaction_count").collect()
        == [(SALES // CUSTOMERS,)] * CUSTOMERS
    )


def test_cleaning_deduplicates_joins_and_sorts_in_one_shuffle(
    spark_at_scale, exports, tmp_path
):
    with traffic(spark_at_scale) as metrics:
        run_cleaning(spark_at_scale, *exports, str(tmp_path))
    assert SALES <= metrics["shuffled_rows"] < 1.2 * SALES
    assert read_output_keys(tmp_path / "transactions_cleaned") == [
        str(key) for key in range(SALES)
    ]


def test_cleaning_sorts_output_when_customers_exceed_packed_lookup_limit(
    spark_at_scale, exports, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "_MAX_PACKED_KEYS", 1)
    run_cleaning(spark_at_scale, *exports, str(tmp_path))
    assert read_output_keys(tmp_path / "transactions_cleaned") == [
        str(key) for key in range(SALES)
    ]


def test_cleaning_without_currency_inference_shuffles_once(
    spark_at_scale, exports, tmp_path
):
    with traffic(spark_at_scale) as metrics:
        cleaned = run_cleaning(
            spark_at_scale,
            *exports,
            str(tmp_path),
            Settings(infer_missing_currency=False),
        )
    assert SALES <= metrics["shuffled_rows"] < 1.2 * SALES
    assert (
        cleaned.transactions.filter("currency = 'NA' AND amount_in_eur IS NULL").count()
        == SALES // 10
    )


def test_load_transactions_writes_each_record_once(spark, exports):
    with traffic(spark) as metrics:
        assert load_transactions(spark, exports[1]).count() == SALES
    assert SALES <= metrics["written_rows"] < 1.01 * SALES


def test_sort_task_count_scales_with_row_count(
    spark_at_scale, exports, tmp_path, monkeypatch
):
    monkeypatch.setattr("patronage.operators.ranges._ROWS_PER_TASK", SALES // 20)
    run_cleaning(
        spark_at_scale, *exports, str(tmp_path), Settings(infer_missing_currency=False)
    )
    write_sorted(
        make_transactions(spark_at_scale).repartition(3),
        str(tmp_path / "mixed"),
        ["row_no"],
    )
    for output_dir in (tmp_path / "transactions_cleaned", tmp_path / "mixed"):
        assert read_output_keys(output_dir) == [str(key) for key in range(SALES)]
        assert (
            max(part.read_text().count("\n") for part in output_dir.glob("*.csv"))
            < SALES / 10
        )


def test_large_compact_file_is_split_across_partitions(spark):
    noise_df = spark.range(0, 700_000, numPartitions=1).selectExpr(
        "unhex(sha2(string(id), 512)) noise"
    )
    partition_sizes = (
        stage(noise_df, compact=True)
        .selectExpr("spark_partition_id() task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert len(partition_sizes) > 1
    assert sum(size for _, size in partition_sizes) == 700_000


def test_probabilistic_filter_collects_under_two_bytes_per_key_with_no_false_negatives(
    spark_at_scale,
):
    stored_df = spark_at_scale.range(-600_000, 600_000)
    keys_df = spark_at_scale.range(-600_000, 600_000, 2)
    with traffic(spark_at_scale) as metrics:
        candidates_df = joins.probably_matching(stored_df, keys_df, 600_000)
        true_positives, false_positives = candidates_df.selectExpr(
            "count_if(id % 2 = 0)", "count_if(id % 2 != 0)"
        ).first()
    assert true_positives == 600_000
    assert false_positives < 0.03 * 600_000
    assert 0 < metrics["result_bytes"] < 2 * 600_000
