"""Tests for the batch jobs, using a small synthetic dataset with hand-calculated expected results."""

import csv
import json
import math
from datetime import date, datetime

import pytest

import patronage
from patronage import MalformedInput, Settings, cli
from patronage.plans.cleaning_job import read_cleaned_transactions
from patronage.quality.rejects import split_customers, split_transactions
from patronage.sources.csv_files import read_csv
from patronage.sources.schemas import CUSTOMER_FEATURES, TRANSACTIONS
from patronage.sources.tables import read_table
from tests.support import assert_same_table, run_sql_definition, collect_sorted_rows

CUSTOMERS = """\
customer_id,country,signup_date,email,loyalty.tier
5,FI,2020-05-01,idle@example.test,
1,dk,2020-01-01,Ann@Example.test,gold
1,SE,2020-01-02,second@example.test,silver
2,US,2020-02-01,dropped@example.test,
2,se,2020-2-2,ann@example.test,
3,NO,2020-03-01,,
4,FI,,"",
6, dk,2020-06-01,space@example.test,
,DK,2020-07-01,noid@example.test,
"""

# Transaction 18 is dropped because deduplication keeps its first occurrence, which is an orphan.
# The extra column, country, has the same name as a customer column.
TRANSACTION_LINES = """\
country,transaction_id,customer_id,amount,currency,timestamp,category
,17,4,20.0,"",,""
web,10,1,100.0,dkk,2024-01-01 23:00:00,Food
,10,1,999.0,EUR,2024-01-01 23:30:00,Food
,11,1,200.0,,2024-01-02 01:00:00,FOOD
,12,1,10.0,EUR,2024-1-4 1:0:0,
,13,2,-5.0,SEK,2024-01-05 12:00:00,Toys
,13,2,100.0,na,2024-01-11 12:00:00,NA
,14,3,50.0,USD,2024-01-12 08:00:00,Toys
,15,3,60.0,USD,2024-02-01 08:00:00,Books
,16,4,0.125,EUR,2024-03-01 09:00:00,Books
,18,99,30.0,,2024-06-01 00:00:00,Food
,18,1,30.0,EUR,2024-01-05 00:00:00,Food
,19,6,40.0,DKK,2024-01-06 00:00:00,Food
,20,1,0.0,EUR,2024-01-07 00:00:00,Food
,21,1,,EUR,2024-01-08 00:00:00,Food
,22,,5.0,EUR,2024-01-09 00:00:00,Food
,,1,5.0,EUR,2024-01-10 00:00:00,Food
"""

at = datetime.fromisoformat

EXPECTED_FEATURES = {
    "customer_id": [1, 2, 3, 4],
    "email": ["ann@example.test", "ann@example.test", None, ""],
    "country": ["DK", "SE", "NO", "FI"],
    "signup_date": [date(2020, 1, 1), date(2020, 2, 2), date(2020, 3, 1), None],
    "total_spend": [50.2, 9.4, 0.0, 20.12],
    "avg_transaction_amount": [16.73, 9.4, None, 10.06],
    "std_transaction_amount": [8.88, None, None, 14.06],
    "min_transaction_amount": [10.0, 9.4, None, 0.12],
    "max_transaction_amount": [26.8, 9.4, None, 20.0],
    "transaction_count": [3, 1, 2, 2],
    "first_transaction_date": [
        at("2024-01-01 23"),
        at("2024-01-11 12"),
        at("2024-01-12 08"),
        at("2024-03-01 09"),
    ],
    "last_transaction_date": [
        at("2024-01-04 01"),
        at("2024-01-11 12"),
        at("2024-02-01 08"),
        at("2024-03-01 09"),
    ],
    "days_since_last_transaction": [57, 50, 29, 0],
    "customer_tenure_days": [3, 0, 20, 0],
    "mean_interevent_days": [1.0, None, 20.0, None],
    "std_interevent_days": [math.sqrt(2), None, None, None],
    "preferred_category": ["food", "na", "books", "NA"],
    "preferred_currency": ["DKK", "SEK", "USD", "EUR"],
    "is_high_value": [True, False, False, True],
    "is_churning": [True, True, False, False],
    "is_churning_2": [True, None, None, None],
    "has_single_transaction": [False, True, False, False],
}


@pytest.fixture(scope="module")
def exports(tmp_path_factory):
    directory = tmp_path_factory.mktemp("exports")
    (directory / "customers.csv").write_text(CUSTOMERS)
    (directory / "transactions.csv").write_text(TRANSACTION_LINES)
    return str(directory / "customers.csv"), str(directory / "transactions.csv")


@pytest.fixture(scope="module")
def output_dir(tmp_path_factory):
    """Create an output directory containing stale part files from an interrupted run."""
    directory = tmp_path_factory.mktemp("outputs")
    for name in ("customers_cleaned", "transactions_cleaned", "customer_features"):
        (directory / name).mkdir()
        (directory / name / "part-99999.csv").write_text("customer_id\n12345\n")
    return directory


@pytest.fixture(scope="module")
def features(spark, exports, output_dir):
    return patronage.run_all(spark, *exports, str(output_dir))


def read_output_records(directory):
    return [
        row
        for part in sorted(directory.glob("*.csv"))
        for row in csv.DictReader(part.read_text().splitlines())
    ]


def read_report(output_dir, name):
    parts = sorted((output_dir / "reports" / name).glob("*.json"))
    return [
        json.loads(line) for part in parts for line in part.read_text().splitlines()
    ]


def test_feature_table(features):
    assert (
        features.table.orderBy("customer_id").toArrow().to_pydict() == EXPECTED_FEATURES
    )


def test_outputs_are_overwritten_sorted_and_preserve_extra_columns(
    features, output_dir
):
    customers = read_output_records(output_dir / "customers_cleaned")
    transactions = read_output_records(output_dir / "transactions_cleaned")
    assert [int(row["customer_id"]) for row in customers] == [1, 2, 3, 4, 5]
    assert [int(row["transaction_id"]) for row in transactions] == list(range(10, 18))
    assert (customers[0]["loyalty.tier"], transactions[0]["country"]) == ("gold", "web")
    assert [
        list(row) for row in read_output_records(output_dir / "customer_features")
    ] == [list(EXPECTED_FEATURES)] * 4


def test_reports(features, output_dir):
    audit = {
        row.pop("source"): list(row.values())
        for row in read_report(output_dir, "cleaning_audit")
    }
    assert audit == {
        "customers": [9, 2, 5, 4, 44.4],
        "transactions": [17, 3, 10, 7, 41.2],
    }
    (counts,) = read_report(output_dir, "reconciliation")
    assert (
        counts["currencies_inferred"],
        counts["removed_orphans"],
        counts["removed_total"],
    ) == (3, 2, 9)
    profiles = read_report(output_dir, "transaction_profile")
    assert [(row["stage"], row["na_currency_count"]) for row in profiles] == [
        ("cleaned", 4),
        ("inferred", 1),
    ]
    assert [
        profiles[0][f"amount_{stat}"] for stat in ("min", "max", "mean", "median")
    ] == [0.12, 200, 61.01, 45]
    assert read_report(output_dir, "customer_profile")[0]["countries"] == [
        "DK",
        "FI",
        "NO",
        "SE",
    ]
    assert read_report(output_dir, "category_distribution")[0] == {
        "category": "food",
        "len": 4,
        "position": 1,
    }
    assert collect_sorted_rows(features.summary) == [
        (4, 2, 2, 1, 1, 0.0, 50.2, 19.93, 14.76, 1, 3, 2.0, 2.0, 34.0)
    ]


def test_chained_transforms_match_full_pipeline(spark, exports, features):
    customers = patronage.clean_customers(patronage.load_customers(spark, exports[0]))
    actual_df = (
        patronage.load_transactions(spark, exports[1])
        .transform(patronage.clean_transactions)
        .transform(patronage.infer_currency, customers)
        .transform(patronage.remove_orphans, customers)
        .transform(patronage.add_amount_in_eur)
        .transform(patronage.rfm_features)
        .transform(patronage.add_customer_flags)
        .transform(patronage.enrich_with_customers, customers)
    )
    assert_same_table(actual_df.select(*EXPECTED_FEATURES), features.table)


def test_transaction_profile_does_not_require_customers(spark, exports):
    cleaned_df = patronage.clean_transactions(
        patronage.load_transactions(spark, exports[1])
    )
    profile = patronage.transaction_profile(cleaned_df)
    assert collect_sorted_rows(
        profile.select("stage", "unique_customers", "currencies", "categories")
    ) == [
        (
            "cleaned",
            6,
            ["DKK", "EUR", "NA", "USD"],
            ["NA", "books", "food", "na", "toys"],
        )
    ]


def test_malformed_date_in_filtered_row_fails_job_before_writing(
    spark, exports, tmp_path
):
    (tmp_path / "customers.csv").write_text(CUSTOMERS + ",US,2020-13-01,,\n")
    args = [str(tmp_path / "customers.csv"), exports[1], str(tmp_path / "out")]
    with pytest.raises(MalformedInput, match="2020-13-01"):
        patronage.run_all(spark, *args)
    assert cli.main(["--quiet", "run", *args]) == 1
    assert not (tmp_path / "out").exists()


def test_cli_runs_both_jobs_with_custom_settings(spark, exports, tmp_path, caplog):
    (tmp_path / "settings.toml").write_text(
        'valid_countries = ["DK", "NO"]\nrates_to_eur = { USD = 2, DKK = 0.1 }\n'
    )
    options = [
        "--settings",
        str(tmp_path / "settings.toml"),
        "--no-infer-missing-currency",
    ]
    assert cli.main(["--quiet", "clean", *exports, str(tmp_path), *options]) == 0
    amounts = read_cleaned_transactions(spark, str(tmp_path)).select(
        "transaction_id", "amount_in_eur"
    )
    assert dict(amounts.collect()) == {
        10: 10.0,
        11: None,
        12: None,
        14: 100.0,
        15: 120.0,
    }
    assert [row["stage"] for row in read_report(tmp_path, "transaction_profile")] == [
        "cleaned"
    ]

    overrides = [
        "--reference-date",
        "2024-01-14",
        "--churn-days",
        "10",
        "--high-value-percentile",
        "0",
    ]
    assert cli.main(["features", str(tmp_path), str(tmp_path), *overrides]) == 0
    flags = {
        row["customer_id"]: (
            row["days_since_last_transaction"],
            row["is_churning"],
            row["is_high_value"],
        )
        for row in read_output_records(tmp_path / "customer_features")
    }
    assert flags == {"1": ("10", "true", "true"), "3": ("-18", "false", "true")}
    assert '"total_customers": 2' in caplog.text


def test_quarantined_records_are_excluded_from_deduplication(
    spark, exports, features, tmp_path
):
    header, records = TRANSACTION_LINES.split("\n", 1)
    bad_lines = [",10,1,5.0,EUR,yesterday,Food", ',11,1,5.0,EUR,,"cut of']
    multiline_records = records.replace("web,10", '"web\nshop",10')
    (tmp_path / "faulty.csv").write_text(
        "\n".join([header, *bad_lines, multiline_records])
    )
    assert (
        cli.main(
            [
                "--quiet",
                "run",
                exports[0],
                str(tmp_path / "faulty.csv"),
                str(tmp_path),
                "--quarantine",
            ]
        )
        == 0
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine")).select(
        "line_no", "line_text", "reason"
    )
    assert collect_sorted_rows(quarantine_df) == [
        (2, bad_lines[0], "unparseable_date"),
        (3, bad_lines[1], "bad_quoting"),
    ]
    assert_same_table(
        read_csv(spark, str(tmp_path / "customer_features"), CUSTOMER_FEATURES),
        features.table,
    )


def test_every_input_record_is_quarantined_or_cleaned(spark, awkward_data, tmp_path):
    lines = [
        read_table(spark, awkward_data, f"{entity}_csv_lines")
        for entity in ("customer", "transaction")
    ]
    patronage.run_with_quarantine(*lines, str(tmp_path))
    quarantined_counts = dict(
        spark.read.parquet(str(tmp_path / "quarantine"))
        .groupBy("source")
        .count()
        .collect()
    )
    cleaned_counts = {
        row["source"]: row["rows_in"] for row in read_report(tmp_path, "cleaning_audit")
    }
    input_counts = (
        run_sql_definition("csv_file_gate", awkward_data)
        .group_by("source")
        .aggregate([("records", "sum")])
    )
    assert {
        source: quarantined_counts[source] + cleaned_counts[source]
        for source in cleaned_counts
    } == dict(collect_sorted_rows(input_counts))


def test_accepted_rows_match_cleaned_tables(spark, awkward_data, tmp_path):
    customers = split_customers(read_table(spark, awkward_data, "raw_customers")).write(
        str(tmp_path / "customers")
    )
    raw_transactions = read_table(spark, awkward_data, "raw_transactions")
    transactions = split_transactions(raw_transactions, customers.accepted).write(
        str(tmp_path / "transactions")
    )
    assert_same_table(
        customers.accepted, run_sql_definition("clean_customers", awkward_data)
    )
    assert_same_table(
        transactions.accepted.select(TRANSACTIONS.names),
        run_sql_definition("transactions_in_eur", awkward_data),
    )


@pytest.mark.parametrize(
    "wrong",
    [{"high_value_percentile": 80}, {"churn_days": -1}, {"rates_to_eur": {"DKK": 0}}],
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError, match="must"):
        Settings(**wrong)
