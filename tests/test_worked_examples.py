"""Edge-case tests for queries, using small inputs and hand-calculated expected results. All data is synthetic."""

from datetime import date, datetime

import pytest

from patronage.catalog import QUERIES
from tests.datasets import write_folder
from tests.support import assert_rows, prefetch_results

at = datetime.fromisoformat
day = date.fromisoformat


def with_row_numbers(*rows):
    return [(row_no, *row) for row_no, row in enumerate(rows, 1)]


def customer(customer_id, country="FI", signup=None):
    return customer_id, country, signup, f"{customer_id}@example.test"


def make_transaction(
    transaction_id, customer_id, timestamp, amount=10.0, currency="EUR", category="food"
):
    return (
        transaction_id,
        customer_id,
        amount,
        currency,
        timestamp and str(at(timestamp)),
        category,
    )


def make_input_tables(
    *transactions, customers=tuple(map(customer, range(1, 7))), **tables
):
    return {
        "raw_customers": with_row_numbers(*customers),
        "raw_transactions": with_row_numbers(*transactions),
        **tables,
    }


DATED_RATE_TABLES = make_input_tables(
    make_transaction(1, 1, "2024-02-29 23:59:59", 100.0, "SEK"),
    make_transaction(2, 1, "2024-03-01 00:00:00", 100.0, "SEK"),
    make_transaction(3, 1, "2024-03-05", 100.0, "SEK"),
    make_transaction(4, 1, "2024-03-06", 100.0, "SEK"),
    make_transaction(5, 1, None, 100.0, "SEK"),
    make_transaction(6, 1, None, 100.0, "EUR"),
    # The first rate is superseded by a same-day correction, and the last two are invalid.
    exchange_rates=with_row_numbers(
        ("SEK", day("2024-03-01"), 0.5),
        ("sek", day("2024-03-01"), 0.1),
        ("SEK", day("2024-03-01"), 0.0),
        ("SEK", day("2024-03-05"), None),
    ),
)

REFUND_TABLES = make_input_tables(
    make_transaction(1, 1, "2024-01-01", 100.0, "DKK"),
    make_transaction(2, 2, "2024-01-01", 12.0),
    make_transaction(3, 2, "2024-01-01", 5.0, "USD"),
    raw_refunds=with_row_numbers(
        (1, 1, -5.0, "soon"),
        (1, 1, 60.0, "2024-2-1 9:0:0"),
        (2, 99, 1.0, None),
        (2, 1, 1.0, None),
        (3, 1, 60.0, None),
        (4, 1, 10.0, None),
        (5, 3, 5.0, None),
    ),
)

CUSTOMER_HEADER = "customer_id,country,signup_date,email"

# Maps each query name to its input tables and expected rows.
EXAMPLES = {
    "convert_at_dated_rates": (
        DATED_RATE_TABLES,
        [
            (1, 1, 100.0, "SEK", at("2024-02-29 23:59:59"), None, None, None),
            (2, 1, 100.0, "SEK", at("2024-03-01"), day("2024-03-01"), 0.1, 10.0),
            (3, 1, 100.0, "SEK", at("2024-03-05"), day("2024-03-01"), 0.1, 10.0),
            (4, 1, 100.0, "SEK", at("2024-03-06"), day("2024-03-01"), 0.1, 10.0),
            (5, 1, 100.0, "SEK", None, None, None, None),
            (6, 1, 100.0, "EUR", None, None, 1.0, 100.0),
        ],
    ),
    "exchange_rate_coverage": (
        DATED_RATE_TABLES,
        [
            ("SEK", "2024-02", 1, 1, 0, 0.0, None),
            ("SEK", "2024-03", 3, 0, 1, 10.0, 5),
            ("SEK", "unknown", 1, 1, 0, 0.0, None),
            ("EUR", "unknown", 1, 0, 0, 0.0, None),
        ],
    ),
    "csv_file_gate": (
        {
            "customer_csv_lines": with_row_numbers(
                ("header only", CUSTOMER_HEADER),
                *(
                    ("mixed", line)
                    for line in [
                        CUSTOMER_HEADER,
                        "1,FI,,",
                        "",
                        '2,FI,"",',
                        "x,FI,,",
                        '3,F"I,,',
                        "4,FI",
                    ]
                ),
                ("misnamed", CUSTOMER_HEADER.upper()),
                ("misnamed", "1,FI,,"),
            )
        },
        [
            ("customers", "header only", True, 0, 0, 0, None, True),
            ("customers", "mixed", True, 5, 3, 1, 5, False),
            ("customers", "misnamed", False, 1, 1, 0, 10, False),
        ],
    ),
    # The cut points are 1, 2, 2, 3 for recency; 1, 1, 1, 1 for frequency; and 10, 10, 20, 30 for spend.
    "rfm_scores": (
        make_input_tables(
            *(
                make_transaction(n, n, f"2024-01-0{n}", amount)
                for n, amount in enumerate([5.0, 10.0, 10.0, 20.0, 30.0], 1)
            ),
            make_transaction(6, 6, None, 40.0),
        ),
        [
            (1, 1, 5, 1, "151"),
            (2, 2, 5, 3, "253"),
            (3, 4, 5, 3, "453"),
            (4, 5, 5, 4, "554"),
            (5, 5, 5, 5, "555"),
            (6, None, 5, 5, None),
        ],
    ),
    "duplicate_id_conflicts": (
        make_input_tables(
            make_transaction(1, 1, "2024-01-02 03:04:05"),
            (1, 1, 10.0, "eur", "2024-1-2 3:4:5", "FOOD"),
            make_transaction(2, 99, None),
            make_transaction(2, 1, "2024-01-01"),
            make_transaction(2, 1, "2024-01-01"),
            make_transaction(3, 1, None, -1.0),
            make_transaction(3, 1, None),
        ),
        [(1, 2, 1, 1, [], False), (2, 3, 3, 2, ["customer_id", "timestamp"], True)],
    ),
    "suspected_double_charges": (
        make_input_tables(
            make_transaction(2, 1, "2024-01-01 12:00:00"),
            make_transaction(1, 1, "2024-01-01 12:00:00", category="toys"),
            make_transaction(3, 1, "2024-01-01 12:01:00", currency=None),
            make_transaction(4, 1, "2024-01-01 12:02:01"),
            make_transaction(5, 1, "2024-01-01 12:02:02", 10.01),
            make_transaction(6, 2, "2024-01-01 12:02:02"),
        ),
        [
            (2, 1, 1, 10.0, "EUR", at("2024-01-01 12:00"), 0),
            (3, 2, 1, 10.0, "EUR", at("2024-01-01 12:01"), 60),
        ],
    ),
    # The inactivity gaps are 49 and 50 calendar days, although the first is longer in elapsed hours.
    "activity_spells": (
        make_input_tables(
            make_transaction(1, 1, "2024-01-01 00:00"),
            make_transaction(2, 1, "2024-02-19 23:00"),
            make_transaction(3, 1, "2024-04-09 01:00", currency="USD"),
            make_transaction(4, 2, "2024-02-20"),
            make_transaction(5, 3, None),
        ),
        [
            (1, 1, at("2024-01-01"), at("2024-02-19 23:00"), 2, 20.0, 50, True),
            (1, 2, at("2024-04-09 01:00"), at("2024-04-09 01:00"), 1, 0.0, 0, False),
            (2, 1, at("2024-02-20"), at("2024-02-20"), 1, 10.0, 49, False),
        ],
    ),
    # At the 20 February cutoff, customers 1 and 2 have been inactive for 50 days, 3 for 49, 4 for 1, and 5 for 2.
    "churn_rule_backtest": (
        make_input_tables(
            make_transaction(1, 1, "2024-01-01"),
            make_transaction(2, 2, "2024-01-01"),
            make_transaction(3, 2, "2024-04-10"),
            make_transaction(4, 3, "2024-01-02"),
            *(make_transaction(400 + n, 4, f"2024-02-{n}") for n in (17, 18, 19, 21)),
            *(make_transaction(500 + n, 5, f"2024-02-{n}") for n in (16, 17, 18)),
            make_transaction(5, 6, "2024-02-21"),
        ),
        [
            ("is_churning", 1, 1, 2, 1, 0, 0.5, 1 / 3),
            ("is_churning_2", 1, 0, 0, 1, 3, 1.0, 1.0),
        ],
    ),
    "repurchase_survival": (
        make_input_tables(
            *(
                make_transaction(n, 1, f"2024-01-0{day_of_month}")
                for n, day_of_month in enumerate([1, 1, 3, 8])
            ),
            make_transaction(5, 2, "2024-01-06"),
            make_transaction(6, 3, "2024-01-01"),
        ),
        [
            ("FI", 0, 5, 0, 1, 1.0),
            ("FI", 2, 4, 1, 1, 0.75),
            ("FI", 5, 2, 1, 0, 0.375),
            ("FI", 7, 1, 0, 1, 0.375),
        ],
    ),
    "cohort_retention": (
        make_input_tables(
            make_transaction(1, 1, "2023-12-31"),
            make_transaction(2, 1, "2024-02-01"),
            make_transaction(3, 1, "2024-02-29", 5.0),
            make_transaction(4, 1, "2025-01-01", currency="USD"),
            make_transaction(5, 3, "2024-02-01"),
            make_transaction(6, 2, None),
            customers=[
                customer(1, signup="2024-01-31"),
                customer(2, signup="2024-1-1"),
                customer(3),
            ],
        ),
        [
            (day("2024-01-01"), month_offset, 2, 1, 0.5, revenue)
            for month_offset, revenue in [(-1, 10.0), (1, 15.0), (12, 0.0)]
        ],
    ),
    "onboarding_funnel": (
        make_input_tables(
            make_transaction(1, 1, "2024-01-08"),
            make_transaction(2, 1, "2024-01-08"),
            make_transaction(3, 2, "2024-01-15 23:00"),
            make_transaction(4, 2, "2024-01-16 01:00"),
            make_transaction(5, 3, None),
            make_transaction(6, 5, "2024-01-01"),
            customers=[
                *(customer(n, signup="2024-01-10") for n in range(1, 5)),
                customer(5),
            ],
        ),
        [
            ("2024-01", "FI", 4, 1, 1, 2, 1.5, 0.5),
            ("unknown", "FI", 1, 0, 1, 0, None, None),
        ],
    ),
    "revenue_cube": (
        make_input_tables(
            make_transaction(1, 1, "2024-01-01"),
            make_transaction(2, 1, None, currency="USD", category=None),
        ),
        [
            (month, country, category, *measures)
            for country in ("FI", "ALL")
            for month, category, *measures in [
                *(
                    (*cell, 1, 1, 10.0, 0)
                    for cell in [
                        ("2024-01", "food"),
                        ("2024-01", "ALL"),
                        ("ALL", "food"),
                    ]
                ),
                *(
                    (*cell, 1, 1, 0.0, 1)
                    for cell in [("unknown", "NA"), ("unknown", "ALL"), ("ALL", "NA")]
                ),
                ("ALL", "ALL", 2, 1, 10.0, 1),
            ]
        ],
    ),
    "infer_currency_as_of": (
        make_input_tables(
            make_transaction(1, 1, "2025-01-10 11:59:59", 100.0, None),
            make_transaction(2, 1, "2025-01-10 12:00:00", 100.0, None),
            make_transaction(3, 1, None, 100.0, None),
            make_transaction(4, 2, "2024-01-01", 100.0, None),
            customers=[customer(1, "DK")],
            customer_feed=with_row_numbers(
                (at("2025-01-10 12:00"), *customer(1, "SE")),
                (at("2025-02-01"), *customer(2, "NO")),
            ),
            transaction_feed=with_row_numbers(
                (at("2025-03-01"), *make_transaction(5, 1, "2025-03-01", 100.0, "DKK"))
            ),
        ),
        [
            (1, 1, at("2025-01-10 11:59:59"), 1, "DK", 100.0, "DKK", 13.4),
            (2, 1, at("2025-01-10 12:00:00"), 2, "SE", 100.0, "SEK", 9.4),
            (3, 1, None, 1, "DK", 100.0, "DKK", 13.4),
            (4, 2, at("2024-01-01"), 1, "NO", 100.0, "NOK", 8.7),
            (5, 1, at("2025-03-01"), 2, "SE", 100.0, "DKK", 13.4),
        ],
    ),
    # The window of 336 hours before and after registration is inclusive; purchases one second outside are excluded.
    "stream_onboarding_purchases": (
        make_input_tables(
            customer_feed=with_row_numbers(
                *((at("2025-01-15"), *customer(n, "SE")) for n in (1, 7, 8))
            ),
            transaction_feed=with_row_numbers(
                *(
                    (at("2025-02-01"), *make_transaction(n, 7, timestamp, 100.0, None))
                    for n, timestamp in enumerate(
                        [
                            "2024-12-31 23:59:59",
                            "2025-01-01",
                            "2025-01-29",
                            "2025-01-29 00:00:01",
                            None,
                        ]
                    )
                )
            ),
        ),
        [
            (7, "SE", at("2025-01-15"), 2, at("2025-01-01"), 18.8),
            (8, "SE", at("2025-01-15"), 0, None, 0.0),
        ],
    ),
    # As of 29 February, customer 1 has been inactive for 50 days and customer 2 for 49.
    "monthly_flag_transitions": (
        make_input_tables(
            make_transaction(1, 1, "2024-01-10", 20.0),
            make_transaction(2, 2, "2024-01-11"),
            make_transaction(3, 3, "2024-02-01", 30.0),
        ),
        [
            (day("2024-01-31"), "new", "active_high_value", 1, 0.5),
            (day("2024-01-31"), "new", "active", 1, 0.5),
            (day("2024-02-29"), "active_high_value", "churning", 1, 1.0),
            (day("2024-02-29"), "active", "active", 1, 1.0),
            (day("2024-02-29"), "new", "active_high_value", 1, 1.0),
        ],
    ),
    "refund_ledger": (
        REFUND_TABLES,
        [
            (1, 1, 1, -5.0, None, "invalid", None, None, None),
            (2, 1, 1, 60.0, at("2024-02-01 09:00"), "credited", 1, 8.04, 8.04),
            (3, 2, 99, 1.0, None, "unmatched", None, None, None),
            (4, 2, 1, 1.0, None, "duplicate_id", None, None, None),
            (5, 3, 1, 60.0, None, "excess", 1, 8.04, 5.36),
            (6, 4, 1, 10.0, None, "excess", 1, 1.34, 0.0),
            (7, 5, 3, 5.0, None, "unconverted", 2, None, None),
        ],
    ),
    "net_spend_after_refunds": (
        REFUND_TABLES,
        [(1, 13.4, 2, 13.4, 0.0, True, False), (2, 12.0, 0, 0.0, 12.0, False, True)],
    ),
    # 1 January 2024 is 365 days before the latest purchase.
    "erase_inactive_customers": (
        make_input_tables(
            make_transaction(1, 1, "2024-01-01", 99.0),
            make_transaction(2, 1, None),
            make_transaction(3, 2, "2024-01-02", 20.0),
            make_transaction(4, 3, "2024-12-31"),
            customers=[*map(customer, (1, 2, 3, 4)), customer(5, signup="2020-01-01")],
        ),
        [
            (1, day("2024-01-01"), True, 2, 0, None, None),
            (2, day("2024-01-02"), False, 0, 1, "2@example.test", True),
            (3, day("2024-12-31"), False, 0, 1, "3@example.test", False),
            (4, None, False, 0, 0, "4@example.test", None),
            (5, day("2020-01-01"), True, 0, 0, None, None),
        ],
    ),
}


@pytest.fixture(scope="module")
def worked(request, spark, tmp_path_factory):
    def run_query(name):
        return QUERIES[name](
            spark, write_folder(input_dir / name, **EXAMPLES[name][0])
        ).toArrow()

    input_dir = tmp_path_factory.mktemp("examples")
    return prefetch_results(request, run_query)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(worked, name):
    assert_rows(worked(name=name), EXAMPLES[name][1])
