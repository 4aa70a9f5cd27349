"""Small test datasets. All names, addresses and malformed records are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from patronage.sources.schemas import INPUT_TABLES, RAW_CUSTOMERS, RAW_TRANSACTIONS

HOUSE_ACCOUNT = 7

COUNTRIES = ["DK", "dk", "Fi", "FI", "SE", "se", "NO", "no", " se", "US", "", None]
CURRENCIES = [
    "EUR",
    "eur",
    "DKK",
    "sek",
    "NOK",
    "NOK",
    "USD",
    "gbp",
    " SEK",
    "€",
    "na",
    "NA",
    "",
    None,
]
CATEGORIES = [
    *[
        "Food",
        "FOOD",
        "books",
        "toys",
        "Café",
        "cafe\u0301",
        "NA",
        "na",
        "",
        None,
        " ",
        "null",
        "ALL",
        "#promo",
    ],
    *[
        "Home, garden",
        'Screens 27"',
        '"',
        "toys\\",
        "two\nlines",
        "carriage\r\nreturn",
        "🎁",
        "～",
        "x" * 3000,
    ],
]
AMOUNTS = [0.125, 0.001, 2.675, 10.0, 10.0, 10.0, 49.9, 12_345_678.91, 0.0, -5.0, None]
BAD_DATES = [
    "",
    "2025-02-29",
    "20250115",
    "2024-1-1 ",
    "2024-01-01\n",
    "24-01-01",
    "2024-01-01 00:00:00",
]
BAD_TIMES = [
    "",
    "2025-01-17",
    "2025-01-17T09:30:00",
    "2025-01-17 24:00:00",
    "2025-1-1 0:0:60",
    "2025-01-17 09:30:00.5",
]
BAD_NUMBERS = [
    "x",
    " 5",
    "1,5",
    "1.5d",
    "NaN",
    "٣",
    "--1",
    "1e",
    ".",
    "9223372036854775808",
    "+12",
    "1.",
    ".5",
    "1E2",
]

# In Europe/Stockholm, the first of these times does not exist and the second occurs twice.
DST_TRANSITIONS = [datetime(2024, 3, 31, 2, 30), datetime(2024, 10, 27, 2, 30)]
FEED_START = datetime(2025, 1, 1)


def to_arrow(name: str, rows: list[tuple]) -> pa.Table:
    """Convert an input table's rows, given as tuples in schema order, to an Arrow table."""
    schema = to_arrow_schema(INPUT_TABLES[name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_folder(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all input tables to a data directory. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            to_arrow(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def with_positions(rows: list[tuple]) -> list[tuple]:
    """Prepend an increasing, non-consecutive position to each row."""
    return [(3 * index - 5, *row) for index, row in enumerate(rows)]


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate all input tables with many nulls, ties, duplicates and unusual strings.

    The data is skewed, with a third of the rows on one account.
    """
    rng = random.Random(seed)
    customers = [_random_customer(rng, highest_id=60) for _ in range(110)] + [
        (HOUSE_ACCOUNT, "SE", None, None)
    ]
    transactions = [
        _random_transaction(rng, highest_id=1500, start=datetime(2024, 1, 1))
        for _ in range(1200)
    ]
    feed_customers = [
        _random_customer(rng, highest_id=90, faulty=True) for _ in range(150)
    ]
    feed_transactions = [
        _random_transaction(rng, 2200, datetime(2024, 9, 1), faulty=True)
        for _ in range(900)
    ]
    rates = [
        (
            rng.choice(["DKK", "dkk", "SEK", "USD", "GBP", "EUR", " SEK", None]),
            rng.choice(
                [date(2024, 2, 1) + timedelta(days=9 * rng.randrange(30))] * 9 + [None]
            ),
            rng.choice(
                [rng.uniform(0.05, 1.3)] * 9
                + [0.0, -1.0, float("nan"), float("inf"), None]
            ),
        )
        for _ in range(200)
    ]
    tables = {
        "raw_customers": with_positions(customers),
        "raw_transactions": with_positions(transactions),
        "customer_feed": _as_feed(rng, feed_customers),
        "transaction_feed": _as_feed(rng, feed_transactions),
        "customer_csv_lines": _as_csv_lines(rng, RAW_CUSTOMERS.names, feed_customers),
        "transaction_csv_lines": _as_csv_lines(
            rng, RAW_TRANSACTIONS.names, feed_transactions
        ),
        "exchange_rates": with_positions(rates),
    }
    tables = {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
    return tables | {
        "raw_refunds": with_positions(
            [_random_refund(rng, transactions) for _ in range(700)]
        )[::-1]
    }


def _random_refund(rng: random.Random, transactions: list[tuple]) -> tuple:
    transaction_id, _, paid, *_ = rng.choice(transactions[: rng.choice([4, 300, 300])])
    amount = rng.choice([paid, (paid or 0) / 3, (paid or 0) / 90, rng.choice(AMOUNTS)])
    timestamp = rng.choice(["2024-03-31 02:30:00", "2024-5-6 7:8:9", None, *BAD_TIMES])
    return (
        rng.choice([rng.randrange(1500)] * 20 + [5, None]),
        transaction_id,
        amount,
        timestamp,
    )


def _random_customer_id(rng: random.Random, highest_id: int) -> int | None:
    return rng.choice(
        [HOUSE_ACCOUNT] * 10 + [rng.randrange(-2, highest_id)] * 18 + [2**63 - 1, None]
    )


def _random_customer(
    rng: random.Random, highest_id: int, faulty: bool = False
) -> tuple:
    signup_dates = [
        "2023-12-31",
        "2024-1-5",
        "2024-02-29",
        "2024-07-01",
        "0987-06-05",
        None,
    ]
    emails = [f"User{rng.randrange(70)}@Example.test"] * 8 + [
        "none@example.test",
        ' "Å, B" <a@b.test> ',
        "",
        None,
    ]
    signup_date = rng.choice(
        BAD_DATES if faulty and rng.random() < 0.1 else signup_dates
    )
    return (
        _random_customer_id(rng, highest_id),
        rng.choice(COUNTRIES),
        signup_date,
        rng.choice(emails),
    )


def _random_transaction(
    rng: random.Random, highest_id: int, start: datetime, faulty: bool = False
) -> tuple:
    offset = timedelta(
        days=rng.choice([1, 10]) * rng.randrange(24),
        seconds=rng.choice([0, 0, 1, 60, 61, 86399]),
    )
    event_time = rng.choice([start + offset] * 8 + DST_TRANSITIONS)
    unpadded = "{}-{}-{} {}:{}:{}".format(*event_time.timetuple())
    timestamps = (
        BAD_TIMES
        if faulty and rng.random() < 0.08
        else [str(event_time)] * 12 + [unpadded, None]
    )
    return (
        rng.choice([2**53 + rng.randrange(highest_id)] * 30 + [-(2**63), None]),
        _random_customer_id(rng, 95),
        rng.choice([round(rng.lognormvariate(3, 1.5), 2), rng.choice(AMOUNTS)]),
        rng.choice(CURRENCIES),
        rng.choice(timestamps),
        rng.choice([rng.choice(CATEGORIES)] * 5 + [f"note {rng.randrange(150)}"]),
    )


def _as_feed(rng: random.Random, records: list[tuple]) -> list[tuple]:
    def random_arrival_time() -> datetime:
        return FEED_START + timedelta(
            days=rng.randrange(90), microseconds=rng.choice([0, 0, 1, 9 * 10**9])
        )

    messages = [
        (feed_no, random_arrival_time(), *record)
        for feed_no, *record in with_positions(records)
    ]
    return messages + rng.choices(messages, k=len(messages) // 8)


def _as_csv_lines(
    rng: random.Random, columns: list[str], records: list[tuple]
) -> list[tuple]:
    def format_field(value: object) -> str:
        if isinstance(value, int | float) and rng.random() < 0.04:
            value = rng.choice(BAD_NUMBERS)
        text = "" if value is None else str(value).replace("\n", " ").replace("\r", " ")
        should_quote = (
            value == "" or any(char in text for char in '",') or rng.random() < 0.1
        )
        return '"' + text.replace('"', '""') + '"' if should_quote else text

    def maybe_corrupt(line: str) -> str:
        return rng.choice(
            [line] * 50
            + ["", " ", line + ",", line + '"', '"' + line, line.rpartition(",")[0]]
        )

    headers = [
        columns,
        columns[::-1],
        ["note", *columns, "other"],
        [*columns[1:], columns[0]],
        columns[1:],
        [*columns, columns[0]],
    ]
    lines = [
        ("lonely.csv", ",".join(columns)),
        ("blank.csv", ""),
        ("unclosed.csv", '"' + ",".join(columns)),
    ]
    for index, header in enumerate(headers):
        lines.append(
            (
                f"{index}.csv",
                "\ufeff" * (index % 2) + ",".join(map(format_field, header)),
            )
        )
    for record in records:
        index = rng.choices(range(len(headers)), [9, 3, 3, 3, 1, 1])[0]
        values = dict(zip(columns, record), note="see, \\ receipt", other=None)
        lines.append(
            (
                f"{index}.csv",
                maybe_corrupt(
                    ",".join(format_field(values[name]) for name in headers[index])
                ),
            )
        )
    return with_positions([*lines, ("blank.csv", ",".join(columns))])
