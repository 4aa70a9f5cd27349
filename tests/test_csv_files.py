"""Tests for CSV sources and sinks. All records, including the deliberately malformed ones, are synthetic."""

import gzip
import math
import random
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from patronage import (
    MalformedInput,
    load_customers,
    load_transactions,
    read_lines,
    run_cleaning,
)
from patronage.etl.deliveries import CsvSource
from patronage.plans.cleaning_job import read_cleaned_transactions
from patronage.sources import csv_records
from patronage.sources.csv_files import read_csv, write_export
from patronage.sources.schemas import CUSTOMERS, RAW_TRANSACTIONS
from tests.datasets import to_arrow
from tests.support import assert_same_table, collect_sorted_rows

CUSTOMER_HEADER = "customer_id,country,signup_date,email\n"
TRANSACTION_HEADER = "transaction_id,customer_id,amount,currency,timestamp,category\n"

ONE_LINE_TEXTS = [
    None,
    "",
    " ",
    " a ",
    "NA",
    "null",
    '"',
    '""',
    '"a"',
    'a"b',
    '",',
    "\\",
    '\\"',
    "#x",
    "\t",
    "\0",
    "🎁",
]
MULTILINE_TEXTS = [
    "\n",
    "a\nb",
    "a\n\n\nb",
    "a\r\nb",
    "a\rb",
    '"\n"',
    "x\n1,2,3\n",
    "\u2028",
]


@pytest.fixture(params=["whole files", "divided files"])
def session(request, spark):
    """Run each test twice: with files that fit in one partition, and with files split across partitions."""
    if request.param == "whole files":
        return spark
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    return session


def collect_in_file_order(df):
    return [tuple(row) for row in df.orderBy("row_no").drop("row_no").collect()]


@pytest.mark.parametrize(
    "texts",
    [ONE_LINE_TEXTS, ONE_LINE_TEXTS + MULTILINE_TEXTS],
    ids=["one line", "line breaks"],
)
def test_round_trip_preserves_values_and_order(session, tmp_path, texts):
    amounts = [None, 0.1 + 0.2, 1.2e7, 5e-324, -1e308, math.inf, -math.inf]
    rows = [
        (
            2**63 - 1 - i,
            None,
            amounts[i % 7],
            texts[i % len(texts)],
            None,
            texts[-i // 3 % len(texts)],
        )
        for i in range(150)
    ]
    df = session.createDataFrame(
        to_arrow("raw_transactions", [(i, *row) for i, row in enumerate(rows)][::-1])
    )
    write_export(df, str(tmp_path / "export"), ["row_no"])
    assert (
        collect_in_file_order(load_transactions(session, str(tmp_path / "export")))
        == rows
    )
    assert_same_table(
        read_csv(session, str(tmp_path / "export"), RAW_TRANSACTIONS), df.drop("row_no")
    )
    assert_same_table(
        read_csv(session, str(tmp_path / "export" / "*.csv"), RAW_TRANSACTIONS),
        df.drop("row_no"),
    )


def test_each_file_is_parsed_with_its_own_header(session, tmp_path):
    (tmp_path / "a [1].csv").write_bytes(
        b'\xef\xbb\xbf"email",signup_date,country,customer_id\r\n"",,DK,""\r\n\r\n'
    )
    (tmp_path / "b.csv").write_text(
        'shop.name,customer_id,country,signup_date,email\n"North\nend",+2,SE,2020-1-5,b'
    )
    (tmp_path / "c.csv.gz").write_bytes(
        gzip.compress(f"{CUSTOMER_HEADER}3,NO,,c\n".encode())
    )
    (tmp_path / "d.csv").write_text(CUSTOMER_HEADER)
    (tmp_path / "e.csv").write_text("")
    assert collect_in_file_order(load_customers(session, str(tmp_path))) == [
        (None, "DK", None, "", None),
        (2, "SE", "2020-1-5", "b", "North\nend"),
        (3, "NO", None, "c", None),
    ]


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert collect_in_file_order(load_customers(spark, str(tmp_path))) == []


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        (TRANSACTION_HEADER + "x,1,1,EUR,,a\n", "malformed transaction_id: x"),
        (
            TRANSACTION_HEADER + "1,9223372036854775808,1,EUR,,a\n",
            "malformed customer_id",
        ),
        (TRANSACTION_HEADER + "1,1,1.5d,EUR,,a\n", "malformed amount: 1.5d"),
        (
            TRANSACTION_HEADER + ",,-1,EUR,yesterday,a\n",
            "malformed date or time: yesterday",
        ),
        (TRANSACTION_HEADER + '1,1,1,EUR,"",a\n', "malformed date or time"),
        (TRANSACTION_HEADER + "1,1,1\n", "wrong number of fields"),
        (TRANSACTION_HEADER + "1,1,1,EUR,,a,b\n", "wrong number of fields"),
        (TRANSACTION_HEADER.replace("amount", "Amount"), "lacks amount"),
        ("amount," + TRANSACTION_HEADER, "repeats a name"),
    ],
)
def test_rejects_malformed_exports(spark, tmp_path, text, complaint):
    (tmp_path / "transactions.csv").write_text(text)
    with pytest.raises(MalformedInput, match=complaint):
        load_transactions(spark, str(tmp_path / "transactions.csv"))


@pytest.mark.parametrize(("unclosed", "following"), [(1, 2), (2, 2), (2, 100)])
def test_unclosed_quote_raises_instead_of_merging_records(
    session, tmp_path, monkeypatch, unclosed, following
):
    monkeypatch.setattr(csv_records, "_MAX_OPEN_BYTES", 650)
    records = '1,1,1,EUR,,"cut of\n' + "2,1,1,EUR,,a\n" * following
    (tmp_path / "transactions.csv").write_text(TRANSACTION_HEADER + records * unclosed)
    with pytest.raises(MalformedInput, match="A quote in"):
        load_transactions(session, str(tmp_path / "transactions.csv"))


def test_line_endings_do_not_alter_field_values(session, tmp_path):
    header = TRANSACTION_HEADER.encode()
    padding = b",1,1,EUR,,dropped\r\n" * 22
    files = {
        "customers.csv": CUSTOMER_HEADER.encode() + b"1,FI,,\r\n",
        "sales-crlf.csv": header.replace(b"\n", b"\r\n")
        + padding
        + b'1,1,1,EUR,,"a\r\nb"\r\n2,1,1,EUR,,"\r"\r\n',
        "sales-mixed.csv": header
        + padding
        + b'3,1,1,EUR,,"a\n\n\n\n\n\nb"\n4,1,1,EUR,,c\r\n5,1,1,EUR,,\r\n',
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    run_cleaning(
        session,
        str(tmp_path / "customers.csv"),
        str(tmp_path / "sales-*"),
        str(tmp_path / "out"),
    )
    categories = read_cleaned_transactions(session, str(tmp_path / "out")).select(
        "transaction_id", "category"
    )
    assert dict(categories.collect()) == {
        1: "a\r\nb",
        2: "\r",
        3: "a\n\n\n\n\n\nb",
        4: "c",
        5: "NA",
    }


def test_rejects_cr_only_line_endings(session, tmp_path):
    records = TRANSACTION_HEADER.replace("\n", ",note\r") + '1,1,1,EUR,,"a\rb",\r' * 60
    (tmp_path / "transactions.csv").write_bytes(records.encode())
    with pytest.raises(MalformedInput, match="carriage return alone"):
        load_transactions(session, str(tmp_path))


def test_loader_and_file_validation_agree_on_malformed_record_count(session, tmp_path):
    fields = [
        'tv 27"',
        'tv 32"',
        'a"b"c',
        '"a" ',
        ' "a"',
        '"a""b"',
        '"two\nlines"',
        '""',
    ]
    (tmp_path / "transactions.csv").write_text(
        TRANSACTION_HEADER + "".join(f"1,1,1,EUR,,{f}\n" for f in fields * 9)
    )
    validation_result = (
        CsvSource.parse(read_lines(session, str(tmp_path)), "transactions")
        .file_verdicts()
        .first()
    )
    assert (validation_result.records, validation_result.unreadable_records) == (72, 45)
    with pytest.raises(MalformedInput, match="has 45 malformed"):
        load_transactions(session, str(tmp_path))


@pytest.mark.parametrize(
    ("split_bytes", "batch_lines"), [(10**6, 10**4), (10**6, 3), (400, 5), (90, 10**4)]
)
def test_parsing_is_independent_of_split_and_batch_boundaries(
    spark, tmp_path, monkeypatch, split_bytes, batch_lines
):
    monkeypatch.setattr(csv_records, "_MAX_OPEN_BYTES", 200)
    choices = [["a,b"], ['"\n"'], ['a,"\n\n",b'], ['"x\ny","\nz"'], ['tv 27"']]
    choices += [['"' + "long\n" * 35 + '"'], ["c"] * 110]
    # Unclosed quotes: one is detected at the next quoted record, the other stays open past _MAX_OPEN_BYTES.
    choices += [['"cut of', "a,b", '"p\nq"'], ['"cut of', *["a,b"] * 55, 'tv 32"']]
    rng = random.Random(0)
    records = [
        record
        for choice in rng.choices(choices, [9, 9, 9, 4, 2, 1, 1, 2, 1], k=130)
        for record in choice
    ]
    (tmp_path / "a+b.csv").write_text("\n".join(records))

    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_lines))
    actual_rows = read_lines(session, str(tmp_path)).orderBy("line_no").collect()
    assert [row.line_text for row in actual_rows] == records
    assert actual_rows[-1].line_no == "\n".join(records[:-1]).count("\n") + 2
    assert actual_rows[-1].file_name.endswith("/a+b.csv")


def test_line_numbers_are_stable_when_parallelism_changes_between_scans(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text(
        "".join(f"{line_no}\n" for line_no in range(1, 900))
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "3")
    records = csv_records.read_records(session, str(tmp_path)).every
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "7")
    assert sorted(records.select("line_no", "line_text").collect()) == [
        (n, str(n)) for n in range(1, 900)
    ]


def test_raises_when_file_changes_between_scans(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    (tmp_path / "a.csv").write_text("1\n2\n3\n")
    (tmp_path / "b.csv").write_text("4\n")
    records = csv_records.read_records(session, str(tmp_path)).every
    (tmp_path / "a.csv").write_text("12345\n")
    with pytest.raises(SparkRuntimeException, match="changed while it was being read"):
        records.collect()


def test_external_cleaned_files_are_cast_and_validated(spark, tmp_path):
    (tmp_path / "good.csv").write_bytes(
        CUSTOMER_HEADER.encode() + b'1,FI,2020-01-05,"a\r\nb"\r\n'
    )
    (tmp_path / "bad.csv").write_text(CUSTOMER_HEADER + "1,FI,soon,\n")
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path / "good.csv"), CUSTOMERS)
    ) == [(1, "FI", date(2020, 1, 5), "a\r\nb")]
    with pytest.raises(MalformedInput, match="malformed signup_date: soon"):
        read_csv(spark, str(tmp_path / "bad.csv"), CUSTOMERS)


def test_preserves_many_extra_columns_with_arbitrary_names(spark, tmp_path):
    extra_columns = [
        "fault",
        "line_no",
        "fields",
        "other_0",
        *(f"x.{i}" for i in range(60)),
    ]
    (tmp_path / "a.csv").write_text(
        f"{','.join(extra_columns)},{CUSTOMER_HEADER}{','.join(extra_columns)},1,FI,,\n"
    )
    (record,) = load_customers(spark, str(tmp_path)).collect()
    assert [record[name] for name in extra_columns] == extra_columns
