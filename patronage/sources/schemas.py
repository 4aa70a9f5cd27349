"""Explicit schema definitions. The library never infers types from data."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns`` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The columns that define row order in an export and in a feed.
EXPORT_ORDER = ("row_no",)
FEED_ORDER = ("received_at", "feed_no")

RAW_CUSTOMERS = build_schema(
    customer_id=LongType(),
    country=StringType(),
    signup_date=StringType(),
    email=StringType(),
)

RAW_TRANSACTIONS = build_schema(
    transaction_id=LongType(),
    customer_id=LongType(),
    amount=DoubleType(),
    currency=StringType(),
    timestamp=StringType(),
    category=StringType(),
)

CUSTOMERS = build_schema(
    customer_id=LongType(),
    country=StringType(),
    signup_date=DateType(),
    email=StringType(),
)

TRANSACTIONS = build_schema(
    transaction_id=LongType(),
    customer_id=LongType(),
    amount=DoubleType(),
    currency=StringType(),
    timestamp=TimestampNTZType(),
    category=StringType(),
    amount_in_eur=DoubleType(),
)

RFM_MEASURES = build_schema(
    total_spend=DoubleType(),
    avg_transaction_amount=DoubleType(),
    std_transaction_amount=DoubleType(),
    min_transaction_amount=DoubleType(),
    max_transaction_amount=DoubleType(),
    transaction_count=LongType(),
    first_transaction_date=TimestampNTZType(),
    last_transaction_date=TimestampNTZType(),
    days_since_last_transaction=LongType(),
    customer_tenure_days=LongType(),
    mean_interevent_days=DoubleType(),
    std_interevent_days=DoubleType(),
    preferred_category=StringType(),
    preferred_currency=StringType(),
)

FLAGS = build_schema(
    is_high_value=BooleanType(),
    is_churning=BooleanType(),
    is_churning_2=BooleanType(),
    has_single_transaction=BooleanType(),
)

CUSTOMER_FEATURES = build_schema(
    build_schema(
        customer_id=LongType(),
        email=StringType(),
        country=StringType(),
        signup_date=DateType(),
    ),
    RFM_MEASURES,
    FLAGS,
)

_EXPORT_POSITION = build_schema(row_no=LongType())
_FEED_POSITION = build_schema(feed_no=LongType(), received_at=TimestampNTZType())
_CSV_LINES = build_schema(
    line_no=LongType(), file_name=StringType(), line_text=StringType()
)

# Schemas of the tables in a data folder, keyed by table name.
INPUT_TABLES = {
    "raw_customers": build_schema(_EXPORT_POSITION, RAW_CUSTOMERS),
    "raw_transactions": build_schema(_EXPORT_POSITION, RAW_TRANSACTIONS),
    "raw_refunds": build_schema(
        _EXPORT_POSITION,
        refund_id=LongType(),
        transaction_id=LongType(),
        amount=DoubleType(),
        timestamp=StringType(),
    ),
    "customer_feed": build_schema(_FEED_POSITION, RAW_CUSTOMERS),
    "transaction_feed": build_schema(_FEED_POSITION, RAW_TRANSACTIONS),
    "customer_csv_lines": _CSV_LINES,
    "transaction_csv_lines": _CSV_LINES,
    "exchange_rates": build_schema(
        rate_no=LongType(),
        currency=StringType(),
        rate_date=DateType(),
        rate_to_eur=DoubleType(),
    ),
}
