"""Ingestion of CSV deliveries from shops: record parsing, quarantine and file-level validation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, get, lit, when

from patronage.etl.cleaning import unparseable_time
from patronage.sources.csv_lines import LINE_COLUMNS, file_headers, parse_records
from patronage.sources.schemas import RAW_CUSTOMERS, RAW_TRANSACTIONS
from patronage.sources.scratch import stage

_SCHEMAS = {"customers": RAW_CUSTOMERS, "transactions": RAW_TRANSACTIONS}
_OPTIONAL_COLUMNS = ("note",)


@dataclass(frozen=True)
class CsvSource:
    """The parsed CSV files of one source, ``customers`` or ``transactions``.

    A record's ``fault`` column holds its parse error, if any. Its ``reason`` column holds the quarantine reason
    that excludes it from cleaning: either that parse error or ``unparseable_date``.
    """

    source: str
    headers: DataFrame
    records: DataFrame

    @classmethod
    def parse(cls, lines: DataFrame, source: str) -> CsvSource:
        """Validate each file's header against the source schema, and parse every record once."""
        schema = _SCHEMAS[source]
        headers = file_headers(lines, schema)
        optional_columns = [
            get("optional", index).alias(name)
            for index, name in enumerate(_OPTIONAL_COLUMNS)
        ]
        reason = coalesce(
            "fault", when(unparseable_time(schema).isNotNull(), "unparseable_date")
        )
        records = parse_records(lines, headers, schema, _OPTIONAL_COLUMNS).drop(
            "malformed_text"
        )
        return cls(
            source,
            headers,
            stage(
                records.select("*", *optional_columns, reason.alias("reason")).drop(
                    "optional"
                )
            ),
        )

    def readable(self) -> DataFrame:
        """Return the typed but uncleaned records, with their line number and file name."""
        return self.records.filter(col("fault").isNull()).drop(
            "line_text", "fault", "reason"
        )

    def count_unreadable(self) -> int:
        """Count the malformed records that ``readable`` excludes."""
        return self.records.filter(col("fault").isNotNull()).count()

    def sound(self) -> DataFrame:
        """Return the non-quarantined records for cleaning, with ``line_no`` as the ordering column."""
        return self.records.filter(col("reason").isNull()).select(
            "line_no", *_SCHEMAS[self.source].names
        )

    def quarantined(self) -> DataFrame:
        """Return the rejected records with their raw text and quarantine reason."""
        rejected = self.records.filter(col("reason").isNotNull())
        return rejected.select(
            lit(self.source).alias("source"), *LINE_COLUMNS, "reason"
        )

    def file_verdicts(self) -> DataFrame:
        """Return one row per file with its bad record counts and whether it passes strict validation."""
        is_rejected = col("reason").isNotNull()
        counts = self.records.groupBy("file_name").agg(
            count("*").alias("records"),
            count("fault").alias("unreadable_records"),
            count_if(is_rejected & col("fault").isNull()).alias("unparseable_dates"),
            F.min(when(is_rejected, col("line_no"))).alias("first_bad_line_no"),
        )
        files = self.headers.select("file_name", "header_ok").join(
            counts, "file_name", "left"
        )
        return files.fillna(
            0, ["records", "unreadable_records", "unparseable_dates"]
        ).select(
            lit(self.source).alias("source"),
            "*",
            (col("header_ok") & col("first_bad_line_no").isNull()).alias("accepted"),
        )
