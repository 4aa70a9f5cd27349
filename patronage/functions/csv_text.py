"""Column expressions for strict CSV parsing.

Spark's CSV functions silently repair misplaced quotes, and its casts accept padding and suffixes such as
``1.5d``. Validation must detect these cases, so it uses the patterns below.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    when,
)
from pyspark.sql.types import DoubleType, LongType, StructType

# Possessive quantifiers keep matching linear and avoid stack overflows for fields of any length.
_QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|[^",]*+)'
_INTEGER_PATTERN = r"[+-]?[0-9]++"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_NON_FINITE_PATTERN = r"(?i:[+-]?inf(?:inity)?|nan)"


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if a quote is unclosed or misplaced."""
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),")
    )
    has_valid_quoting = line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    return when(~line.contains('"'), split(line, ",")).when(
        has_valid_quoting, quoted_fields
    )


def has_odd_quotes(line: Column) -> Column:
    """Check whether a line has an odd number of quotes and therefore cannot be a complete record."""
    quote_count = octet_length(line) - octet_length(replace(line, lit('"')))
    return line.contains('"') & (quote_count % 2 == 1)


def opens_quoted_field(line: Column) -> Column:
    """Check whether a line can start a multiline record by ending inside a quoted field."""
    return line.rlike(rf'\A(?:{_FIELD_PATTERN},)*+"{_QUOTED_TEXT_PATTERN}\z')


def closes_quoted_field(line: Column) -> Column:
    """Check whether a line can end a multiline record by closing an open quoted field."""
    return line.rlike(rf'\A{_QUOTED_TEXT_PATTERN}"(?:,{_FIELD_PATTERN})*+\r?\z')


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a field. An empty field becomes null if unquoted, or an empty string if quoted."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).when(field != "", field)


def parse_numbers(schema: StructType, *, non_finite: bool = False) -> dict[str, Column]:
    """Map each long or double field in ``schema`` to an expression parsing its string column; null if invalid.

    ``non_finite`` also accepts ``NaN`` and ``Infinity``, which database exports write for non-finite doubles.
    """
    patterns = {
        LongType(): _INTEGER_PATTERN,
        DoubleType(): (
            f"{_DECIMAL_PATTERN}|{_NON_FINITE_PATTERN}"
            if non_finite
            else _DECIMAL_PATTERN
        ),
    }
    parsed_columns = {}
    for field in schema:
        if pattern := patterns.get(field.dataType):
            text = col(field.name)
            parsed_columns[field.name] = when(
                text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(field.dataType)
            )
    return parsed_columns
