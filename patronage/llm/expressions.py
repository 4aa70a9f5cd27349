"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_count,
    transform,
    translate,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(column: str) -> Column:
    """Return ``column`` with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def count_matches(text: Column, pattern: str) -> Column:
    """Return the number of matches of ``pattern`` in ``text`` as a bigint."""
    return regexp_count(text, lit(pattern)).cast("bigint")


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only, so the result is independent of locale and Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Inside a higher-order array function, Spark would otherwise re-evaluate it for each element.
    """
    return transform(array(value), lambda bound: body(bound))[0]
