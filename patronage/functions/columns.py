"""Helpers for column references, aliases and map lookups."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, create_map, lit, try_element_at


def lookup(key: Column, mapping: Mapping[str, object], value_type: str) -> Column:
    """Look up ``key`` in a small literal map, returning null if it is missing."""
    literal_map = create_map(*(lit(item) for pair in mapping.items() for item in pair))
    return try_element_at(literal_map.cast(f"map<string, {value_type}>"), key)


def verbatim(name: str) -> Column:
    """Reference a column by its exact name, quoting it so that dots and backticks are treated literally."""
    return col("`" + name.replace("`", "``") + "`")


def alias_columns(expressions: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in ``select`` or ``agg``."""
    return [expression.alias(name) for name, expression in expressions.items()]
