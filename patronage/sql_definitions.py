"""Reference SQL definitions of the queries, in DuckDB's dialect. The tests validate Spark's results against them.

Each definition is in the ``sql`` folder next to its query and may select from other definitions by name.
A directive such as ``-- substitute: raw_customers = sound_customer_records`` reuses them on a different input.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from pathlib import Path

from patronage.sources.schemas import INPUT_TABLES

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_SOURCE_PATTERN = re.compile(r"\b(?:FROM|JOIN) (\w+)")
_SUBSTITUTE_PATTERN = re.compile(r"^-- substitute: (\w+) = (\w+)$", re.MULTILINE)


def has_definition(name: str) -> bool:
    """Return whether the query has a SQL definition. Estimates and trained models cannot be expressed in SQL."""
    return name in _SQL_FILES


def render_definition(name: str, overrides: Mapping[str, str] | None = None) -> str:
    """Render a self-contained statement over the input tables. ``overrides`` maps names to replacement SQL."""
    if name in INPUT_TABLES:
        return f"SELECT * FROM {name}"
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    inherited = dict(overrides or {})
    overrides = inherited | {
        old: render_definition(new, inherited)
        for old, new in _SUBSTITUTE_PATTERN.findall(sql)
    }
    ctes = [
        f"{source} AS (\n{overrides.get(source) or render_definition(source, overrides)}\n)"
        for source in dict.fromkeys(_SOURCE_PATTERN.findall(sql))
        if source in overrides or source in _SQL_FILES
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql}\n)" if ctes else sql
