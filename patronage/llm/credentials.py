"""Detect secrets in text by linking the components of multipart credentials.

*Strong* patterns are specific enough to report on their own. Usernames, short passwords, high-entropy tokens and
hosts are *weak* matches, reported only when a secret appears near an access identifier or an endpoint. Each match
is expanded to a search window clipped to its scope, and an interval join links these windows to complementary
matches. Scopes never span documents, so no shuffle is needed.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Callable, Iterable
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    arrow_udf,
    col,
    concat,
    greatest,
    lit,
    struct,
    substr,
    when,
)

from patronage.llm.expressions import let

STRONG_KINDS = ("assign", "access", "hex")
KINDS = (*STRONG_KINDS, "identifier", "weak_secret", "endpoint")

_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_IGNORE_CASE_FLAGS = re.IGNORECASE | re.ASCII

# Strong patterns: a named secret with a value of 8 or more characters, an access key ID, or a long hex string.
_SECRET_ASSIGNMENT_PATTERN = re.compile(
    rf"(password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)",
    _IGNORE_CASE_FLAGS,
)
_MIN_SECRET_LENGTH = 8
_AWS_ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX_PATTERN = re.compile(r"[0-9a-f]{32,}")

# Weak patterns, in key-value and URL form. Group 1 captures the credential component.
_ASSIGNED_VALUE_PATTERN = rf"""{_ASSIGNMENT_OPERATOR}([^\s"',;&]+)"""
_WEAK_SECRET_PATTERNS = (
    re.compile(
        rf"(?:pass(?:word|wd|phrase)?|pwd|secret|token|(?:api|access|account|secret)_?key){_ASSIGNED_VALUE_PATTERN}",
        _IGNORE_CASE_FLAGS,
    ),
    re.compile(r"://[^\s/:@]*+:([^\s/@]++)@"),
)
_IDENTIFIER_PATTERNS = (
    re.compile(
        rf"(?:user(?:_?name)?|login|account(?:_?name)?|(?:u|user.?|client_?|app_?|key_?)id){_ASSIGNED_VALUE_PATTERN}",
        _IGNORE_CASE_FLAGS,
    ),
    re.compile(r"://([^\s/:@]++):[^\s/@]++@"),
)
_ENDPOINT_PATTERNS = (
    re.compile(
        rf"(?:host(?:name)?|server|endpoint){_ASSIGNMENT_OPERATOR}([\w.-]++(?::\d+)?)(?!://)",
        _IGNORE_CASE_FLAGS,
    ),
    re.compile(r"://(?:[^\s/@]++@)?([\w.-]+(?::\d+)?)", re.ASCII),
)
_BARE_TOKEN_PATTERN = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
_MIN_TOKEN_ENTROPY = 3.8

# A scope ends at a blank line or before a section header such as [database].
_SCOPE_BOUNDARY_PATTERN = re.compile(r"\n(?=[ \t\r]*+\n|\[[^\]\n]*+\][ \t\r]*+\n)")

_Span = tuple[int, int]


def with_secrets(docs: DataFrame, max_distance: int = 200) -> DataFrame:
    """Add ``secrets``, an array of (``kind``, ``start``, ``end``) structs sorted by start, then by ``KINDS`` order.

    Offsets are zero-based code points, and ``end`` is exclusive. Matches are linked if they share a scope and are
    fewer than ``max_distance`` characters apart. Weak matches that overlap a strong match are dropped. Null or
    empty text yields an empty array, and duplicate rows get the same result. Runtime is roughly linear in text length.
    """
    return docs.withColumn("secrets", _detect_secrets(max_distance))


def redact_secrets(
    docs: DataFrame, mask: str = "[SECRET]", max_distance: int = 200
) -> DataFrame:
    """Replace the spans ``with_secrets`` detects in ``text`` with ``mask``, merging overlaps and preserving nulls."""
    text = col("text")

    def redact_spans(spans: Column) -> Column:
        def merge(acc: Column, span: Column) -> Column:
            segment = concat(
                substr(text, acc["end"] + 1, span["start"] - acc["end"]), lit(mask)
            )
            segments = when(span["start"] < acc["end"], acc["pieces"]).otherwise(
                array_append(acc["pieces"], segment)
            )
            return struct(
                segments.alias("pieces"), greatest(acc["end"], span["end"]).alias("end")
            )

        def finish(acc: Column) -> Column:
            return concat(array_join(acc["pieces"], ""), substr(text, acc["end"] + 1))

        initial = struct(
            array().cast("array<string>").alias("pieces"), lit(0).alias("end")
        )
        return aggregate(spans, initial, merge, finish)

    return docs.withColumn("text", let(_detect_secrets(max_distance), redact_spans))


def _detect_secrets(max_distance: int) -> Column:
    @arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def scan(texts: pa.Array) -> pa.Array:
        span_type = pa.struct(
            {"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}
        )
        return pa.array(
            [_scan(text.as_py() or "", max_distance) for text in texts],
            pa.list_(span_type),
        )

    return scan(col("text").cast("string"))


def _scan(text: str, max_distance: int) -> list[tuple[str, int, int]]:
    # Narrow the search: the slowest patterns all require "=" or ":", and hex strings only occur inside bare tokens.
    config_text = text if "=" in text or ":" in text else ""
    token_matches = list(_BARE_TOKEN_PATTERN.finditer(text))
    assignments = [
        match.span()
        for match in _SECRET_ASSIGNMENT_PATTERN.finditer(config_text)
        if len(match[2]) >= _MIN_SECRET_LENGTH
    ]
    access_keys = [match.span() for match in _AWS_ACCESS_KEY_PATTERN.finditer(text)]
    hex_spans = [
        match.span()
        for token in token_matches
        for match in _HEX_PATTERN.finditer(text, *token.span())
    ]
    high_entropy_spans = [
        token.span() for token in token_matches if _is_high_entropy(token[0])
    ]
    named_secrets = _drop_overlapping_spans(
        _find_spans(config_text, _WEAK_SECRET_PATTERNS),
        assignments + access_keys + hex_spans,
    )
    weak_secrets = named_secrets + _drop_overlapping_spans(
        high_entropy_spans, assignments + access_keys + hex_spans + named_secrets
    )

    spans_by_kind = [assignments, access_keys, hex_spans]
    if secrets := assignments + hex_spans + weak_secrets:
        identifiers = _drop_overlapping_spans(
            _find_spans(text, _IDENTIFIER_PATTERNS),
            assignments + access_keys + hex_spans + named_secrets,
        )
        endpoints = _drop_overlapping_spans(
            _find_spans(text, _ENDPOINT_PATTERNS), secrets + access_keys
        )
        weak_secrets = _drop_overlapping_spans(weak_secrets, identifiers)
        scope_bounds = [
            0,
            *(match.end() for match in _SCOPE_BOUNDARY_PATTERN.finditer(text)),
            len(text),
        ]
        spans_by_kind += [
            _filter_nearby_spans(
                identifiers,
                assignments + hex_spans + weak_secrets,
                scope_bounds,
                max_distance,
            ),
            _filter_nearby_spans(
                weak_secrets,
                access_keys + identifiers + endpoints,
                scope_bounds,
                max_distance,
            ),
            _filter_nearby_spans(
                endpoints,
                assignments + hex_spans + weak_secrets,
                scope_bounds,
                max_distance,
            ),
        ]
    sorted_spans = sorted(
        (start, kind, end)
        for kind, spans in enumerate(spans_by_kind)
        for start, end in spans
    )
    return [(KINDS[kind], start, end) for start, kind, end in sorted_spans]


def _filter_nearby_spans(
    spans: list[_Span],
    other_spans: list[_Span],
    scope_bounds: list[int],
    max_distance: int,
) -> list[_Span]:
    """Keep spans closer than ``max_distance`` to any of ``other_spans`` in the same scope (an interval semi join)."""

    def expand_span(start: int, end: int) -> _Span:
        scope = bisect_right(scope_bounds, start)
        return max(start - max_distance, scope_bounds[scope - 1]), min(
            end + max_distance, scope_bounds[scope]
        )

    overlaps = _make_overlap_predicate(other_spans)
    return [span for span in spans if overlaps(*expand_span(*span))]


def _drop_overlapping_spans(
    spans: list[_Span], other_spans: list[_Span]
) -> list[_Span]:
    overlaps = _make_overlap_predicate(other_spans)
    return [span for span in spans if not overlaps(*span)]


def _make_overlap_predicate(spans: list[_Span]) -> Callable[[int, int], bool]:
    spans = sorted(spans)
    starts = [start for start, _ in spans]
    max_ends = list(accumulate((end for _, end in spans), max, initial=0))
    return lambda start, end: max_ends[bisect_left(starts, end)] > start


def _find_spans(text: str, patterns: Iterable[re.Pattern]) -> list[_Span]:
    return list(
        {match.span(1) for pattern in patterns for match in pattern.finditer(text)}
    )


def _is_high_entropy(token: str) -> bool:
    has_mixed_chars = (
        token != token.lower()
        and token != token.upper()
        and any(map(str.isdigit, token))
    )
    char_probs = (count / len(token) for count in Counter(token).values())
    return (
        has_mixed_chars
        and -sum(prob * math.log2(prob) for prob in char_probs) >= _MIN_TOKEN_ENTROPY
    )
