"""Record boundary detection and ordering for CSV files read in parallel.

The same grammar applies to files of any size. A line ends with LF or CRLF. A line that leaves a quoted field open
continues up to the next line with an odd number of quotes, provided that line closes the field; embedded line
breaks are preserved. Every other line is a separate record, so an unmatched quote corrupts only one record.

A task reads one *split*, a byte range of one file, without access to adjacent splits. It merges the lines whose
record boundaries are unambiguous. The few boundary lines that may belong to a record in an adjacent split are
flagged as ``loose``, and only those are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    raise_error,
    replace,
    url_decode,
    when,
)

from patronage.functions.csv_text import (
    closes_quoted_field,
    has_odd_quotes,
    opens_quoted_field,
)
from patronage.session import with_deterministic_splits
from patronage.sources.scratch import stage, stage_with_metrics

# A quote left open for more bytes than this is treated as unmatched, and its line as a malformed record.
_MAX_OPEN_BYTES = 2 * 2**20

# At Spark's default split size this is 128 TB of text.
_MAX_BROADCAST_SPLITS = 2**20

# Bit flags for a line's quote role. A line such as ``a,"`` can both open and close a field.
_ODD, _OPENS, _CLOSES = 1, 2, 4

_RECORD_SCHEMA = "place bigint, text string, loose boolean"
# A split's ID is the ``place`` of its first line. Only its summary row populates the last three columns.
_RECORD_OR_SUMMARY_SCHEMA = (
    f"{_RECORD_SCHEMA}, split bigint, file_name string, start bigint, lines bigint"
)


class MalformedInput(ValueError):
    """An input file does not conform to its declared schema."""


class Records(NamedTuple):
    """All non-empty records (``every``), and a few per split that include each file's first record (``leading``).

    Both have ``file_name``, ``line_text`` and the ``line_no`` on which the record starts. Lines are numbered from 1
    across all files, in file-name order.
    """

    every: DataFrame
    leading: DataFrame


def read_records(spark: SparkSession, path: str) -> Records:
    """Read the records of the files under ``path`` without materializing their text.

    An initial scan stages only a summary of each split and its boundary lines. ``every`` rescans the files each
    time it is evaluated, so materialize any results derived from it.

    Raises:
        MalformedInput: If a file uses CR-only line endings.
    """
    text_df = with_deterministic_splits(spark).read.text(path, lineSep="\n")
    lines = text_df.select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("start"),
        monotonically_increasing_id().alias("place"),
        make_valid_utf8("value").alias("text"),
        _quote_role(col("value")),
    )
    # Union onto an empty DataFrame to bind the result to the caller's session.
    lines = spark.createDataFrame([], lines.schema).limit(0).union(lines)
    scanned_df = lines.mapInArrow(_join_within_splits, _RECORD_OR_SUMMARY_SCHEMA)
    is_summary = col("lines").isNotNull()
    has_bare_cr = (col("start") == 0) & _strip_carriage_return().contains("\r")
    staged_df, metrics = stage_with_metrics(
        scanned_df.filter(is_summary | col("loose")),
        splits=count_if(is_summary),
        loose=count_if("loose"),
        unreadable=F.min(when(has_bare_cr, col("file_name"))),
    )
    if metrics["unreadable"]:
        raise MalformedInput(
            f"The lines of {metrics['unreadable']} end with a carriage return alone; use LF or CRLF."
        )

    splits = stage(_with_line_offsets(staged_df.filter(is_summary)))
    offsets = splits.select("split", "file_name", "shift")
    offsets = (
        broadcast(offsets) if metrics["splits"] <= _MAX_BROADCAST_SPLITS else offsets
    )
    records = Records(
        _finished(
            _with_file_positions(
                scanned_df.filter(~is_summary & ~col("loose")), offsets
            )
        ),
        _finished(splits),
    )
    if not metrics["loose"]:
        return records

    boundary_lines = _with_file_positions(staged_df.filter("loose"), offsets)
    boundary_lines = boundary_lines.select(
        "file_name", lit(0).alias("start"), "place", "text", _quote_role(col("text"))
    )
    sorted_lines = boundary_lines.repartition("file_name").sortWithinPartitions("place")
    boundary_records = stage(
        _finished(
            sorted_lines.mapInArrow(
                _join_across_splits, f"{_RECORD_SCHEMA}, file_name string"
            )
        )
    )
    return Records(*(df.union(boundary_records) for df in records))


def _with_line_offsets(summaries: DataFrame) -> DataFrame:
    """Add ``shift``, the offset from ``place`` to the line number.

    The sort covers one row per split, so it is bounded by the number of splits that Spark schedules.
    """
    decoded_df = summaries.withColumn(
        "file_name", url_decode(replace("file_name", lit("+"), lit("%2B")))
    )
    window = Window.partitionBy("loose").orderBy("file_name", "start")
    offset = F.sum("lines").over(window) - col("lines") + 1 - col("split")
    return decoded_df.withColumns({"shift": offset, "place": col("place") + offset})


def _with_file_positions(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """Add each record's file name and line number. A record from an unknown split raises rather than being dropped."""
    joined_df = records.drop("file_name").join(offsets, "split", "left")
    file_changed_error = raise_error("A CSV file changed while it was being read.")
    return joined_df.withColumns(
        {
            "file_name": coalesce("file_name", file_changed_error),
            "place": expr("place + nvl(shift, 0)"),
        }
    )


def _finished(records: DataFrame) -> DataFrame:
    output_df = records.select(
        col("place").alias("line_no"),
        "file_name",
        _strip_carriage_return().alias("line_text"),
    )
    return output_df.filter(col("line_text") != "")


def _strip_carriage_return() -> Column:
    return expr(r"if(endswith(text, chr(13)), left(text, length(text) - 1), text)")


def _quote_role(line: Column) -> Column:
    role = (
        _ODD
        + _OPENS * opens_quoted_field(line).cast("int")
        + _CLOSES * closes_quoted_field(line).cast("int")
    )
    return when(has_odd_quotes(line), role).otherwise(0).alias("role")


def _join_within_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each split's records, then a summary row that repeats its first unambiguous, non-empty record."""
    for (file_name, start, _), run in groupby(
        _iter_consecutive_slices(batches), itemgetter(0)
    ):
        summary = {"file_name": file_name, "start": start, "lines": 0, "loose": False}
        for records, line_count in _join_lines(
            map(itemgetter(1), run), sure=start == 0
        ):
            summary["lines"] += line_count
            split_id = summary.setdefault("split", records["place"][0].as_py())
            if "text" not in summary:
                is_usable = pc.invert(
                    pc.or_(
                        records["loose"],
                        pc.is_in(records["text"], pa.array(["", "\r"])),
                    )
                )
                summary.update(*records.filter(is_usable)[:1].to_pylist())
            summary_types = {
                "file_name": pa.string(),
                "start": pa.int64(),
                "lines": pa.int64(),
            }
            records = records.append_column("split", pa.repeat(split_id, len(records)))
            for name, data_type in summary_types.items():
                records = records.append_column(name, pa.nulls(len(records), data_type))
            yield records
        yield pa.RecordBatch.from_pylist([summary], records.schema)


def _join_across_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (file_name, *_), run in groupby(
        _iter_consecutive_slices(batches), itemgetter(0)
    ):
        for records, _ in _join_lines(map(itemgetter(1), run), sure=True):
            yield records.append_column("file_name", pa.repeat(file_name, len(records)))


def _iter_consecutive_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Yield batch slices with a grouping key that is constant across consecutive lines of one split."""
    row_count = 0
    for batch in batches:
        id_offsets = pa.array(
            batch["place"].to_numpy() - np.arange(row_count, row_count + len(batch))
        )
        keys, row_count = (
            batch["file_name"],
            batch["start"],
            id_offsets,
        ), row_count + len(batch)
        key_changed = np.any(
            [np.asarray(pc.not_equal(key[1:], key[:-1])) for key in keys], axis=0
        )
        for start, end in pairwise([0, *np.flatnonzero(key_changed) + 1, len(batch)]):
            yield tuple(key[start].as_py() for key in keys), batch.select(
                ["place", "text", "role"]
            )[start:end]


def _join_lines(
    run: Iterable[pa.RecordBatch], sure: bool
) -> Iterator[tuple[pa.RecordBatch, int]]:
    """Merge lines into records, yielding each batch with its input line count.

    Set ``sure`` if ``run`` is known to start outside a quoted field.
    """
    pending = None
    for batch in run:
        lines = pa.concat_batches([pending, batch]) if pending else batch
        roles = lines["role"].to_numpy()
        end_offsets = np.cumsum(pc.binary_length(lines["text"]).to_numpy() + 1)
        is_record_start = np.ones(len(lines), bool)
        loose = 0
        open_index = None
        last_odd_end = 0
        for i in np.flatnonzero(roles):
            opens = roles[i] & _OPENS
            closes = (
                roles[i] & _CLOSES and end_offsets[i] - last_odd_end <= _MAX_OPEN_BYTES
            )
            if closes and not sure:
                loose, sure = i + 1, not opens
            elif closes and open_index is not None:
                is_record_start[open_index + 1 : i + 1], open_index = False, None
            else:
                sure, open_index = True, i if opens else None
            last_odd_end = end_offsets[i]
        if end_offsets[-1] - last_odd_end > _MAX_OPEN_BYTES:
            sure, open_index = True, None

        emit_count = (
            (len(lines) if open_index is None else open_index) if sure else loose
        )
        if emit_count:
            yield _as_records(
                lines[:emit_count], is_record_start[:emit_count], loose
            ), int(emit_count)
        pending = lines[emit_count:]
    if pending:
        yield _as_records(pending, np.ones(len(pending), bool), len(pending)), len(
            pending
        )


def _as_records(
    lines: pa.RecordBatch, is_record_start: np.ndarray, loose: int
) -> pa.RecordBatch:
    starts = np.flatnonzero(is_record_start)
    record_lines = pa.ListArray.from_arrays(
        np.append(starts, len(lines)), lines["text"].cast(pa.string())
    )
    columns = {
        "place": lines["place"].take(starts),
        "text": pc.binary_join(record_lines, "\n"),
        "loose": starts < loose,
    }
    return pa.record_batch(columns)
