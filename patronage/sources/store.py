"""Parquet table store for incremental and streaming jobs. Each load commits atomically across all tables.

A load writes only the rows that it changes, each write to a new folder ``<table>/change_no=N``, and commits by
writing a manifest to ``_loads`` that lists the active folders. Readers use the latest manifest. As a result,
partial loads are never visible, committed loads are never applied twice, and data files are immutable.
A store supports only one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StructType

from patronage.operators.joins import fits_broadcast, probably_matching
from patronage.sources.filesystem import (
    NewFolder,
    create_text,
    exists,
    list_names,
    read_text,
    get_size_bytes,
)
from patronage.sources.key_ranges import (
    KEY_RANGE,
    partition_by_key_range,
    build_scan_filters,
)
from patronage.sources.scratch import COMPACT_WRITE_OPTIONS, short_lived_scratch, stage

# Above this many active folders, a table's latest changes are compacted, at least half this many at a time.
MAX_CHANGES = 8

# Sorted keys compress so well that Spark underestimates a table's size by about this factor.
_SIZE_UNDERESTIMATE_FACTOR = 3


class _Table(NamedTuple):
    """Table metadata. ``rows`` lists the changes with data, ``voids`` those that delete earlier rows by ``key``."""

    schema: dict
    divided_by: Sequence[str]
    rows: Sequence[int] = ()
    voids: Sequence[int] = ()
    key: Sequence[str] = ()
    ranged_by: str | None = None

    def changes(self) -> list[int]:
        return sorted({*self.rows, *self.voids})

    def part(self, predicate: Callable[[int], bool]) -> _Table:
        return self._replace(
            rows=list(filter(predicate, self.rows)),
            voids=list(filter(predicate, self.voids)),
        )


class Store:
    """The tables under ``path`` as of the last committed load. The folder need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        manifests = [
            name
            for name in list_names(spark, f"{path}/_loads")
            if name.endswith(".json")
        ]
        self._applied = {name.partition("-")[2] for name in manifests}
        latest_manifest = (
            json.loads(read_text(spark, f"{path}/_loads/{manifests[-1]}"))
            if manifests
            else {}
        )
        self._finished = {
            name: _Table(**entry) for name, entry in latest_manifest.items()
        }
        self._tables = dict(self._finished)
        self._made: dict[str, NewFolder] = {}

    def apply(self, load_name: str, write: Callable[[], object]) -> bool:
        """Run ``write`` and commit its changes atomically. Skip an already committed load and return False."""
        manifest_name = f"{quote(load_name, safe='')}.json"
        if manifest_name in self._applied:
            return False
        previous_tables = dict(self._tables)
        try:
            with short_lived_scratch():
                write()
            contents = json.dumps(
                {name: table._asdict() for name, table in self._tables.items()}
            )
            create_text(
                self.spark,
                f"{self.path}/_loads/{len(self._applied):09d}-{manifest_name}",
                contents,
            )
        except BaseException:
            self._tables = previous_tables
            raise
        self._applied.add(manifest_name)
        self._finished = dict(self._tables)
        return True

    def is_new(self) -> bool:
        """Return True if no load has been committed yet."""
        return not self._applied

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return name in self._tables

    def read(self, name: str) -> DataFrame:
        """Return a snapshot of the table that is isolated from later writes and valid until ``expire`` is called."""
        return self._live(name, self._tables[name])

    def candidates(
        self, name: str, keys: DataFrame, columns: Sequence[str] = ("*",)
    ) -> DataFrame:
        """Prefilter the table for a join with ``keys``, a DataFrame of key columns.

        The result has every matching row, and too few false positives to make the join expensive.
        For a range-partitioned table, only the ranges that contain the keys are scanned.
        """
        table, keys = self._tables[name], keys.dropna()
        if fits_broadcast(
            self._scan(name, table.rows).select(*columns), _SIZE_UNDERESTIMATE_FACTOR
        ):
            return self.read(name).select(*columns)
        can_prune = table.ranged_by in keys.columns
        filters = (
            build_scan_filters(keys, table.ranged_by)
            if can_prune
            else [partial(probably_matching, keys=keys)]
        )
        return reduce(
            DataFrame.union,
            (stage(self._live(name, table, fn).select(*columns)) for fn in filters),
        )

    def lookup(self, name: str, keys: DataFrame) -> DataFrame:
        """Return exactly the rows that match ``keys``."""
        candidates = self.candidates(name, keys)
        return candidates.join(keys, keys.columns, "left_semi").select(
            candidates.columns
        )

    def append(
        self,
        name: str,
        rows: DataFrame,
        divided_by: Sequence[str] = (),
        ranged_by: str | None = None,
        *,
        gathered: bool = False,
    ) -> DataFrame:
        """Append rows and return them as stored. The first write sets the table's schema and partitioning.

        ``gathered`` is passed to ``partition_by_key_range``. It affects the file count, never the table's rows.
        """
        self._tables.setdefault(
            name, _Table(rows.schema.jsonValue(), list(divided_by), ranged_by=ranged_by)
        )
        return self._change(name, rows, adds=True, gathered=gathered)

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        divided_by: Sequence[str] = (),
        *,
        gathered: bool = False,
    ) -> DataFrame:
        """Insert rows, replacing all existing rows with the same non-null ``key``, and return them as stored.

        A new table is range-partitioned if its first key column is a bigint.
        """
        if self.has(name):
            return self._change(name, rows, adds=True, voids=key, gathered=gathered)
        ranged_by = key[0] if rows.schema[key[0]].dataType == LongType() else None
        return self.append(name, rows, divided_by, ranged_by, gathered=gathered)

    def withdraw(self, name: str, keys: DataFrame) -> None:
        """Delete the rows that match ``keys``, a DataFrame of key columns."""
        if self.has(name):
            self._change(name, keys, adds=False, voids=keys.columns)

    def replace(
        self, name: str, rows: DataFrame, divided_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as stored."""
        table = _Table(rows.schema.jsonValue(), list(divided_by))
        self._tables[name] = table._replace(rows=[self._write(name, table, rows)])
        return self.read(name)

    def superseded(self) -> list[str]:
        """List the unreferenced folders left by overwrites, compaction and interrupted loads."""
        tables = [*self._finished.items(), *self._tables.items()]
        active_folders = {
            self._folder(name, change_no)
            for name, table in tables
            for change_no in table.changes()
        }
        entries = [
            (name, folder)
            for name in self._tables
            for folder in list_names(self.spark, f"{self.path}/{name}")
        ]
        folders = [
            f"{self.path}/{name}/{folder}"
            for name, folder in entries
            if folder.startswith("change_no=")
        ]
        return [folder for folder in folders if folder not in active_folders]

    def expire(self) -> list[str]:
        """Delete the ``superseded`` folders written by this instance, and return those left by other runs.

        Readers of an earlier snapshot may fail afterwards.
        """
        for folder in self._made.keys() & self.superseded():
            self._made.pop(folder).remove()
        return self.superseded()

    def _change(
        self,
        name: str,
        rows: DataFrame,
        adds: bool,
        voids: Sequence[str] = (),
        gathered: bool = False,
    ) -> DataFrame:
        table = self._tables[name]
        if voids and table.key and list(table.key) != list(voids):
            raise ValueError(
                f"The key of {name} is {list(table.key)}, not {list(voids)}."
            )
        change_no = self._write(name, table, rows, gathered)
        if adds:
            table = table._replace(rows=[*table.rows, change_no])
        if voids:
            table = table._replace(voids=[*table.voids, change_no], key=list(voids))
        self._tables[name] = (
            self._compacted(name, table)
            if len(table.changes()) > MAX_CHANGES
            else table
        )
        return self._scan(name, [change_no]).select(rows.columns)

    def _compacted(self, name: str, table: _Table) -> _Table:
        """Compact from the first change that is no larger than all later changes combined.

        This way, large old changes are rarely rewritten.
        """
        changes = table.changes()
        sizes = [
            get_size_bytes(self.spark, self._folder(name, change_no))
            for change_no in changes
        ]
        eligible = [
            change_no
            for i, change_no in enumerate(changes)
            if sizes[i] <= sum(sizes[i + 1 :])
        ]
        cutoff = min([*eligible, changes[-MAX_CHANGES // 2]])
        result = table.part(lambda n: n < cutoff)
        to_compact = table.part(lambda n: n >= cutoff)
        if result.rows and to_compact.voids:
            delete_keys = (
                self._scan(name, to_compact.voids).select(*table.key).distinct()
            )
            result = result._replace(
                voids=[*result.voids, self._write(name, table, delete_keys)]
            )
        if to_compact.rows:
            result = result._replace(
                rows=[
                    *result.rows,
                    self._write(name, table, self._live(name, to_compact)),
                ]
            )
        return result

    def _write(
        self, name: str, table: _Table, rows: DataFrame, gathered: bool = False
    ) -> int:
        change_no = 1 + max(self._tables.get(name, table).changes(), default=0)
        # Skip folders left by an interrupted load; no manifest ever references them.
        while exists(self.spark, folder := self._folder(name, change_no)):
            change_no += 1
        self._made[folder] = NewFolder(self.spark, folder)

        schema = StructType.fromJson(table.schema)
        partition_cols = list(table.divided_by)
        for missing_col in set(partition_cols) - set(rows.columns):
            rows = rows.withColumn(
                missing_col, lit(None).cast(schema[missing_col].dataType)
            )
        if table.ranged_by:
            rows = partition_by_key_range(
                rows, partition_cols, table.ranged_by, gathered
            )
            partition_cols = [*partition_cols, KEY_RANGE]
        rows.write.options(**COMPACT_WRITE_OPTIONS).parquet(
            folder, partitionBy=partition_cols
        )
        return change_no

    def _live(
        self,
        name: str,
        table: _Table,
        scan_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        rows = scan_filter(self._scan(name, table.rows))
        if table.voids:
            tombstones = (
                scan_filter(self._scan(name, table.voids))
                .groupBy(*table.key)
                .agg(F.max("change_no").alias("voided_by"))
            )
            rows = rows.join(tombstones, list(table.key), "left").filter(
                "voided_by IS NULL OR change_no >= voided_by"
            )
        return rows.select(StructType.fromJson(table.schema).names)

    def _folder(self, name: str, change_no: int) -> str:
        return f"{self.path}/{name}/change_no={change_no}"

    def _scan(self, name: str, changes: Sequence[int]) -> DataFrame:
        table = self._tables[name]
        schema = StructType.fromJson(table.schema).add("change_no", "integer")
        reader = self.spark.read.schema(
            schema.add(KEY_RANGE, "integer") if table.ranged_by else schema
        )
        folders = [self._folder(name, change_no) for change_no in changes]
        return reader.option("basePath", f"{self.path}/{name}").parquet(*folders)
