"""Helpers for attaching results to documents with arbitrary extra columns and possibly duplicate ids.

Cross-document operators work on a *manifest*, a narrow table with one entry per row. The text is not shuffled
until the decisions are applied, by ``join_manifest`` to select rows or ``apply_dedup_decisions`` to drop them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from patronage.functions.columns import alias_columns, verbatim
from patronage.operators.dedup import keep_first
from patronage.operators.joins import (
    compute_hot_key_splits,
    join_lookup,
    anti_join,
    probably_matching,
)
from patronage.sources.scratch import stage, stage_with_metrics


def with_struct_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any existing columns with the same names."""
    packed = df.select(pack_row(), fields.alias("fields"))
    return unpack_rows(
        packed.select("row", "fields.*"), packed.schema["fields"].dataType.names
    )


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's own columns."""
    return struct("*").alias("row")


def unpack_rows(packed: DataFrame, result_cols: Sequence[str] = ()) -> DataFrame:
    """Select the fields of ``row`` followed by ``result_cols``, which replace fields with the same names."""
    replaced_cols = {name.lower() for name in result_cols}
    retained_cols = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in replaced_cols
    ]
    return packed.select(
        *(col("row")[name].alias(name) for name in retained_cols), *result_cols
    )


def row_key(docs: DataFrame) -> Column:
    """Build a non-null string key from the id and a hash of all columns. Identical rows get the same key."""
    hash_inputs = []
    for name, dtype in docs.dtypes:
        column = verbatim(name)
        # Spark's hash functions skip nulls and do not support map or variant types.
        hash_inputs += [
            column.isNull(),
            column.cast("string") if "map<" in dtype or "variant" in dtype else column,
        ]
    return concat_ws(":", col("doc_id").cast("string"), F.hex(xxhash64(*hash_inputs)))


def build_manifest(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Stage ``row_key``, ``doc_id`` and ``extra_cols`` for each row, with a ``row_no`` to distinguish duplicates."""
    key_cols = {"row_key": row_key(docs), "row_no": monotonically_increasing_id()}
    return stage(docs.select("doc_id", *alias_columns(key_cols | extra_cols)))


def join_manifest(
    docs: DataFrame,
    manifest: DataFrame,
    result_cols: Sequence[str] = (),
    copies: Column | int = 1,
) -> DataFrame:
    """Join ``docs`` to its full ``manifest``, emitting each entry's document and ``result_cols`` ``copies`` times.

    Without duplicate rows this is a plain join, which does not shuffle the text if the manifest can be broadcast.
    Otherwise the text is shuffled once, with rows deduplicated before the shuffle. A second shuffle is only needed
    to redistribute hot keys, where a row has enough duplicates to overload a task.
    """
    manifest = stage(
        manifest.select("row_key", "row_no", lit(copies).alias("copies"), *result_cols)
    )
    keyed_docs = _pack_with_row_key(docs)
    selected_entries = manifest.filter("copies > 0")
    if manifest.groupBy("row_key").count().filter("count > 1").isEmpty():
        joined = keyed_docs.join(selected_entries, "row_key")
    elif compute_hot_key_splits(selected_entries, "row_key"):
        joined = join_lookup(
            selected_entries,
            _deduplicate_by_row_key(keyed_docs),
            "row_key",
            spread_by="row_no",
        )
    else:
        joined = _deduplicate_by_row_key(keyed_docs).join(selected_entries, "row_key")
    return unpack_rows(
        joined.withColumn("copy", expr("explode(sequence(1, copies))")), result_cols
    )


def apply_dedup_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` listed in ``decisions``, retaining one row per key where ``keep_one`` is true.

    ``decisions`` must be unique on ``row_key``. Rows without a decision are retained, and are not shuffled unless
    there are too many decisions even for a Bloom filter.
    """
    decisions, metrics = stage_with_metrics(decisions, spared=count_if("keep_one"))
    keyed_docs = _pack_with_row_key(docs)
    retained_docs = anti_join(keyed_docs, decisions.select("row_key"))
    if metrics["spared"]:
        keep_one_keys = stage(decisions.filter("keep_one").select("row_key"))
        retained_docs = retained_docs.unionByName(
            _deduplicate_by_row_key(probably_matching(keyed_docs, keep_one_keys)).join(
                keep_one_keys, "row_key"
            )
        )
    return unpack_rows(retained_docs)


def _pack_with_row_key(docs: DataFrame) -> DataFrame:
    # The key must come last: Catalyst's inferred constraints on it double for each column unpacked after it.
    return docs.select(pack_row(), row_key(docs).alias("row_key"))


def _deduplicate_by_row_key(keyed_docs: DataFrame) -> DataFrame:
    return keep_first(keyed_docs, ["row_key"], ["row_key"])
