"""Size-bounded training samples, the only part of a corpus held in memory when fitting a classifier."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, octet_length, xxhash64

from patronage.llm.expressions import null_to_empty
from patronage.sources.scratch import stage


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_ids: int
) -> DataFrame:
    """Return the ``text`` and ``label`` of at most ``max_ids`` documents, sampled by a hash of the id.

    ``labels`` has ``doc_id`` and ``label``; rows with a null in either are ignored. The ids are sampled first and
    then broadcast to avoid shuffling the corpus. An id with both labels yields an example of each class.
    """
    matched_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .distinct()
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    sampled_labels = matched_labels.orderBy(
        xxhash64("doc_id"), "doc_id", "label"
    ).limit(max_ids)
    return stage(
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("text", "label")
    )


def collect_sample(df: DataFrame, max_rows: int, max_bytes: int) -> pa.Table:
    """Collect at most ``max_rows`` distinct rows, with at most ``max_bytes`` of ``text`` in total.

    Rows are sampled and ordered by content hash, so neither partitioning nor duplicates affect the sample. Null
    text is treated as empty. A text that exceeds the remaining byte budget is skipped, never truncated.
    """
    hashed = df.withColumn("text", null_to_empty("text")).withColumn(
        "lot", xxhash64(*df.columns)
    )
    candidates = (
        hashed.select("lot", octet_length("text"))
        .distinct()
        .orderBy("lot")
        .limit(max_rows)
    )
    sampled_hashes = []
    for row_hash, size in candidates.collect():
        if size <= max_bytes:
            sampled_hashes.append(row_hash)
            max_bytes -= size
    sampled_keys = df.sparkSession.createDataFrame(
        pa.table({"lot": pa.array(sampled_hashes, pa.int64())})
    )
    return (
        hashed.join(broadcast(sampled_keys), "lot")
        .distinct()
        .toArrow()
        .sort_by("lot")
        .drop_columns("lot")
    )
