"""Tests that joining decisions back to documents returns the correct rows and shuffles text only when required."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from patronage.llm.rows import build_manifest, join_manifest, apply_dedup_decisions
from patronage.sources.scratch import stage
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents
from tests.support import assert_rows, get_physical_plan

DISTINCT_ROWS = [(doc_id, f"text {doc_id}", "aa", "web") for doc_id in range(12)]


@pytest.fixture(params=["spark", "spark_at_scale"])
def session(request):
    return request.getfixturevalue(request.param)


def shuffles_texts(df):
    return bool(re.search(r"\) Exchange\nInput .*\brow#", get_physical_plan(df)))


def test_dedup_decisions_keep_one_or_no_rows_per_key(session):
    rows = (DISTINCT_ROWS + EDGE_CASE_ROWS) * 3
    docs = make_documents(session, rows)
    manifest_df = build_manifest(docs).filter("doc_id IS NULL OR doc_id < 6")
    decisions_df = manifest_df.selectExpr(
        "row_key", "nvl(doc_id, 0) < 3 AS keep_one"
    ).distinct()
    deduplicated_rows = {row for row in rows if (row[0] or 0) < 3}
    assert_rows(
        apply_dedup_decisions(docs, decisions_df),
        [*deduplicated_rows, *(row for row in rows if (row[0] or 0) >= 6)],
    )


def test_dedup_with_few_decisions_avoids_text_shuffle(spark):
    docs = stage(make_documents(spark, DISTINCT_ROWS))
    deduplicated_df = apply_dedup_decisions(
        docs,
        build_manifest(docs)
        .filter("doc_id >= 4")
        .selectExpr("row_key", "false AS keep_one"),
    )
    assert not shuffles_texts(deduplicated_df)
    assert_rows(deduplicated_df, DISTINCT_ROWS[:4])


@pytest.mark.parametrize("repeats", [0, 2, 3000])
def test_manifest_join_replicates_each_entry_by_its_copy_count(session, repeats):
    docs = make_documents(session, DISTINCT_ROWS + DISTINCT_ROWS[:1] * repeats)
    manifest_df = build_manifest(docs)
    joined_df = join_manifest(
        docs,
        manifest_df.withColumn("entry", col("row_no")),
        ["entry"],
        copies=col("row_no") % 3,
    )
    expected = Counter(
        {
            (entry.doc_id, entry.row_no): entry.row_no % 3
            for entry in manifest_df.collect()
        }
    )
    assert_rows(joined_df.select("doc_id", "entry"), list(expected.elements()))


@pytest.mark.parametrize("repeats", [0, 1])
def test_small_manifest_join_shuffles_text_only_with_duplicate_rows(spark, repeats):
    docs = stage(make_documents(spark, DISTINCT_ROWS + DISTINCT_ROWS[:repeats]))
    assert shuffles_texts(join_manifest(docs, build_manifest(docs))) == bool(repeats)
