"""Tests for mixing sources to target weights."""

import math
import random
from collections import Counter

import pytest

from patronage.llm.mixing import (
    cycling_weights,
    fixed_weights,
    mix_sources,
    plan_mix,
    with_source_targets,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    with_clashing_columns,
    split_words,
)
from tests.support import frame, collect_sorted_rows

rng = random.Random(1)
ROWS = [
    (
        doc_id,
        "w " * rng.choice([3, 3, rng.randrange(900)]),
        None,
        rng.choice(["web"] * 9 + ["news", "Wiki", None]),
    )
    for doc_id in range(900)
] + EDGE_CASE_ROWS
WEIGHTS = cycling_weights(1, 2, 3)


@pytest.fixture(scope="module")
def plan(spark_at_scale):
    return plan_mix(make_documents(spark_at_scale, ROWS), WEIGHTS).collect()


def collect_targets(spark, sources, **options):
    sources_df = frame(
        spark, "source string, source_size bigint, weight double", sources
    )
    return dict(
        with_source_targets(sources_df, **options).select("source", "target").collect()
    )


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # A third of 1000 exceeds the cap for a; half of the remaining 970 then exceeds the cap for b.
    sources = [("a", 10, 1.0), ("b", 140, 1.0), ("c", 850, 1.0), ("empty", 0, 5.0)]
    assert collect_targets(spark, sources) == pytest.approx(
        {"a": 30, "b": 420, "c": 550, "empty": 0}
    )


def test_infeasible_budget_caps_every_weighted_source_at_max_epochs(spark):
    assert collect_targets(
        spark, [("a", 10, 1.0), ("b", 90, 0.0)], budget=2.0, max_epochs=1.5
    ) == {"a": 15, "b": 0}


def test_weights_cycle_by_code_point_with_null_last(spark):
    sources_df = frame(
        spark, "source string", [(None,), ("🎁",), ("～",), ("a",), ("Z",), ("",)]
    )
    assert dict(WEIGHTS(sources_df).collect()) == {
        "": 1,
        "Z": 2,
        "a": 3,
        "～": 1,
        "🎁": 2,
        None: 3,
    }


def test_plan_includes_every_row_with_its_word_count(plan):
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (row[0], len(split_words(row[1]))) for row in ROWS
    )
    assert sum({row.source: row.target for row in plan}.values()) == pytest.approx(
        sum(row.size for row in plan)
    )


def test_each_source_uses_systematic_sampling(plan):
    for source in {row.source for row in plan}:
        rows = [row for row in plan if row.source == source]
        sampling_rate = rows[0].target / max(rows[0].source_size, 1)
        assert (
            {row.copies for row in rows}
            <= {math.floor(sampling_rate), math.ceil(sampling_rate)}
            <= {0, 1, 2, 3}
        )
        assert abs(sum(row.size * row.copies for row in rows) - rows[0].target) <= max(
            row.size for row in rows
        )
        for size in {row.size for row in rows}:
            prefix_copies = [row.copies for row in rows if row.size <= size]
            assert abs(sum(prefix_copies) - sampling_rate * len(prefix_copies)) < 1


def test_mix_matches_plan_regardless_of_partitioning_and_extra_columns(spark, plan):
    docs = with_clashing_columns(
        make_documents(spark, ROWS[::-1]), "target"
    ).repartition(5)
    mixed_df = mix_sources(docs, WEIGHTS)
    assert mixed_df.dtypes == docs.dtypes
    copy_counts = Counter(
        (row.doc_id, len(split_words(row.text)), row.size) for row in mixed_df.collect()
    )
    assert copy_counts == Counter(
        (row.doc_id, row.size, "extra") for row in plan for _ in range(row.copies)
    )


def test_heavily_duplicated_row_is_sampled_per_occurrence(spark_at_scale):
    rows = [(1, "same", None, "a")] * 3000 + [
        (2, "w " * 1000, None, "b"),
        (3, "unlisted", None, "c"),
    ]
    mixed_df = mix_sources(
        make_documents(spark_at_scale, rows), fixed_weights({"a": 1, "b": 3})
    )
    assert dict(mixed_df.groupBy("doc_id").count().collect()) == {1: 1001, 2: 3}


def test_empty_corpus_returns_empty_mix(spark):
    assert collect_sorted_rows(mix_sources(make_documents(spark, []), WEIGHTS)) == []
