"""Tests for the toxicity and quality classifiers on held-out texts, and for training data sampling."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from patronage.llm.quality_classifier import (
    fit_quality_model,
    filter_by_quality_score,
    quality_score,
)
from patronage.llm.samples import collect_sample, sample_labelled_texts
from patronage.llm.toxicity import fit_toxicity_model, toxicity_score
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    abuse,
    make_documents,
    junk,
    prose,
    with_clashing_columns,
)
from tests.support import frame, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, label int"


def make_mixed_texts(seed, minority_generator, count):
    """Return (doc_id, text) rows where every fifth text comes from ``minority_generator`` and the rest are prose."""
    rng = random.Random(seed)
    return [
        (
            doc_id,
            (prose if doc_id % 5 else minority_generator)(rng, rng.randrange(10, 200)),
        )
        for doc_id in range(count)
    ]


def collect_scores(spark, rows, score_fn, model):
    return [
        row[0]
        for row in make_documents(spark, rows)
        .select(score_fn(col("text"), model))
        .collect()
    ]


@pytest.fixture(scope="module")
def toxicity_model(spark):
    docs = with_clashing_columns(
        make_documents(spark, make_mixed_texts(7, abuse, 1000) + EDGE_CASE_ROWS)
    )
    # Only a quarter of the toxic texts are labelled positive; the rest are unlabelled.
    return fit_toxicity_model(
        docs.filter("doc_id >= 0 AND doc_id % 20 = 0"), docs, prior=0.2
    )


@pytest.fixture(scope="module")
def quality_model(spark):
    labels = [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(400)] + [
        (None, 1),
        (1, None),
        (2, 1),
        (3, 7),
        (-1, 0),
    ]
    docs = with_clashing_columns(
        make_documents(spark, make_mixed_texts(8, junk, 400) + EDGE_CASE_ROWS)
    )
    return fit_quality_model(docs, frame(spark, LABELS_SCHEMA, labels))


def test_toxicity_model_detects_toxic_texts_without_negative_labels(
    spark, toxicity_model
):
    scores = collect_scores(
        spark, make_mixed_texts(9, abuse, 500), toxicity_score, toxicity_model
    )
    assert np.mean([score >= 0.3 for score in scores[::5]]) >= 0.97
    assert (
        np.mean([score < 0.3 for doc_id, score in enumerate(scores) if doc_id % 5])
        >= 0.99
    )


def test_quality_model_separates_junk_from_prose(spark, quality_model):
    scores = collect_scores(
        spark, make_mixed_texts(10, junk, 500), quality_score, quality_model
    )
    assert np.mean([score < 0.3 for score in scores[::5]]) >= 0.97
    assert all(score >= 0.3 for doc_id, score in enumerate(scores) if doc_id % 5)


def test_long_texts_are_scored_without_truncation(spark, toxicity_model, quality_model):
    rng = random.Random(11)
    prefix = prose(rng, 30_000)
    rows = [
        (1, prefix),
        (2, f"{prefix} {abuse(rng, 60_000)}"),
        (3, f"{prefix} {'ta### ' * 90_000}"),
    ]
    assert [
        score >= 0.3
        for score in collect_scores(spark, rows[:2], toxicity_score, toxicity_model)
    ] == [False, True]
    assert [
        score >= 0.3
        for score in collect_scores(spark, rows[::2], quality_score, quality_model)
    ] == [True, False]


def test_edge_case_scores_are_independent_of_row_order(
    spark, toxicity_model, quality_model
):
    for score_fn, model in [
        (toxicity_score, toxicity_model),
        (quality_score, quality_model),
    ]:
        scores = collect_scores(spark, EDGE_CASE_ROWS, score_fn, model)
        assert all(0 <= score <= 1 for score in scores)
        assert scores == pytest.approx(
            collect_scores(spark, EDGE_CASE_ROWS[::-1], score_fn, model)[::-1]
        )
        assert scores[:3] == [0.5 if score_fn is quality_score else min(scores)] * 3
        assert collect_scores(spark, [], score_fn, model) == []


def test_quality_filter_returns_passing_rows_unchanged(spark, quality_model):
    rows = make_mixed_texts(12, junk, 5)
    docs = with_clashing_columns(
        make_documents(spark, [*rows, rows[1], (None, None)]), "score"
    )
    assert collect_sorted_rows(
        filter_by_quality_score(docs, quality_model)
    ) == collect_sorted_rows(docs.filter("NOT doc_id <=> 0"))


def test_scores_are_constant_without_usable_training_data(spark):
    docs = make_documents(spark, EDGE_CASE_ROWS)
    empty_df = make_documents(spark, [])
    for model in (
        fit_quality_model(df, frame(spark, LABELS_SCHEMA, [(-4, 0)]))
        for df in (docs, empty_df)
    ):
        assert set(collect_scores(spark, EDGE_CASE_ROWS, quality_score, model)) == {0.5}
    for model in (
        fit_toxicity_model(empty_df, docs, 0.1),
        fit_toxicity_model(docs, empty_df, 0.1),
    ):
        (score,) = set(collect_scores(spark, EDGE_CASE_ROWS, toxicity_score, model))
        assert score < 0.1


def test_sample_respects_limits_regardless_of_duplicates_and_partitioning(spark):
    texts_df = make_documents(spark, make_mixed_texts(13, junk, 100)).select("text")
    sample = collect_sample(texts_df, 30, 9_000)["text"].to_pylist()
    assert 5 < len(sample) < 30
    assert sum(len(text.encode()) for text in sample) <= 9_000
    assert (
        collect_sample(texts_df.union(texts_df).repartition(3), 30, 9_000)[
            "text"
        ].to_pylist()
        == sample
    )
    assert collect_sample(texts_df, 30, 10**9).num_rows == 30


def test_unmatched_labels_do_not_count_towards_sample_limit(spark):
    labels = frame(spark, LABELS_SCHEMA, [(doc_id, 1) for doc_id in range(1000)])
    assert (
        sample_labelled_texts(
            make_documents(spark, make_mixed_texts(14, junk, 20)), labels, 15
        ).count()
        == 15
    )
