"""Tests for text quality signals and the label model that weights rule votes."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from patronage.llm.label_model import ABSTAIN, fit_label_model
from patronage.llm.quality_rules import score_by_rules, with_text_signals
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    junk,
    prose,
    with_clashing_columns,
    split_words,
)
from tests.support import frame, get_physical_plan, collect_sorted_rows


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_signals_match_reference_counts(spark):
    rng = random.Random(3)
    fragments = [
        "a ",
        "a ",
        "b ",
        "A ",
        "\n",
        "\r\n",
        "🎁",
        "#",
        "\u00a0",
        "\x0b",
        "\u2028",
    ]
    texts = [
        "".join(rng.choices(fragments[: rng.randrange(2, 12)], k=rng.randrange(70)))
        for _ in range(400)
    ]
    rows = [*enumerate([*texts, "a a a a a", "a a a a a a"]), *EDGE_CASE_ROWS]
    signals = with_text_signals(
        with_clashing_columns(make_documents(spark, rows), "n_words")
    ).collect()
    assert len(signals) == len(rows)
    for row in signals:
        actual = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        )
        assert (actual, row.words) == (reference_counts(row.text), "extra")


def test_counts_words_with_trailing_punctuation_runs_or_no_letters(spark):
    (row,) = with_text_signals(
        make_documents(spark, [(1, "| fine, Été. wow!! x### 123 a1 ... b--c")])
    ).collect()
    assert (row.n_odd_words, row.n_capitals) == (5, 1)


def test_signals_avoid_python_udfs_and_shuffles(spark, sample_data):
    plan = get_physical_plan(
        with_text_signals(spark.read.parquet(f"{sample_data}/documents.parquet"))
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)


def test_label_model_recovers_accuracies_without_labels_and_beats_veto_baseline(spark):
    rng = random.Random(4)
    accuracies = {"sharp": 0.95, "fair": 0.85, "decent": 0.8, "weak": 0.7, "coin": 0.5}

    def simulate_vote(label, accuracy):
        return (
            ABSTAIN
            if rng.random() < 0.2
            else label if rng.random() < accuracy else 1 - label
        )

    true_labels = [int(rng.random() < 0.7) for _ in range(10_000)]
    rows = [
        (label, *(simulate_vote(label, accuracy) for accuracy in accuracies.values()))
        for label in true_labels
    ]
    votes_df = frame(
        spark, ", ".join(f"{name} int" for name in ["truth", *accuracies]), rows
    )
    vote_columns = {name: col(name) for name in accuracies}
    model = fit_label_model(votes_df, vote_columns)

    assert model.good_share == pytest.approx(0.7, abs=0.03)
    assert {name: model.accuracy(name) for name in accuracies} == pytest.approx(
        accuracies, abs=0.03
    )
    correct_count = votes_df.where(
        (model.posterior(vote_columns) >= 0.5).cast("int") == col("truth")
    ).count()
    assert (
        correct_count
        > 0.92 * len(rows)
        > sum(label == all(votes) for label, *votes in rows)
    )


@pytest.mark.parametrize("spoiled", [0, 80])
def test_rules_accept_prose_and_reject_junk(spark, spoiled):
    rng = random.Random(5)
    texts = [
        (junk if doc_id < spoiled else prose)(rng, rng.randrange(20, 400))
        for doc_id in range(600)
    ]
    scored_rows = score_by_rules(
        make_documents(spark, list(enumerate(texts)))
    ).collect()
    assert {row.doc_id for row in scored_rows if row.quality_probability < 0.5} == set(
        range(spoiled)
    )


def test_scores_edge_case_rows(spark):
    rng = random.Random(6)
    docs = make_documents(
        spark, [*((doc_id, prose(rng, 100)) for doc_id in range(50)), *EDGE_CASE_ROWS]
    )
    scored_rows = score_by_rules(
        with_clashing_columns(docs, "quality_probability"), keep_text=True
    ).collect()
    assert len(scored_rows) == 50 + len(EDGE_CASE_ROWS)
    assert all(0 <= row.quality_probability <= 1 for row in scored_rows)
    assert all(
        row.quality_probability < 0.5 and "length" in row.objections
        for row in scored_rows
        if not row.text
    )
    assert collect_sorted_rows(score_by_rules(make_documents(spark, []))) == []
