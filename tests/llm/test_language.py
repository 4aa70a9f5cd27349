"""Tests for language identification using rank-order n-gram profiles."""

import random
from collections import Counter

import pytest

from patronage.llm.language import fit_language_profiles, with_language
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_documents,
    prose,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows

PROFILE_SIZE, DOCUMENT_SIZE = 200, 80


def make_multilingual_texts(seed, count):
    rng = random.Random(seed)
    languages = list(SYLLABLES) * count
    return [
        (
            doc_id,
            prose(rng, rng.randrange(3, 120), languages[doc_id]),
            languages[doc_id],
        )
        for doc_id in range(count)
    ]


TRAINING = [
    *make_multilingual_texts(15, 90),
    (90, "no language", None),
    (91, None, "dd"),
    (92, "123", "ee"),
]


@pytest.fixture(scope="module")
def profiles(spark):
    return fit_language_profiles(
        with_clashing_columns(make_documents(spark, TRAINING)).repartition(4),
        PROFILE_SIZE,
    )


def reference_ngram_ranks(text, profile_size):
    def hash_ngram(ngram):
        value = 0
        for character in ngram:
            value = (value + ord(character)) * 0x9E3779B97F4A7C15 % 2**64
        return value

    words = [
        f" {word} "
        for word in "".join(c if c.isalpha() else " " for c in text.lower()).split()
    ]
    counts = Counter(
        word[i : i + n]
        for word in words
        for n in (1, 2, 3, 4)
        for i in range(len(word) - n + 1)
    )
    ranked_ngrams = sorted(
        counts.keys() - {" "},
        key=lambda ngram: (-counts[ngram], len(ngram), hash_ngram(ngram)),
    )
    return {ngram: rank for rank, ngram in enumerate(ranked_ngrams[:profile_size])}


def test_scores_match_reference_and_predict_correct_language(spark, profiles):
    ranks_by_language = {
        language: reference_ngram_ranks(
            " ".join(text for _, text, label in TRAINING if label == language),
            PROFILE_SIZE,
        )
        for language in SYLLABLES
    }
    for row in with_language(
        make_documents(spark, make_multilingual_texts(16, 150)), profiles, DOCUMENT_SIZE
    ).collect():
        doc_ranks = reference_ngram_ranks(row.text, DOCUMENT_SIZE)
        distance, nearest_language = min(
            (
                sum(
                    abs(ranks[ngram] - rank) if ngram in ranks else PROFILE_SIZE
                    for ngram, rank in doc_ranks.items()
                ),
                language,
            )
            for language, ranks in ranks_by_language.items()
        )
        assert row.lang_pred == nearest_language == row.lang
        assert row.lang_score == pytest.approx(
            1 - distance / (PROFILE_SIZE * len(doc_ranks))
        )


def test_long_text_is_classified_without_truncation(spark, profiles):
    rng = random.Random(17)
    text = f"{prose(rng, 15_000, 'aa')} {prose(rng, 90_000, 'cc')}"
    assert (
        with_language(make_documents(spark, [(1, text)]), profiles).first().lang_pred
        == "cc"
    )


def test_handles_edge_case_rows_and_clashing_columns(spark, profiles):
    assert profiles.languages == list(SYLLABLES)
    docs = with_clashing_columns(
        make_documents(spark, [*EDGE_CASE_ROWS, (0, "漢字")]), "lang_pred"
    )
    *rows, unseen_script_row = with_language(docs, profiles).collect()
    assert [row.lang_pred == "und" for row in rows] == [
        not any(map(str.isalpha, row[1] or "")) for row in EDGE_CASE_ROWS
    ]
    assert all(
        0 <= row.lang_score <= (row.lang_pred != "und") and row.fields == "extra"
        for row in rows
    )
    assert (unseen_script_row.lang_pred, unseen_script_row.lang_score) == ("aa", 0)


def test_empty_tables(spark, profiles):
    assert collect_sorted_rows(with_language(make_documents(spark, []), profiles)) == []
    untrained_df = with_language(
        make_documents(spark, EDGE_CASE_ROWS),
        fit_language_profiles(make_documents(spark, [])),
    )
    assert set(collect_sorted_rows(untrained_df.select("lang_pred", "lang_score"))) == {
        ("und", 0)
    }
