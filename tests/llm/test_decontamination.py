"""Tests for benchmark decontamination against a brute-force n-gram reference. All benchmark items are synthetic."""

import random
import re

import pytest

from patronage.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    with_contamination,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    lower_ascii,
    prose,
    with_clashing_columns,
)
from tests.support import assert_rows, frame, get_physical_plan, collect_sorted_rows

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION = " ".join(f"q{i}" for i in range(13))


def reference_overlap(text, items):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text))
        for item_id, item_text in items
        if tokenize(item_text)
    ):
        ngram_size = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
        }
        for start in (
            i for i in range(len(words)) if tuple(words[i : i + ngram_size]) in ngrams
        ):
            hit_positions.update(range(start + 1, start + ngram_size + 1))
            matched_ids.add(item_id)
    return (
        len(words),
        sorted(hit_positions),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        20 * len(hit_positions) >= len(words) > 0,
    )


@pytest.mark.parametrize(
    ("short_items", "max_broadcast_bytes"),
    [(False, 10**9), (True, 10**9), (True, 15_000)],
)
def test_contamination_matches_brute_force_reference(
    spark_at_scale, short_items, max_broadcast_bytes
):
    rng = random.Random(26)
    items = [(item_id, prose(rng, rng.randrange(13, 40))) for item_id in range(5, 15)]
    items += [
        items[0],
        (100, items[1][1]),
        (None, QUESTION),
        (1, None),
        (2, "?!"),
        (3, LONG_TEXT[-200:]),
    ]
    items += [
        (20, "Tako"),
        (21, "mi, RU"),
        (22, "repeated word for word"),
        (23, "été"),
    ] * short_items
    rows = [(0, QUESTION), *EDGE_CASE_ROWS]
    for doc_id in range(1, 80):
        excerpts = [
            rng.choice(items[:10])[1].split()[rng.randrange(4) :][
                : rng.randrange(11, 30)
            ]
            for _ in range(2)
        ]
        filler_text = prose(rng, rng.randrange(900))
        rows.append(
            (
                doc_id,
                f"{' '.join(excerpts[0]).upper()} {filler_text} {'_-'.join(excerpts[1])}",
            )
        )

    docs = with_clashing_columns(make_documents(spark_at_scale, rows), "n_hit")
    result_df = with_contamination(
        docs,
        frame(spark_at_scale, BENCHMARK_SCHEMA, items),
        max_broadcast_bytes=max_broadcast_bytes,
    )
    expected = [(row[0], *reference_overlap(row[1], items)) for row in rows]
    assert_rows(
        result_df.select(
            "doc_id", "n_words", "hit_words", "n_hit", "item_ids", "contaminated"
        ),
        expected,
    )


def test_contamination_report_avoids_text_shuffle_and_python_udfs(
    spark_at_scale, sample_data
):
    docs = spark_at_scale.read.parquet(f"{sample_data}/documents.parquet")
    plan = get_physical_plan(
        with_contamination(
            docs, frame(spark_at_scale, BENCHMARK_SCHEMA, [(1, QUESTION)])
        ).drop("text")
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", plan)
    assert shuffle_inputs
    assert not re.search(r"\b(text|row)#", "".join(shuffle_inputs))
    assert not re.search("Python|Arrow|Pandas", plan)


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_drops_documents_with_at_least_five_percent_overlap(request, session):
    spark = request.getfixturevalue(session)
    rows = [
        (1, QUESTION + " x" * 247),
        (1, QUESTION + " x" * 248),
        (None, QUESTION),
        (2, QUESTION[3:]),
        *EDGE_CASE_ROWS,
    ]
    docs = with_clashing_columns(make_documents(spark, rows * 2))
    clean_df = drop_contaminated(docs, frame(spark, BENCHMARK_SCHEMA, [(1, QUESTION)]))
    assert collect_sorted_rows(clean_df) == collect_sorted_rows(
        with_clashing_columns(make_documents(spark, [rows[1], *rows[3:]] * 2))
    )


def test_removes_contaminated_spans_and_preserves_other_text(spark):
    rows = [
        (1, f"  Before: {QUESTION.upper()}!\nAfter, é. {QUESTION}"),
        (2, "Is,  ok. "),
        (3, None),
        (4, QUESTION),
    ]
    clean_df = remove_contaminated_spans(
        make_documents(spark, rows), frame(spark, BENCHMARK_SCHEMA, [(1, QUESTION)])
    )
    assert collect_sorted_rows(clean_df.select("doc_id", "text")) == [
        (1, "  Before: After, é. "),
        rows[1],
        rows[2],
        (4, ""),
    ]


def test_detects_fully_contaminated_long_document(spark):
    result_df = with_contamination(
        make_documents(spark, [(1, LONG_TEXT)]),
        frame(spark, BENCHMARK_SCHEMA, [(1, LONG_TEXT)]),
    )
    assert collect_sorted_rows(result_df.select("n_words", "n_hit")) == [
        (60_000, 60_000)
    ]


def test_empty_tables(spark):
    assert (
        collect_sorted_rows(
            with_contamination(
                make_documents(spark, []),
                frame(spark, BENCHMARK_SCHEMA, [(1, QUESTION)]),
            )
        )
        == []
    )
    assert drop_contaminated(
        make_documents(spark, EDGE_CASE_ROWS), frame(spark, BENCHMARK_SCHEMA, [])
    ).count() == len(EDGE_CASE_ROWS)
