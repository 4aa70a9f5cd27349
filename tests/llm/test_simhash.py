"""Tests for SimHash fingerprints and near-duplicate detection against a brute-force pairwise reference."""

import random
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import col

from patronage.llm import simhash
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    lower_ascii,
    prose,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_rows, frame, collect_sorted_rows


def signed(bits):
    return (bits + 2**63) % 2**64 - 2**63


def reference_fingerprint(text, shingle_size=3):
    words = split_words(lower_ascii(text))
    shingles = (
        [
            words[i : i + shingle_size]
            for i in range(max(len(words) - shingle_size + 1, 1))
        ]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return signed(
        sum(
            2**bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def group_near_duplicates(fingerprints, max_distance):
    return reference_components(
        fingerprints,
        (
            pair
            for pair in combinations(fingerprints, 2)
            if hamming_distance(*pair) <= max_distance
        ),
    )


def make_near_duplicates():
    rng, rows = random.Random(21), []
    for _ in range(8):
        words = prose(rng, 700).split()
        for _ in range(12):
            rows.append((rng.randrange(10**6), rng.choice([" ", "\n\t"]).join(words)))
            words[rng.randrange(len(words))] = rng.choice(["Edit", "EDIT"])
    return rows


@pytest.fixture(scope="module")
def expected():
    rows = [
        (row[0], reference_fingerprint(row[1]))
        for row in make_near_duplicates() + EDGE_CASE_ROWS
    ]
    groups = group_near_duplicates({fingerprint for _, fingerprint in rows}, 2)
    return [
        (
            *row,
            min(
                (
                    doc_id
                    for doc_id, fingerprint in rows
                    if fingerprint in groups[row[1]] and doc_id is not None
                ),
                default=None,
            ),
        )
        for row in rows
    ]


@pytest.mark.parametrize("length", [1, 3, 5])
def test_short_text_fingerprints_match_reference(spark, length):
    texts = [
        None,
        "",
        "One",
        "one TWO",
        "a b c",
        "a b c d",
        "É é\u00a0x \x1c y z z z z",
    ]
    rows = (
        make_documents(spark, list(enumerate(texts)))
        .select(simhash.simhash(col("text"), length))
        .collect()
    )
    assert [row[0] for row in rows] == [
        reference_fingerprint(text, length) for text in texts
    ]


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"),
    [(0, 64), (1, 3), (2, 1), (2, 8), (2, 999), (3, 8), (4, 30)],
)
def test_edges_respect_max_distance_and_match_reference_components(
    spark, max_distance, max_bucket
):
    rng, fingerprints = random.Random(22), set()
    for centre in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]:
        bit_positions = rng.choice([range(64), range(10), range(27, 37), range(54, 64)])
        fingerprints |= {
            signed(
                centre
                ^ sum(2**bit for bit in rng.sample(bit_positions, rng.randrange(6)))
            )
            for _ in range(40)
        }
    fingerprints_df = frame(
        spark, "fingerprint bigint", [(fingerprint,) for fingerprint in fingerprints]
    )
    edges = simhash.link_fingerprints(
        fingerprints_df, max_distance, max_bucket
    ).collect()
    assert all(0 < hamming_distance(*edge) <= max_distance for edge in edges)
    assert reference_components(fingerprints, edges) == group_near_duplicates(
        fingerprints, max_distance
    )


def test_near_duplicate_groups_match_pairwise_reference(
    spark_at_scale, monkeypatch, expected
):
    monkeypatch.setattr(simhash, "_MAX_TASK_LINKS", 10)
    assert any(
        a[2] == b[2] is not None and hamming_distance(a[1], b[1]) > 2
        for a, b in combinations(expected, 2)
    )
    docs = with_clashing_columns(
        make_documents(spark_at_scale, make_near_duplicates() + EDGE_CASE_ROWS),
        "component_id",
    )
    assert_rows(simhash.near_duplicate_groups(docs), expected)


def test_dedup_keeps_exactly_one_row_per_group(spark, expected):
    docs = with_clashing_columns(
        make_documents(
            spark, make_near_duplicates() + EDGE_CASE_ROWS * 2 + [(None, "")]
        )
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    # Two unrelated texts have a null id and two have id -4, so each of these ids represents two groups.
    assert_rows(
        deduplicated_df.select("doc_id"),
        [*{row[2:] for row in expected}, (None,), (-4,)],
    )


def test_empty_corpus_has_no_groups(spark):
    assert (
        collect_sorted_rows(simhash.near_duplicate_groups(make_documents(spark, [])))
        == []
    )
