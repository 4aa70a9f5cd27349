"""Tests for secret detection and redaction. All keys, passwords and hosts are fake and grant no access."""

import random
import re
from collections import Counter

import pytest

from patronage.llm.credentials import STRONG_KINDS, redact_secrets, with_secrets
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, with_clashing_columns
from tests.support import collect_sorted_rows

ACCESS_ID = "AKIAMADEUPFORTESTS"
HEX = "0123456789abcdef" * 2
TOKEN = "Zq8Xw2Lm9Rt4Vb7Kc1Np5Hd3"

# Maps each input text to its expected (kind, matched text) findings.
CASES = {
    f'🎁 Token" : "{HEX}"': [("assign", f'Token" : "{HEX}'), ("hex", HEX)],
    f"password=1234567 {HEX[1:]}": [],
    "to\u212aen=12345678 \u017fecret=12345678": [],
    f"{ACCESS_ID[:15]} {ACCESS_ID[:16]}": [("access", ACCESS_ID[:16])],
    "pwd=tiger": [],
    f"see {TOKEN}": [],
    "user=ann host=db.example.test": [],
    "user=ann\npwd=tiger": [("identifier", "ann"), ("weak_secret", "tiger")],
    "user=ann\n\npwd=tiger": [],
    "[a]\r\nuser=ann\r\n[b]\r\npwd=tiger": [],
    f"user=ann{' ' * 195}pwd=tiger": [("identifier", "ann"), ("weak_secret", "tiger")],
    f"user=ann{' ' * 196}pwd=tiger": [],
    f"{ACCESS_ID} {TOKEN}": [("access", ACCESS_ID), ("weak_secret", TOKEN)],
    "Server=db.test:5432;api_key=12345678": [
        ("endpoint", "db.test:5432"),
        ("assign", "api_key=12345678"),
    ],
    "pg://ann:tiger@db.test/x": [
        ("identifier", "ann"),
        ("weak_secret", "tiger"),
        ("endpoint", "db.test"),
    ],
    f"a link to https://video.example.test/watch/{TOKEN}": [],
}


@pytest.fixture(scope="module")
def reported(spark):
    rows = with_secrets(make_documents(spark, list(enumerate(CASES)))).collect()
    return {
        row.text: [(kind, row.text[start:end]) for kind, start, end in row.secrets]
        for row in rows
    }


@pytest.mark.parametrize("text", CASES, ids=range(len(CASES)))
def test_weak_matches_require_nearby_complementary_match(reported, text):
    assert reported[text] == CASES[text]


def test_strong_spans_match_reference_regexes_on_random_texts(spark):
    fragments = [
        "password",
        "SeCrEt",
        "apikey",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "AKIA",
        "ABC123XYZ",
        HEX[:17],
        "é",
        "user=",
    ]
    rng = random.Random(2)
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    reference_patterns = [
        (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            8,
        ),
        (r"AKIA[A-Z0-9]+", 0, 16),
        (r"[0-9a-f]+", 0, 32),
    ]
    kind_counts = Counter()
    for row in with_secrets(make_documents(spark, list(enumerate(texts)))).collect():
        expected = sorted(
            (match.start(), kind_index, match.end())
            for kind_index, (pattern, group, min_length) in enumerate(
                reference_patterns
            )
            for match in re.finditer(pattern, row.text)
            if len(match[group]) >= min_length
        )
        strong_spans = [
            (start, STRONG_KINDS.index(kind), end)
            for kind, start, end in row.secrets
            if kind in STRONG_KINDS
        ]
        assert strong_spans == expected
        kind_counts.update(span.kind for span in row.secrets)
    assert all(kind_counts[kind] > 10 for kind in STRONG_KINDS)


def test_handles_edge_case_rows_and_clashing_columns(spark):
    rows = with_secrets(
        with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS), "secrets")
    ).collect()
    assert [(row.secrets, row.start) for row in rows] == [([], "extra")] * len(
        EDGE_CASE_ROWS
    )
    assert collect_sorted_rows(with_secrets(make_documents(spark, []))) == []


def test_long_text_with_many_matches_is_fully_scanned(spark):
    text = "user=ann pwd=tiger " * 30_000 + "://" * 50_000 + f" {ACCESS_ID}"
    (row,) = with_secrets(make_documents(spark, [(1, text)])).collect()
    assert Counter(span.kind for span in row.secrets) == {
        "identifier": 30_000,
        "weak_secret": 30_000,
        "access": 1,
    }


def test_redaction_masks_overlapping_spans_once(spark):
    rows = [
        (1, f"🎁 token={HEX} for user=ann, bye"),
        (2, "nothing"),
        (3, None),
        (4, ACCESS_ID),
    ]
    redacted_df = redact_secrets(make_documents(spark, rows), "*").select(
        "doc_id", "text"
    )
    assert collect_sorted_rows(redacted_df) == [
        (1, "🎁 * for user=*, bye"),
        (2, "nothing"),
        (3, None),
        (4, "*"),
    ]
