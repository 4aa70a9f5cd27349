"""Tests for URL rules and the gradient-boosted tree fallback classifier. All URLs are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from patronage.llm.boosting import fit_boosted_trees
from patronage.llm.recipe import URL_RULES
from patronage.llm.urls import fit_url_model, classify_urls, label_urls, with_url_rules
from tests.llm.corpus import SYLLABLES, with_clashing_columns
from tests.support import assert_rows, frame, get_physical_plan, collect_sorted_rows

RULE_CASES = [
    ("http://a.NET/X?q=/", "a.net", "/X", "net/", "block"),
    ("http://net/", "net", "/", "net/", "block"),
    ("http://a.net", "a.net", "", None, None),
    ("http://a.net?x=/en/", "a.net", "", None, None),
    ("http://internet/", "internet", "/", None, None),
    ("http://a.net:80/", "a.net:80", "/", None, None),
    (
        "https://m.example.net/en/1#top",
        "m.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("https://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    (
        "x://example.com/de/\n/y://z",
        "example.com",
        "/de/\n/y://z",
        "example.com/de/",
        "block",
    ),
    ("?u=://É.org/fr/", "É.org", "/fr/", "org/fr/", "allow"),
    ("example.net/en/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def make_labelled_urls(spark, seed, count):
    rng = random.Random(seed)

    def make_name():
        return "".join(rng.choices(SYLLABLES["aa"], k=rng.randrange(2, 7)))

    def make_url(kind):
        host = (
            f"{make_name()}{rng.randrange(10**6)}" if kind == "digits" else make_name()
        )
        suffix = "invalid" if kind == "suffix" else rng.choice(["test", "example"])
        num_params = rng.randrange(4, 8) if kind == "query" else rng.randrange(3)
        query = "&".join(f"{make_name()[:2]}=1" for _ in range(num_params))
        return f"https://{host}.{suffix}/{make_name()}/{rng.randrange(999)}.{'exe' if kind == 'file' else 'html'}?{query}"

    kinds = rng.choices(
        ["fine", "digits", "suffix", "query", "file"], [6, 1, 1, 1, 1], k=count
    )
    return frame(
        spark,
        "url string, verdict string",
        [(make_url(k), "allow" if k == "fine" else "block") for k in kinds],
    )


@pytest.fixture(scope="module")
def model(spark):
    edge_cases_df = frame(
        spark,
        "url string, verdict string",
        [(None, "block"), ("x", None), ("y", "maybe"), ("", "allow")] * 2,
    )
    return fit_url_model(
        with_clashing_columns(make_labelled_urls(spark, 18, 1500).union(edge_cases_df)),
        max_examples=1200,
        trees=5,
    )


def test_longest_matching_rule_takes_precedence(spark):
    assert_rows(
        with_url_rules(
            frame(spark, "url string", [row[:1] for row in RULE_CASES]), URL_RULES
        ),
        RULE_CASES,
    )


def test_labels_urls_by_rules_and_whole_word_host_matches(spark):
    urls = [
        "http://x-BET1.test/",
        "http://alphabet.test/bet",
        "http://bet.org/fr/",
        "http://a.net/",
        None,
    ]
    labelled_df = label_urls(
        frame(spark, "url string", [(url,) for url in urls]), URL_RULES, ["bet"]
    )
    assert dict(labelled_df.collect()) == dict(
        zip(urls, ["block", "allow", "allow", "block", "allow"])
    )


def test_model_classifies_unseen_urls(spark, model):
    classified_df = classify_urls(
        make_labelled_urls(spark, 19, 600).withColumnRenamed("verdict", "truth"), model
    )
    assert classified_df.where("verdict = truth").count() >= 0.98 * 600
    assert not re.search(
        "Python|Arrow|Pandas|UDF|hashpartitioning", get_physical_plan(classified_df)
    )


def test_rules_override_model_and_all_edge_case_rows_are_classified(spark, model):
    urls = [row[:1] for row in RULE_CASES] * 2 + [(f"http://a.test/{'x9/' * 50_000}",)]
    classified_df = classify_urls(
        with_clashing_columns(frame(spark, "url string", urls), "host", "verdict"),
        model,
        URL_RULES,
    )
    rows = classified_df.collect()
    rule_verdicts = {url: verdict for url, *_, verdict in RULE_CASES}
    assert len(rows) == len(urls)
    for row in rows:
        assert row.verdict == (
            rule_verdicts.get(row.url)
            or ("block" if row.block_score > 0.5 else "allow")
        )
        assert row.length == "extra"


def test_empty_tables(spark, model):
    empty_df = frame(spark, "url string, verdict string", [])
    assert collect_sorted_rows(classify_urls(empty_df, model)) == []
    untrained_df = classify_urls(
        make_labelled_urls(spark, 20, 5), fit_url_model(empty_df)
    )
    assert set(collect_sorted_rows(untrained_df.select("verdict", "block_score"))) == {
        ("allow", 0.5)
    }


def test_stump_splits_on_first_tied_feature_and_takes_newton_step(spark):
    training_df = frame(
        spark, "x int, twin int, label int", [(1, 1, 0)] * 4 + [(2, 2, 1)] * 4
    )
    model = fit_boosted_trees(
        training_df, ["x", "twin"], trees=1, depth=2, learning_rate=1.0
    )
    # In each leaf the gradient magnitudes sum to 4 * 0.5 and the Hessians to 4 * 0.25, plus an L2 penalty of 1.
    assert [(tree.splits, tree.values) for tree in model.trees] == [
        ({1: ("x", 1.0)}, {2: -1.0, 3: 1.0})
    ]
    assert training_df.agg(F.max(model.probability())).first()[0] == pytest.approx(
        0.7310585786
    )
