"""Document quality scoring with weak supervision: heuristic rules vote or abstain, and no single rule has a veto.

Rule accuracies are estimated from the votes alone (``label_model``), and each document is scored with the
resulting probability that it is good. All per-document steps use built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    concat_ws,
    expr,
    get,
    least,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from patronage.llm.expressions import WORD_PATTERN, count_matches, let, null_to_empty
from patronage.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from patronage.llm.rows import with_struct_fields
from patronage.sources.scratch import stage

# Minimum length, in words, for a passage to count as repeated.
REPEAT_WINDOW = 5


class Rule(NamedTuple):
    """A labelling rule made of two SQL predicates on the ``with_text_signals`` columns. Abstains if neither holds."""

    bad: str
    good: str = "false"

    def vote(self) -> Column:
        """Return the rule's vote for each row."""
        return when(expr(self.bad), BAD).when(expr(self.good), GOOD).otherwise(ABSTAIN)


RULES = {
    "length": Rule("n_words < 10", "n_words >= 50"),
    "word_length": Rule("word_chars <= 2 * n_words OR word_chars > 12 * n_words"),
    "symbols": Rule("n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    "letters": Rule(
        "n_non_letters >= 0.25 * word_chars", "n_non_letters < 0.1 * word_chars"
    ),
    "capitals": Rule("n_capitals > 0.4 * word_chars", "n_capitals < 0.15 * word_chars"),
    "odd_words": Rule("n_odd_words > 0.3 * n_words", "n_odd_words < 0.1 * n_words"),
    "vocabulary": Rule(
        "n_distinct_words < pow(n_words, 0.65)", "n_distinct_words > pow(n_words, 0.8)"
    ),
    "doubled_words": Rule(
        "n_doubled_words > 0.2 * n_words", "n_doubled_words < 0.05 * n_words"
    ),
    "repeated_lines": Rule(
        "n_dup_lines > 0.3 * n_lines", "n_lines > 1 AND n_dup_lines = 0"
    ),
    "repeated_passages": Rule(
        "n_repeat_words > 0.2 * n_words", "n_repeat_words < 0.05 * n_words"
    ),
}

# Regexes whose matches are counted per text. An odd word ends in consecutive punctuation or has no letters.
_COUNT_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_non_letters": r"[^\p{L}\s\p{M}]",
    "n_capitals": r"\p{Lu}",
    "n_odd_words": r"[^\p{L}\s](?:(?<!\S.)[^\p{L}\s]*+|(?<=\p{Punct}{2}))(?!\S)",
}


def with_text_signals(docs: DataFrame) -> DataFrame:
    """Add the count columns that the rules vote on. All counts are 0 for null or empty text.

    Adds ``n_words``, ``n_distinct_words``, ``n_doubled_words`` (words equal to the previous word), ``word_chars``
    (code points in words), ``n_symbols``, ``n_non_letters``, ``n_capitals``, ``n_odd_words``, ``n_lines`` (lines
    containing a word), ``n_dup_lines`` (duplicates of an earlier line) and ``n_repeat_words`` (words covered by a
    repeated 5-gram).
    """
    text = null_to_empty("text")

    def build_signals(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "n_distinct_words": size(array_distinct(words)),
            "n_doubled_words": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
            "word_chars": F.length(array_join(words, "")),
            **{
                name: count_matches(text, pattern)
                for name, pattern in _COUNT_PATTERNS.items()
            },
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(words) > REPEAT_WINDOW,
                let(_word_ngrams(words), _count_repeated_ngram_words),
            ).otherwise(0),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return with_struct_fields(
        docs,
        let(
            all_words,
            lambda words: let(all_lines, lambda lines: build_signals(words, lines)),
        ),
    )


def fit_rules(signals: DataFrame, rules: Mapping[str, Rule] = RULES) -> LabelModel:
    """Estimate rule accuracies from their votes on every row of ``signals``."""
    return fit_label_model(signals, _rule_votes(rules))


def with_quality_probability(
    signals: DataFrame, model: LabelModel, rules: Mapping[str, Rule] = RULES
) -> DataFrame:
    """Add ``quality_probability`` and ``objections``, the names of the rules that voted against the row."""
    votes = _rule_votes(rules)
    failed_rules = array_compact(
        array(*(when(vote == BAD, name) for name, vote in votes.items()))
    )
    return signals.withColumns(
        {"quality_probability": model.posterior(votes), "objections": failed_rules}
    )


def score_by_rules(
    docs: DataFrame, rules: Mapping[str, Rule] = RULES, keep_text: bool = False
) -> DataFrame:
    """Fit rule accuracies on ``docs`` and add the signals, ``quality_probability`` and ``objections`` to each row.

    Signals are computed once, and ``text`` is dropped unless ``keep_text`` is set. With the default rules, null
    or empty text gets negative votes and no positive ones. Duplicate rows each count in the fit, and rows with
    the same votes get the same probability.
    """
    signals = with_text_signals(docs)
    signals = stage(signals if keep_text else signals.drop("text"))
    return with_quality_probability(signals, fit_rules(signals, rules), rules)


def _rule_votes(rules: Mapping[str, Rule]) -> dict[str, Column]:
    return {name: rule.vote() for name, rule in rules.items()}


def _word_ngrams(words: Column) -> Column:
    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)
    return transform(
        starts,
        lambda start: concat_ws(
            " ", *(get(words, start + i) for i in range(REPEAT_WINDOW))
        ),
    )


def _count_repeated_ngram_words(windows: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting makes duplicates adjacent in O(n log n) time."""

    def filter_repeated(sorted_ngrams: Column) -> Column:
        return F.filter(
            sorted_ngrams,
            lambda ngram, i: ngram["words"].isin(
                *(get(sorted_ngrams, i + j)["words"] for j in (-1, 1))
            ),
        )

    def count_covered_words(starts: Column) -> Column:
        span_lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(span_lengths, lit(0), lambda acc, length: acc + length)

    indexed_ngrams = transform(
        windows, lambda words, start: struct(words.alias("words"), start.alias("start"))
    )
    starts = sort_array(let(sort_array(indexed_ngrams), filter_repeated)["start"])
    return when(
        size(array_distinct(windows)) < size(windows), let(starts, count_covered_words)
    ).otherwise(0)
