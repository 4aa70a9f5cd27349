"""Small test corpora. All words, languages and insults are synthetic."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import frame

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

SYLLABLES = {
    "aa": "ta ko mi ru se na lo pi ka tu ho ve".split(),
    "bb": "sch ung ber lich ein öst keit pf wen dra zug".split(),
    "cc": "жи ло ма ст ве ны ко пра ду ще".split(),
}
INSULTS = ["blorgface", "snivvet", "grumpkin", "wazzlehead"]

LONG_TEXT = " ".join(f"w{i * i % 7919}" for i in range(60_000))

EDGE_CASE_ROWS = [
    (-1, None, None, None),
    (-2, "", "aa", ""),
    (-3, " \t\n\x0b\x0c\r", "aa", None),
    (None, "a row that has no id at all", None, "web"),
    (None, "another row without any id", "bb", "web"),
    (-4, "one Row that is repeated, word for word", "aa", "web"),
    (-4, "one Row that is repeated, word for word", "aa", "web"),
    (-4, "the same id with ÉTÉ, İ, \u212a, a\u00a0b, \0 and 🎁 in it", "aa", "🎁"),
    (2**63 - 1, "12345 67890 !!!", "aa", "～"),
    (-(2**63), LONG_TEXT, None, "books"),
]

# The operators' intermediate column names, plus one name that needs quoting.
CLASHING_NAMES = (
    "row fields row_key row_no text_key size lot label words start width item_id gram fingerprint component count "
    "copies copy item bin to_date _salt _copy length a.b`c"
).split()


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from (id, text, language, source) tuples. The last two fields are optional."""
    return frame(spark, DOCUMENTS_SCHEMA, [(*row, None, None)[:4] for row in rows])


def with_clashing_columns(docs: DataFrame, *output_cols: str) -> DataFrame:
    """Add columns that collide with the operators' intermediate columns and ``output_cols``, plus an unhashable map."""
    extra_cols = [lit("extra").alias(name) for name in [*CLASHING_NAMES, *output_cols]]
    return docs.select("*", *extra_cols, create_map(lit("k"), lit(1)).alias("tags"))


def prose(dice: random.Random, words: int, language: str = "aa") -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""

    def random_word() -> str:
        stem = "".join(
            dice.choices(SYLLABLES[language], k=dice.choice([1, 2, 2, 3, 3, 4]))
        )
        return stem + dice.choice([""] * 20 + [",", ".", ".\n"])

    return " ".join(random_word() for _ in range(words)).capitalize()


def junk(dice: random.Random, words: int) -> str:
    """Generate low-quality text by corrupting prose in one of four ways."""
    corrupt = dice.choice(
        [
            lambda w: f"{w}###",
            lambda w: f"{w.upper()}!!",
            lambda w: f"{w} |",
            lambda w: f"{w} " * 9,
        ]
    )
    return " ".join(map(corrupt, prose(dice, words).split()))


def abuse(dice: random.Random, words: int) -> str:
    """Generate toxic text with about one insult per 40 words."""
    tokens = prose(dice, words).split() + dice.choices(INSULTS, k=2 + words // 40)
    return " ".join(dice.sample(tokens, len(tokens)))


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
