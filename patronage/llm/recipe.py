"""Table loading, configuration and training steps shared by the built-in corpus queries and the corpus pipeline."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, crc32

from patronage.llm.mixing import cycling_weights
from patronage.llm.quality_classifier import QualityModel, fit_quality_model
from patronage.llm.samples import sample_labelled_texts
from patronage.llm.toxicity import ToxicityModel, fit_toxicity_model
from patronage.llm.urls import ALLOW, BLOCK, UrlRule


class Fold(NamedTuple):
    """A holdout fold: the documents where the CRC-32 of the id string, modulo ``folds``, equals ``remainder``."""

    remainder: int
    folds: int

    def held_out(self) -> Column:
        """Return whether ``doc_id`` is in this fold. Null ids are never held out."""
        return (
            crc32(col("doc_id").cast("string").cast("binary")) % self.folds
        ).eqNullSafe(self.remainder)


QUALITY_FOLD = Fold(remainder=0, folds=5)
TOXICITY_FOLD = Fold(remainder=2, folds=4)
LANGUAGE_FOLD = Fold(remainder=1, folds=3)
SCORE_THRESHOLD = 0.3
MAX_CONFIRMED_TOXIC = 3_000

SHINGLE_WORDS = 3
MAX_DIFFERING_BITS = 2

SOURCE_WEIGHTS = cycling_weights(1, 2, 3)
MAX_EPOCHS = 3
SHARDS = 8

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)

# Host keywords that indicate advertising, adult, gambling or pharmacy spam. Only used to label training examples.
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bet",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "viagra",
    "xxx",
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train on ``labels.quality``, excluding the holdout fold."""
    return fit_quality_model(
        docs,
        labels.filter(~QUALITY_FOLD.held_out()).selectExpr(
            "doc_id", "quality AS label"
        ),
    )


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on ``labels.toxic``, excluding the holdout fold. Negative labels are only used for the class prior."""
    docs, labels = (table.filter(~TOXICITY_FOLD.held_out()) for table in (docs, labels))
    valid_labels = labels.selectExpr("doc_id", "toxic AS label").dropna().distinct()
    n_toxic, n_labels = valid_labels.agg(
        count_if(col("label") == 1), count("*")
    ).first()
    confirmed = sample_labelled_texts(
        docs, valid_labels.filter("label = 1"), MAX_CONFIRMED_TOXIC
    )
    # Smooth the class prior towards 10% toxic when there are few labels.
    return fit_toxicity_model(
        confirmed, docs, (n_toxic + 1) / (n_labels + 10), MAX_CONFIRMED_TOXIC
    )
