"""From raw documents to training shards: filter by quality, deduplicate, decontaminate, mix and shard.

Each stage takes a session, the previous stage's output, and the data folder, which holds ``documents``,
``labels`` and ``benchmark``. All stages but the last preserve their input columns, regardless of name, and
every stage returns an empty DataFrame for empty input. Texts are not truncated.

Run it with ``python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER``, or through ``spark-submit``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from patronage import start_session
from patronage.llm import recipe
from patronage.llm.decontamination import drop_contaminated
from patronage.llm.mixing import mix_sources
from patronage.llm.quality_classifier import filter_by_quality_score
from patronage.llm.sharding import with_shards, write_shards
from patronage.llm.simhash import drop_near_duplicates
from patronage.sources.scratch import create_scratch_folder, short_lived_scratch


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labeled rows of ``docs`` and drop the documents it rejects.

    Null and empty texts are always kept, and nothing is dropped unless the training data contains both classes.
    The score threshold is inclusive, and duplicate rows are kept or dropped together.
    """
    model = recipe.train_quality_model(
        docs, recipe.read_corpus_table(spark, sf_dir, "labels")
    )
    return filter_by_quality_score(docs, model, recipe.SCORE_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group of exact or near duplicates.

    Null and empty texts form one group.
    """
    return drop_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.MAX_DIFFERING_BITS)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages.

    Null and empty texts are kept, null ids do not affect the result, and duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, recipe.read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents, up to three epochs, so each source has its weighted share of the words.

    A null source counts as a separate source. Texts without words and duplicate rows are sampled like any other row.
    """
    return mix_sources(docs, recipe.SOURCE_WEIGHTS, max_epochs=recipe.MAX_EPOCHS)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including duplicates, a ``shard`` and a unique ``slot`` in it, overwriting those columns.

    Shards are nearly equal in byte size. Identical texts go to the same shard, as do null texts.
    """
    return with_shards(docs, shards=recipe.SHARDS)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the folder's ``documents``. Each result is stored as Parquet in shared scratch space."""
    docs = recipe.read_corpus_table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_folder(spark, "corpus")
    for name, transform in STAGES:
        with short_lived_scratch():
            transform(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline on a data folder and write its shards."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    write_shards(run(start_session("corpus-pipeline"), args.data), args.output)


if __name__ == "__main__":
    main()
