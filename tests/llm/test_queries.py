"""Tests for the built-in corpus queries and the pipeline on sample, edge-case and empty datasets."""

import hashlib
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from patronage.llm import queries, recipe
from tests.llm.corpus import CLASHING_NAMES, EDGE_CASE_ROWS
from tests.support import assert_same_table, run_sql_definition, prefetch_results

TABLES = ("documents", "labels", "pages", "benchmark")
QUERIES = {
    query.__name__: query
    for query in (
        corpus_pipeline.run,
        queries.url_verdicts,
        queries.source_mix,
        queries.secret_scan,
        queries.quality_rules,
        queries.toxicity_scores,
        queries.language_predictions,
        queries.quality_scores,
        queries.near_duplicates,
        queries.shard_assignment,
        queries.benchmark_contamination,
    )
}


def parametrize_on_sample(query_name):
    return pytest.mark.parametrize(("name", "data"), [(query_name, "sample")])


@pytest.fixture(scope="module")
def folders(sample_data, tmp_path_factory):
    schemas = {name: pq.read_schema(f"{sample_data}/{name}.parquet") for name in TABLES}
    edge_case_tables = {
        "documents": [(*row, None) for row in EDGE_CASE_ROWS],
        "labels": [
            (-4, 1, 1),
            (-4, 1, 1),
            (-2, 1, None),
            (None, 0, 0),
            (-1, None, 1),
            (77, 0, 0),
        ],
        "pages": [
            (1, None, None),
            (None, "http://a.net/", ""),
            (None, "http://a.net/", ""),
            (2, "a://org/fr/", None),
        ],
        "benchmark": [(None, "without any"), (1, None), (1, "")],
    }
    paths = {"sample": sample_data}
    for dataset, tables in {"odd": edge_case_tables, "empty": {}}.items():
        paths[dataset] = str(tmp_path_factory.mktemp(dataset))
        for name, schema in schemas.items():
            table = pa.Table.from_pylist(
                [dict(zip(schema.names, row)) for row in tables.get(name, [])], schema
            )
            for extra_column in sorted(
                {*CLASHING_NAMES, "score", "held_out", "shard", "verdict"}
                - {*schema.names}
            ):
                table = table.append_column(
                    extra_column, pa.array(["extra"] * len(table), pa.string())
                )
            pq.write_table(table, f"{paths[dataset]}/{name}.parquet")
    return paths


@pytest.fixture(scope="module")
def results(request, spark, folders):
    return prefetch_results(
        request, lambda name, data: QUERIES[name](spark, folders[data]).toArrow()
    )


@pytest.fixture(scope="module")
def known(sample_data):
    docs, labels = (
        pq.read_table(f"{sample_data}/{name}.parquet").to_pandas()
        for name in TABLES[:2]
    )
    return docs.merge(labels, how="left")


@pytest.mark.parametrize("data", ["odd", "empty"])
@pytest.mark.parametrize("name", ["run"])
def test_pipeline_handles_edge_case_rows_and_preserves_extra_columns(
    results, folders, name, data
):
    result = results(name=name, data=data)
    docs = pq.read_table(f"{folders[data]}/documents.parquet").drop(["shard"])
    assert result.column_names == [*docs.column_names, "shard", "slot"]
    assert all(
        row in docs.to_pylist() for row in result.drop(["shard", "slot"]).to_pylist()
    )
    assert bool(result.num_rows) == bool(docs.num_rows)


@parametrize_on_sample("run")
def test_pipeline_produces_clean_mixed_corpus_in_balanced_shards(
    results, known, sample_data, name, data
):
    result = results(name=name, data=data).to_pandas().merge(known)
    contaminated = (
        run_sql_definition("benchmark_contamination", sample_data)
        .to_pandas()
        .query("contaminated")
    )
    assert len(contaminated) > 0 == result.doc_id.isin(contaminated.doc_id).sum()
    assert result.text.nunique() == result.doc_id.nunique() > 0.5 * len(known)
    assert (result.quality == 0).mean() < 0.005
    assert 1 < result.doc_id.value_counts().max() <= 3
    shard_sizes = (
        result.text.map(lambda text: len(text.encode()) + 1).groupby(result.shard).sum()
    )
    assert len(shard_sizes) == 8
    assert shard_sizes.max() < 1.01 * shard_sizes.min()


@pytest.mark.parametrize("data", ["odd", "empty"])
@pytest.mark.parametrize("name", list(QUERIES)[1:])
def test_queries_return_one_row_per_input_row(results, folders, name, data):
    table = pq.read_table(
        f"{folders[data]}/{'pages' if name == 'url_verdicts' else 'documents'}.parquet"
    )
    assert Counter(results(name=name, data=data)[0].to_pylist()) == Counter(
        table[0].to_pylist()
    )


@parametrize_on_sample("benchmark_contamination")
def test_contamination_matches_its_sql_definition(results, sample_data, name, data):
    assert_same_table(
        results(name=name, data=data), run_sql_definition(name, sample_data)
    )


@pytest.mark.parametrize("data", ["sample"])
@pytest.mark.parametrize(
    "name", ["toxicity_scores", "quality_scores", "language_predictions"]
)
def test_held_out_accuracy(results, known, name, data):
    (held_out_fold, num_folds), prediction_col, label_col = {
        "toxicity_scores": (recipe.TOXICITY_FOLD, "predicted", "toxic"),
        "quality_scores": (recipe.QUALITY_FOLD, "predicted", "quality"),
        "language_predictions": (recipe.LANGUAGE_FOLD, "lang_pred", "lang"),
    }[name]
    result = results(name=name, data=data).to_pandas().merge(known)
    assert list(result.held_out) == [
        zlib.crc32(str(doc_id).encode()) % num_folds == held_out_fold
        for doc_id in result.doc_id
    ]
    held_out = result[result.held_out].dropna(subset=label_col)
    assert (held_out[prediction_col] == held_out[label_col]).mean() >= 0.96


@parametrize_on_sample("quality_rules")
def test_quality_rules_agree_with_unseen_labels(results, known, name, data):
    result = (
        results(name=name, data=data).to_pandas().merge(known).dropna(subset="quality")
    )
    assert not (result.base_failed & result.kept).any()
    base_passed = result[~result.base_failed]
    assert (base_passed.kept == base_passed.quality).mean() >= 0.99


@parametrize_on_sample("secret_scan")
def test_secret_counts_and_digests_match_strong_spans(results, name, data):
    rows = results(name=name, data=data).to_pylist()
    assert any(row["n_assign"] for row in rows)
    for row in rows:
        strong_spans = [
            span
            for span in row["spans"].split(",")
            if span.startswith(("assign:", "access:", "hex:"))
        ]
        assert len(strong_spans) == row["n_assign"] + row["n_access"] + row["n_hex"]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(strong_spans).encode()).hexdigest()
        )


def test_held_out_labels_do_not_leak_into_training(spark, sample_data):
    docs, labels = (
        recipe.read_corpus_table(spark, sample_data, name) for name in TABLES[:2]
    )
    for train_fn, fold, label_col, weights_attr in [
        (recipe.train_quality_model, recipe.QUALITY_FOLD, "quality", "output"),
        (recipe.train_toxicity_model, recipe.TOXICITY_FOLD, "toxic", "weights"),
    ]:
        flipped_labels = labels.withColumn(
            label_col, labels[label_col].bitwiseXOR(fold.held_out().cast("int"))
        )
        original_weights, retrained_weights = (
            getattr(train_fn(docs, df), weights_attr).tolist()
            for df in (labels, flipped_labels)
        )
        assert original_weights == retrained_weights
