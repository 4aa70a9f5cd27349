"""Learned models beat simple baselines on held-out days, and never learn from those days."""

from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from patronage import cli
from patronage.etl.views import purchases
from patronage.features.rfm import basic_rfm
from patronage.models import lifetime_value, likelihood, queries, segments
from patronage.models.jobs import MODEL_JOBS
from patronage.models.versions import get_latest_version_path, new_version
from tests.datasets import with_positions, write_folder
from tests.support import (
    run_sql_definition,
    frame,
    collect_sorted_rows,
    prefetch_results,
)

MODELS = [
    queries.rfm_segments,
    queries.churn_model_scores,
    queries.future_spend_model,
    queries.impute_missing_category,
    queries.category_recommendations,
    queries.customer_lifetime_value,
]


def split_sales(data_dir, holdout_days):
    """The final transactions with their ``age`` in days at the cutoff; it is negative for held-out ones."""
    sales = run_sql_definition("sales", data_dir).to_pandas()
    days = sales["timestamp"].dt.normalize()
    return sales.assign(age=(days.max() - days).dt.days - holdout_days)


def to_pandas_by_customer(result):
    return result.toPandas().set_index("customer_id").sort_index()


def area_under_roc(scores, outcomes):
    positives = outcomes.sum()
    return (
        (scores.rank()[outcomes].sum() - positives * (positives + 1) / 2)
        / positives
        / (~outcomes).sum()
    )


def most_frequent(values):
    return min(Counter(values).items(), key=lambda item: (-item[1], item[0]))[0]


def squared_distances(points, labels):
    centres = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, np.newaxis] - centres) ** 2).sum(axis=2)


def converged_k_means_cost(points, seed):
    labels = np.random.default_rng(seed).integers(5, size=len(points))
    while True:
        distances = squared_distances(points, labels)
        if (distances.argmin(axis=1) == labels).all():
            return distances.min(axis=1).sum()
        labels = distances.argmin(axis=1)


def test_segments_are_as_tight_as_the_best_of_ten_k_means_runs(spark, sample_data):
    result = to_pandas_by_customer(queries.rfm_segments(spark, sample_data))
    labels = result.pop("segment").to_numpy()
    features = (
        run_sql_definition("rfm_features", sample_data)
        .to_pandas()
        .set_index("customer_id")
        .sort_index()
    )
    pd.testing.assert_frame_equal(
        result, features[result.columns].dropna(), check_dtype=False
    )

    logarithms = np.log1p(result.to_numpy(float))
    points = (logarithms - logarithms.mean(axis=0)) / logarithms.std(axis=0)
    distances = squared_distances(points, labels)
    assert set(labels) == set(range(5))
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    best = min(converged_k_means_cost(points, seed) for seed in range(10))
    assert distances[np.arange(len(labels)), labels].sum() <= 1.1 * best


def test_churn_probabilities_rank_well_and_are_calibrated(spark, sample_data):
    sales = split_sales(sample_data, 50)
    result = to_pandas_by_customer(queries.churn_model_scores(spark, sample_data))
    chance = result["churn_probability"]
    churned = result["churned"]
    assert (
        result["days_inactive"].to_dict()
        == sales[sales["age"] >= 0].groupby("customer_id")["age"].min().to_dict()
    )
    assert (churned != result.index.isin(sales[sales["age"] < 0]["customer_id"])).all()
    assert chance.between(0, 1).all()
    assert area_under_roc(chance, churned) > area_under_roc(
        result["days_inactive"], churned
    )
    assert ((chance - churned) ** 2).mean() < 0.7 * churned.var()


def test_predicted_spend_beats_recent_spend_and_any_constant(spark, sample_data):
    sales = split_sales(sample_data, 90)
    result = to_pandas_by_customer(queries.future_spend_model(spark, sample_data))
    assert set(result.index) == set(sales[sales["age"] >= 0]["customer_id"])
    for column, period in {
        "recent_spend": sales["age"].between(0, 89),
        "actual_spend": sales["age"] < 0,
    }.items():
        cents = (
            sales[period]
            .groupby("customer_id")["cents"]
            .sum()
            .reindex(result.index, fill_value=0)
        )
        assert (result[column] == cents / 100).all()
    recent, actual, predicted = np.log1p(result.to_numpy()).T
    assert (predicted >= 0).all()
    assert ((predicted - actual) ** 2).mean() < 0.9 * min(
        ((recent - actual) ** 2).mean(), actual.var()
    )


def test_imputed_categories_beat_each_customers_favourite(spark, sample_data):
    sales = split_sales(sample_data, 90).set_index("transaction_id")
    known = sales["category"] != "NA"
    training = sales[known & (sales["age"] >= 0)]
    held_out = sales[known & (sales["age"] < 0)]
    favourites = training.groupby("customer_id")["category"].agg(most_frequent)
    baseline = (
        held_out["customer_id"]
        .map(favourites)
        .fillna(most_frequent(training["category"]))
    )

    result = (
        queries.impute_missing_category(spark, sample_data)
        .toPandas()
        .set_index("transaction_id")
    )
    assert sorted(result.index) == sorted([*held_out.index, *sales[~known].index])
    assert result["known_category"].dropna().to_dict() == held_out["category"].to_dict()
    assert set(result["predicted_category"]) <= set(training["category"])
    hits = (result["predicted_category"] == result["known_category"]).sum()
    assert hits > 1.1 * (baseline == held_out["category"]).sum()


def test_an_imputed_category_scores_highest_of_all_categories(spark, awkward_data):
    sales = split_sales(awkward_data, 90).set_index("transaction_id")
    sales["band"] = np.floor(2 * np.log1p(sales["amount_in_eur"])).fillna(-1)
    training = sales.query("category != 'NA' and age >= 0")
    overall = Counter(training["category"])
    tastes, prices = (
        Counter(zip(training[name], training["category"]))
        for name in ("customer_id", "band")
    )
    for transaction, _, predicted in queries.impute_missing_category(
        spark, awkward_data
    ).collect():
        customer, band = (
            sales.at[transaction, "customer_id"],
            sales.at[transaction, "band"],
        )
        scores = {
            category: (tastes[customer, category] + 4 * count / len(training))
            * prices[band, category]
            / count
            for category, count in overall.items()
        }
        assert scores[predicted] == pytest.approx(max(scores.values()))


@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
def test_recommendations_are_new_to_the_customer_and_beat_popularity(
    request, spark, data
):
    sales = split_sales(request.getfixturevalue(data), 90).query("category != 'NA'")
    owned, later = (
        part.groupby("customer_id")["category"].agg(set)
        for part in map(sales.query, ["age>=0", "age<0"])
    )
    buyers = Counter(category for categories in owned for category in categories)
    popular = sorted(buyers, key=lambda category: (-buyers[category], category))
    offers = {}
    for customer, position, category in collect_sorted_rows(
        queries.category_recommendations(spark, request.getfixturevalue(data))
    ):
        offers.setdefault(customer, {})[position] = category

    assert set(offers) <= set(owned.index)
    hits = baseline_hits = 0
    for customer, categories in owned.items():
        candidates = [name for name in popular if name not in categories]
        offered = offers.get(customer, {})
        assert list(offered) == [1, 2, 3][: len(candidates)]
        assert len(set(offered.values()) & set(candidates)) == len(offered)
        hits += not later.get(customer, set()).isdisjoint(offered.values())
        baseline_hits += not later.get(customer, set()).isdisjoint(candidates[:3])
    if data == "sample_data":
        assert hits > 1.1 * baseline_hits


@pytest.fixture(scope="module")
def predictions_before_and_after_tampering(
    request, spark, awkward_data, tmp_path_factory
):
    sales = (
        run_sql_definition("transactions_in_eur", awkward_data)
        .drop_columns("amount_in_eur")
        .drop_null()
        .to_pylist()
    )
    customers = collect_sorted_rows(
        pq.read_table(f"{awkward_data}/raw_customers.parquet")
    )
    folder = tmp_path_factory.mktemp("tampered")

    def predictions(model, holdout_days, changes):
        cutoff = max(sale["timestamp"] for sale in sales).date() - timedelta(
            days=holdout_days
        )
        rows = [
            sale | (changes if sale["timestamp"].date() > cutoff else {})
            for sale in sales
        ]
        raw = with_positions(
            [(row | {"timestamp": str(row["timestamp"])}).values() for row in rows]
        )
        data = write_folder(
            folder / f"{model.__name__}-{len(changes)}",
            raw_customers=customers,
            raw_transactions=raw,
        )
        result = model(spark, data)
        return [row[-1] for row in result.orderBy(result.columns[:2]).collect()]

    def before_and_after(model, holdout_days):
        # A category is predicted from the purchase's own buyer and amount, so there these must stay.
        changes = (
            {}
            if model is queries.impute_missing_category
            else {"customer_id": 7, "amount": 5000.0}
        )
        return predictions(model, holdout_days, {}), predictions(
            model, holdout_days, changes | {"category": "other"}
        )

    return prefetch_results(request, before_and_after)


@pytest.mark.parametrize(
    ("model", "holdout_days"),
    [
        (queries.churn_model_scores, 50),
        (queries.future_spend_model, 90),
        (queries.impute_missing_category, 90),
        (queries.category_recommendations, 90),
    ],
)
def test_held_out_days_do_not_influence_predictions(
    predictions_before_and_after_tampering, model, holdout_days
):
    before, after = predictions_before_and_after_tampering(
        model=model, holdout_days=holdout_days
    )
    assert after == pytest.approx(before)


@pytest.fixture(scope="module")
def results_of_little_history(request, spark, empty_data, tmp_path_factory):
    sales = [
        (1, 1, 5.0, "USD", "2024-01-01 10:00:00", "food"),
        (2, 2, 5.0, "USD", "2024-01-01 10:00:00", "toys"),
        (3, 1, float("nan"), "EUR", "2024-04-10 10:00:00", None),
    ]
    customers = [(1, "FI", None, None), (2, "FI", None, None)]
    folder = tmp_path_factory.mktemp("little")
    little_data = write_folder(
        folder,
        raw_customers=with_positions(customers),
        raw_transactions=with_positions(sales),
    )
    return prefetch_results(
        request,
        lambda model: [
            model(spark, data).toPandas() for data in (empty_data, little_data)
        ],
    )


@pytest.mark.parametrize("model", MODELS)
def test_models_cope_with_no_history_and_with_almost_none(
    results_of_little_history, model
):
    from_none, from_little = results_of_little_history(model=model)
    assert from_none.empty
    assert not from_little.empty
    assert from_little.iloc[:, -1].notna().all()


def test_lifetime_model_foresees_customers_who_behave_as_it_assumes(spark, tmp_path):
    dice = np.random.default_rng(0)
    size = 20_000
    observed = 400
    rate = dice.gamma(1.5, 1 / 30, size)
    lifetime_visits = dice.geometric(dice.beta(1.2, 14, size))
    spend_scale = 1 / dice.gamma(4, 1 / 60, size)
    times = np.cumsum(dice.exponential(1 / rate[:, np.newaxis], (size, 300)), axis=1)
    times = np.where(
        np.arange(300) < lifetime_visits[:, np.newaxis], times - times[:, :1], np.inf
    )
    visits = (times <= observed).sum(axis=1)
    next_year = ((times > observed) & (times <= observed + 365)).sum(axis=1)
    histories = pd.DataFrame(
        {
            "customer_id": range(size),
            "visits": visits,
            "active_days": times[np.arange(size), visits - 1],
            "observed_days": observed,
            "priced_visits": visits,
            "visit_spend": dice.gamma(2 * visits, spend_scale / visits),
        }
    )
    lifetime_value.train_lifetime_model(
        spark.createDataFrame(histories), str(tmp_path / "model")
    )
    result = to_pandas_by_customer(
        lifetime_value.lifetime_values(
            spark.createDataFrame(histories), str(tmp_path / "model")
        )
    )

    alive = pd.Series(lifetime_visits > visits)
    for _, band in result["probability_alive"].groupby(
        (4 * result["probability_alive"]).astype(int)
    ):
        assert band.mean() == pytest.approx(alive[band.index].mean(), abs=0.04)
    assert result["expected_visits_next_year"].mean() == pytest.approx(
        next_year.mean(), rel=0.03
    )
    assert result["expected_visit_spend_eur"].mean() == pytest.approx(
        2 * spend_scale.mean(), rel=0.03
    )


def test_expected_visits_agree_with_sampling():
    dice, (r, alpha, a, b), discount = (
        np.random.default_rng(1),
        (0.8, 15.0, 0.6, 9.0),
        0.0003,
    )
    for visits, observed in [(1, 0), (12, 300), (700, 730)]:
        rate = dice.gamma(r + visits - 1, 1 / (alpha + observed), 10**6)
        dropout = dice.beta(a, b + visits, 10**6)
        sampled = [
            (-np.expm1(-365 * rate * dropout) / dropout).mean(),
            (rate / (rate * dropout + discount)).mean(),
        ]
        computed = lifetime_value.expected_visits(
            (r, alpha, a, b), np.array([visits]), np.array([observed]), discount
        )
        assert computed[:, 0] == pytest.approx(sampled, rel=0.02)


def test_lifetime_values_of_the_sample_are_plausible(spark, sample_data):
    result = to_pandas_by_customer(queries.customer_lifetime_value(spark, sample_data))
    recencies = run_sql_definition("rfm_features", sample_data).select(
        ["customer_id", "days_since_last_transaction"]
    )
    assert result["days_inactive"].to_dict() == dict(
        collect_sorted_rows(recencies.drop_null())
    )
    assert result["probability_alive"].between(0, 1).all()
    assert (result["remaining_value_eur"] >= 0).all()
    regulars = result[result["visits"] >= 30]
    assert regulars.query("days_inactive < 5")["probability_alive"].min() > 0.8
    assert regulars.query("days_inactive > 200")["probability_alive"].max() < 0.05


def test_a_day_of_over_ten_billion_counts_in_full(spark):
    sales = [(1, datetime(2024, 1, 1, hour), 6e9) for hour in (9, 10)] + [
        (1, datetime(2024, 1, 2), 4e9)
    ]
    table = frame(
        spark,
        "customer_id bigint, timestamp timestamp_ntz, amount_in_eur double",
        sales,
    )
    assert collect_sorted_rows(
        lifetime_value.visit_histories(table).select("priced_visits", "visit_spend")
    ) == [(2, 8e9)]


def test_a_fit_that_has_not_converged_is_refused(
    spark, awkward_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(likelihood, "_MAX_PASSES", 1)
    monkeypatch.setattr(segments, "_MAX_PASSES", 1)
    sales = purchases(spark, awkward_data)
    with pytest.raises(ArithmeticError, match="converged"):
        lifetime_value.train_lifetime_model(
            lifetime_value.visit_histories(sales), str(tmp_path)
        )
    with pytest.raises(ArithmeticError, match="converged"):
        segments.train_segments(basic_rfm(sales), str(tmp_path))
    assert not list(tmp_path.iterdir())


@pytest.fixture(scope="module")
def retrained(request, spark, awkward_data, tmp_path_factory):
    def train_twice_and_score(name):
        job, path = MODEL_JOBS[name](), str(folder / name)
        for sales in (
            purchases(spark, awkward_data).where("customer_id < 20"),
            purchases(spark, awkward_data),
        ):
            job.train(sales, path)
        return (
            get_latest_version_path(spark, path),
            job.score(purchases(spark.newSession(), awkward_data), path).toArrow(),
        )

    folder = tmp_path_factory.mktemp("models")
    return prefetch_results(request, train_twice_and_score)


@pytest.mark.parametrize("name", MODEL_JOBS)
def test_a_model_is_retrained_at_its_path_and_scores_in_a_new_session(retrained, name):
    version, scores = retrained(name=name)
    assert version.endswith("/000002")
    assert scores.num_rows > 0 == scores[-1].null_count


def test_an_interrupted_training_leaves_the_earlier_version_in_force(
    spark, awkward_data, tmp_path
):
    arguments = ["churn", awkward_data, str(tmp_path / "model")]
    assert cli.main(["--quiet", "score", *arguments, str(tmp_path / "too early")]) == 1
    assert cli.main(["--quiet", "train", *arguments]) == 0
    with pytest.raises(ConnectionError), new_version(spark, arguments[-1]) as path:
        spark.range(1).write.parquet(path)
        raise ConnectionError
    assert cli.main(["--quiet", "score", *arguments, str(tmp_path / "scores")]) == 0
    assert all(
        0 <= chance <= 1
        for chance in pq.read_table(tmp_path / "scores")[
            "churn_probability"
        ].to_pylist()
    )
