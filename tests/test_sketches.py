"""Tests that approximate reports match the exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

import pyarrow.parquet as pq
import pytest

from patronage.etl.views import purchases
from patronage.sketches import buyers, estimates, queries
from tests.support import run_sql_definition, collect_sorted_rows


@pytest.fixture(params=["large_sample_data", "awkward_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_within_rank_tolerance(sorted_values, value, target_rank):
    """Return whether ``value`` occurs near the one-based ``target_rank``, within 0.1% of the value count plus one."""
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    tolerance = 0.001 * len(sorted_values) + 1
    return (
        min_rank <= max_rank
        and min_rank - tolerance <= target_rank <= max_rank + tolerance
    )


def is_close_count(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def buyers_by_country_and_day(data_dir):
    countries = dict(
        collect_sorted_rows(
            run_sql_definition("clean_customers", data_dir).select(
                ["customer_id", "country"]
            )
        )
    )
    buyer_ids = defaultdict(lambda: defaultdict(set))
    for sale in (
        run_sql_definition("sales", data_dir)
        .select(["customer_id", "day"])
        .drop_null()
        .to_pylist()
    ):
        buyer_ids[countries[sale["customer_id"]]][sale["day"]].add(sale["customer_id"])
    return buyer_ids


def test_transaction_profile(spark, data_dir):
    cleaned = run_sql_definition("clean_transactions", data_dir).to_pandas()
    groups = dict(list(cleaned.groupby("currency"))) | (
        {"all": cleaned} if len(cleaned) else {}
    )
    profile = collect_sorted_rows(queries.approx_transaction_profile(spark, data_dir))
    assert sorted(row[0] for row in profile) == sorted(groups)
    for currency, count, customer_count, *quantiles in profile:
        amounts = sorted(groups[currency]["amount"])
        assert count == len(amounts)
        assert is_close_count(customer_count, groups[currency]["customer_id"].nunique())
        assert all(
            is_within_rank_tolerance(amounts, value, q * count)
            for value, q in zip(quantiles, (0.5, 0.9, 0.99))
        )


def test_high_value_flags(spark, data_dir):
    spends = dict(
        collect_sorted_rows(
            run_sql_definition("rfm_features", data_dir).select(
                ["customer_id", "total_spend"]
            )
        )
    )
    flags = queries.approx_high_value_flags(spark, data_dir).collect()
    assert {row.customer_id: row.total_spend for row in flags} == spends
    assert all(row.is_high_value == (row.total_spend >= row.threshold) for row in flags)
    thresholds = {row.threshold for row in flags}
    assert len(thresholds) <= 1
    for threshold in thresholds:
        assert is_within_rank_tolerance(
            sorted(spends.values()), threshold, int((len(spends) - 1) * 0.8 + 0.5) + 1
        )


def test_active_customers(spark, data_dir):
    exact = {}
    for country, by_day in buyers_by_country_and_day(data_dir).items():
        last_seen = {}
        for day in sorted(by_day):
            last_seen.update(dict.fromkeys(by_day[day], day.toordinal()))
            cutoff = day.toordinal() - 49
            exact[country, day] = (
                len(by_day[day]),
                sum(seen >= cutoff for seen in last_seen.values()),
                len(last_seen),
            )
    estimated = {
        row[:2]: row[2:]
        for row in queries.approx_active_customers(spark, data_dir).collect()
    }
    assert estimated.keys() == exact.keys()
    assert all(
        is_close_count(*pair)
        for key in exact
        for pair in zip(estimated[key], exact[key])
    )


def test_daily_sketches_merge_over_date_range(spark, awkward_data):
    start_date = date(2024, 1, 11)
    end_date = date(2024, 3, 31)
    exact = {
        country: len(
            set().union(
                *(ids for day, ids in by_day.items() if start_date <= day <= end_date)
            )
        )
        for country, by_day in buyers_by_country_and_day(awkward_data).items()
    }
    sketches = buyers.daily_buyer_sketches(purchases(spark, awkward_data))
    assert (
        dict(buyers.estimate_buyers_between(sketches, start_date, end_date).collect())
        == exact
    )


def test_heavy_customers(spark, data_dir):
    counts = Counter(
        pq.read_table(f"{data_dir}/raw_transactions.parquet")["customer_id"]
        .drop_null()
        .to_pylist()
    )
    total = counts.total()
    heavy_hitters = collect_sorted_rows(queries.approx_heavy_customers(spark, data_dir))
    assert {key for key, count in counts.items() if count >= 0.002 * total} <= {
        row[0] for row in heavy_hitters
    }
    for key, estimate, total_rows in heavy_hitters:
        assert counts[key] >= 0.001 * total
        assert abs(estimate - counts[key]) <= 0.001 * total
        assert total_rows == total


def test_early_heavy_hitter_is_found_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(1_000_000).selectExpr(
        "CASE WHEN id < 2000 THEN -1 WHEN id >= 999001 THEN -2 ELSE id END AS key"
    )
    ((key, estimate, total),) = collect_sorted_rows(
        estimates.find_heavy_hitters(df, "key")
    )
    assert (key, total) == (-1, 1_000_000)
    assert abs(estimate - 2000) <= 1000
