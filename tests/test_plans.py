"""Tests for the physical plan properties that the main pipeline needs in order to scale."""

import re

import pytest

from patronage.catalog import QUERIES
from patronage.etl.views import purchases
from patronage.features import rfm
from patronage.features.activity import activity_cells
from patronage.features.rfm import customer_statistics
from tests.support import get_physical_plan


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_data):
    plan = get_physical_plan(
        QUERIES["clean_transactions"](spark, sample_data).groupBy("category").count()
    )
    assert "GreaterThan(amount,0.0)" in plan
    assert not any(
        "timestamp" in columns or "currency" in columns
        for columns in re.findall("ReadSchema.*", plan)
    )


@pytest.mark.parametrize("name", ["clean_transactions", "retention_targets"])
def test_window_group_limit_applies_before_shuffle(spark, awkward_data, name):
    limit = {"clean_transactions": 1, "retention_targets": 100}[name]
    assert f"row_number(), {limit}, Partial" in get_physical_plan(
        QUERIES[name](spark, awkward_data)
    )


def test_customers_are_broadcast_only_when_small(spark, spark_at_scale, sample_data):
    assert "BroadcastHashJoin" in get_physical_plan(purchases(spark, sample_data))
    assert "Broadcast" not in get_physical_plan(purchases(spark_at_scale, sample_data))


def test_purchases_are_preaggregated_by_day_before_shuffle_by_customer(
    spark_at_scale, sample_data
):
    plan = get_physical_plan(
        customer_statistics(activity_cells(purchases(spark_at_scale, sample_data)))
    )
    shuffle_keys = [
        re.sub(r"#\w+", "", keys)
        for keys in re.findall(r"hashpartitioning\((.*), \d+\)", plan)
    ]
    assert shuffle_keys[:2] == ["transaction_id", "customer_id, _salt"]
    assert shuffle_keys[-2:] == ["customer_id, facet, label, day", "customer_id"]
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize(
    "name",
    ["customer_flags", "feature_summary", "rfm_scores", "flag_changes_after_load"],
)
def test_flags_and_scores_skip_category_and_currency_counts(
    spark, awkward_data, monkeypatch, name
):
    plans = []
    monkeypatch.setattr(
        rfm, "checkpoint", lambda df: plans.append(get_physical_plan(df)) or df.limit(0)
    )
    QUERIES[name](spark, awkward_data)
    assert plans
    assert not any(
        "category" in columns
        for plan in plans
        for columns in re.findall("ReadSchema.*", plan)
    )
    assert not any("stack(3" in plan for plan in plans)
