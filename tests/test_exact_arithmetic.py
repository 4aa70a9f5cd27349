"""Tests for cases sensitive to floating-point error: rounding ties, threshold boundaries and very large amounts."""

from datetime import datetime, timedelta

import pytest

from patronage import add_customer_flags, rfm_features
from patronage.analytics.queries import clipped_amount_baselines
from patronage.analytics.spend import rolling_spend
from patronage.quality.anomalies import unusual_amounts
from patronage.sources.schemas import TRANSACTIONS
from tests.support import (
    assert_rows,
    run_sql_definition,
    frame,
    collect_sorted_rows,
    reference_sigma_clip,
)


def make_transactions(spark, histories):
    """Build cleaned transactions from each customer's (day, EUR amount) pairs. IDs are 100 * customer_id + index."""
    rows = [
        (
            100 * customer_id + i,
            customer_id,
            amount,
            "EUR",
            datetime(2024, 3, 1) + timedelta(days=day),
            "food",
            amount,
        )
        for customer_id, history in histories.items()
        for i, (day, amount) in enumerate(history)
    ]
    return frame(spark, TRANSACTIONS.toDDL(), rows)


def test_stddev_preserves_cent_precision_for_large_amounts(spark):
    histories = {
        1: list(enumerate([987_654_321.01] * 7)),
        2: list(enumerate([987_654_321.01, 987_654_321.02, 987_654_321.03])),
    }
    assert collect_sorted_rows(
        rfm_features(make_transactions(spark, histories)).select(
            "customer_id", "std_transaction_amount"
        )
    ) == [
        (1, 0.0),
        (2, 0.01),
    ]


def test_mean_amount_rounds_half_to_even(spark):
    features = rfm_features(
        make_transactions(spark, {1: [(0, 0.1), (1, 0.15)], 2: [(0, 1.01), (1, 1.02)]})
    )
    assert collect_sorted_rows(
        features.select("customer_id", "avg_transaction_amount")
    ) == [(1, 0.12), (2, 1.02)]


def test_inactivity_equal_to_customer_threshold_is_not_churn(spark):
    # Gaps of 1, 3 and 5 days have a mean of 3 and a standard deviation of 2, so the churn threshold is 7 days.
    histories = {
        idle_days: [(day - idle_days, 1.0) for day in (-9, -8, -5, 0)]
        for idle_days in (0, 7, 8)
    }
    flags = add_customer_flags(rfm_features(make_transactions(spark, histories)))
    assert collect_sorted_rows(flags.select("customer_id", "is_churning_2")) == [
        (0, False),
        (7, False),
        (8, True),
    ]


def test_unusual_amounts_require_nonzero_prior_variance_and_z_score_above_three(spark):
    # These offsets have a mean of 0 and a standard deviation of 1.
    baseline_amounts = [987_654_321 + offset / 100 for offset in (-1, -1, 0, 1, 1)]
    histories = {
        1: list(enumerate([*baseline_amounts, 987_654_321.03])),
        2: list(enumerate([*baseline_amounts, 987_654_321.04])),
        3: list(enumerate([987_654_321.01] * 9 + [2e9])),
        4: list(enumerate([1.0, 2.0, 3.0, 4.0, 5.0, 1e200])),
        5: [(0, 1.0), (1, 2.0), (2, 3.0), (3, 4.0), (4, 5.0), (4, 500.0)],
    }
    assert collect_sorted_rows(
        unusual_amounts(make_transactions(spark, histories)).select("transaction_id")
    ) == [(205,), (405,)]


def test_rolling_window_drops_purchase_at_exactly_30_days_without_precision_loss(spark):
    just_under_30_days = 30 - 1 / 86400
    histories = {
        1: [(0, 0.01), (just_under_30_days, 0.02), (30, 0.04)],
        2: [(0, 1e200), (1, 0.01), (30, 0.02)],
    }
    rolling_df = rolling_spend(make_transactions(spark, histories)).filter(
        "spend_30d < 1"
    )
    assert collect_sorted_rows(
        rolling_df.select("transaction_id", "transactions_30d", "spend_30d")
    ) == [
        (100, 1, 0.01),
        (101, 2, 0.03),
        (102, 2, 0.06),
        (202, 2, 0.03),
    ]


@pytest.mark.parametrize("data", ["sample_data", "awkward_data", "empty_data"])
def test_amount_baselines_match_exact_sigma_clipping(request, spark, data):
    cents_by_category = {}
    for category, cents in collect_sorted_rows(
        run_sql_definition("sales", request.getfixturevalue(data)).select(
            ["category", "cents"]
        )
    ):
        if cents is not None:
            cents_by_category.setdefault(category, []).append(int(cents))
    expected = []
    for category, values in cents_by_category.items():
        *counts, mean, stddev, maximum = reference_sigma_clip(values)
        expected.append(
            (category, *counts, mean / 100, stddev and stddev / 100, maximum / 100)
        )
    assert_rows(
        clipped_amount_baselines(spark, request.getfixturevalue(data)), expected
    )
