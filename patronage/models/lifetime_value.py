"""Estimate each customer's probability of being active and their residual lifetime value.

Visits (days with a purchase) follow the modified beta-geometric/NBD model (Batislam, Denizel and
Filiztekin 2007): each customer visits at a constant rate drawn from Gamma(r, alpha), and after every visit,
including the first, churns permanently with a probability drawn from Beta(a, b). Spend per visit follows the
gamma-gamma model (Fader, Hardie and Lee 2005), which shrinks a short history's mean towards the population mean.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from math import inf, lgamma, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, coalesce, col, count, lit, when

from patronage.features.activity import daily_activity, latest_day
from patronage.functions.numbers import round_half_even
from patronage.functions.times import calendar_days
from patronage.models.likelihood import fit_parameters
from patronage.models.versions import get_latest_version_path, new_version
from patronage.session import run_concurrently
from patronage.sources.filesystem import create_text, read_text
from patronage.sources.scratch import checkpoint

DAYS_PER_YEAR = 365

_RATE_NODES = 12
_DROPOUT_NODES = 48


def visit_histories(transactions: DataFrame) -> DataFrame:
    """Compute the model inputs for each customer with a dated purchase, as of the dataset's latest purchase date.

    Visits with null, zero or non-finite spend count as visits but are excluded from ``visit_spend``.
    """
    spend = when((col("cents") > 0) & (col("cents") < inf), col("cents") / 100)
    customers = checkpoint(
        daily_activity(transactions)
        .groupBy("customer_id")
        .agg(
            count("*").alias("visits"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count(spend).alias("priced_visits"),
            avg(spend).alias("visit_spend"),
        )
    )
    durations = {
        "active_days": calendar_days(col("first_day"), col("last_day")),
        "observed_days": calendar_days(
            col("first_day"), latest_day(customers, "last_day")
        ),
    }
    return customers.withColumns(durations).drop("first_day", "last_day")


def train_lifetime_model(histories: DataFrame, model_path: str) -> None:
    """Fit the visit and spend models to ``visit_histories`` and save their seven parameters as a JSON file."""
    visit_stats = checkpoint(
        histories.groupBy("visits", "active_days", "observed_days").count()
    )
    spend_stats = checkpoint(
        histories.filter(col("priced_visits") > 0).select(
            "priced_visits", "visit_spend"
        )
    )
    visit_parameters, spend_parameters = run_concurrently(
        histories.sparkSession,
        lambda: fit_parameters(
            visit_stats, visit_log_likelihood, guess=(1.0, 20.0, 1.0, 20.0)
        ),
        lambda: fit_parameters(
            spend_stats, spend_log_likelihood, guess=(1.0, 1.0, 50.0)
        ),
    )
    with new_version(histories.sparkSession, model_path) as path:
        create_text(
            histories.sparkSession,
            path,
            json.dumps({"visits": visit_parameters, "spend": spend_parameters}),
        )


def lifetime_values(
    histories: DataFrame, model_path: str, annual_discount: float = 0.1
) -> DataFrame:
    """Return each customer's ``probability_alive``, next-year forecast, and discounted ``remaining_value_eur``."""
    model = json.loads(
        read_text(
            histories.sparkSession,
            get_latest_version_path(histories.sparkSession, model_path),
        )
    )
    (r, alpha, a, b), (p, q_minus_one, gamma) = model["visits"], model["spend"]
    daily_discount = log1p(annual_discount) / DAYS_PER_YEAR

    @arrow_udf("next_year double, discounted double")
    def forecast_visits(visits: pa.Array, observed_days: pa.Array) -> pa.Array:
        forecast = expected_visits(
            model["visits"], visits.to_numpy(), observed_days.to_numpy(), daily_discount
        )
        return pa.StructArray.from_arrays(list(forecast), ["next_year", "discounted"])

    visits = col("visits")
    observed = col("observed_days")
    active = col("active_days")
    churn_odds = (
        a
        / (b + visits - 1)
        * F.pow((alpha + observed) / (alpha + active), r + visits - 1)
    )
    probability_alive = 1 / (1 + churn_odds)
    priced_visits = col("priced_visits")
    expected_spend = (
        p
        * (gamma + priced_visits * coalesce("visit_spend", lit(0.0)))
        / (p * priced_visits + q_minus_one)
    )
    return histories.withColumn("future", forecast_visits(visits, observed)).select(
        "customer_id",
        visits,
        (observed - active).alias("days_inactive"),
        probability_alive.alias("probability_alive"),
        (probability_alive * col("future.next_year")).alias(
            "expected_visits_next_year"
        ),
        round_half_even(expected_spend, 2).alias("expected_visit_spend_eur"),
        round_half_even(
            probability_alive * col("future.discounted") * expected_spend, 2
        ).alias("remaining_value_eur"),
    )


def visit_log_likelihood(
    parameters: Sequence[float],
    visits: np.ndarray,
    active: np.ndarray,
    observed: np.ndarray,
    customers: np.ndarray,
) -> float:
    """Compute the log-likelihood of visit histories, each weighted by its number of ``customers``."""
    r, alpha, a, b = parameters
    repeat_visits = visits - 1
    constant_term = r * log(alpha) - lgamma(r) + lgamma(a + b) - lgamma(b)
    frequency_term = (
        _log_gamma(r + repeat_visits)
        + _log_gamma(b + visits)
        - _log_gamma(a + b + visits)
    )
    alive_term = -(r + repeat_visits) * np.log(alpha + observed)
    churn_term = np.log(a / (b + repeat_visits)) - (r + repeat_visits) * np.log(
        alpha + active
    )
    return (
        customers
        * (constant_term + frequency_term + np.logaddexp(alive_term, churn_term))
    ).sum()


def spend_log_likelihood(
    parameters: Sequence[float], visits: np.ndarray, mean_spend: np.ndarray
) -> float:
    """Compute the log-likelihood of customers' mean spend, with shape q > 1 so that the population mean exists."""
    p, q_minus_one, gamma = parameters
    q = 1 + q_minus_one
    shape = p * visits
    total_spend = visits * mean_spend
    normalizer = (
        _log_gamma(shape + q) - _log_gamma(shape) - lgamma(q) - np.log(mean_spend)
    )
    return (
        normalizer
        - shape * np.log1p(gamma / total_spend)
        - q * np.log1p(total_spend / gamma)
    ).sum()


def expected_visits(
    parameters: Sequence[float],
    visits: np.ndarray,
    observed: np.ndarray,
    daily_discount: float,
) -> np.ndarray:
    """Return expected visits given that a customer is active, as two rows: next year and discounted lifetime.

    Both are integrated over the posterior of the visit rate and dropout probability using Gaussian quadrature.
    """
    r, alpha, a, b = parameters
    forecast = np.zeros((2, len(visits)))
    for visit_count in np.unique(visits):
        mask = visits == visit_count
        dropout_nodes, dropout_weights = _beta_quadrature(a, b + visit_count)
        for scaled_rate, weight in zip(*_gamma_quadrature(r + visit_count - 1)):
            rate = scaled_rate / (alpha + observed[mask, np.newaxis])
            next_year = -np.expm1(-rate * dropout_nodes * DAYS_PER_YEAR) / dropout_nodes
            discounted = rate / (rate * dropout_nodes + daily_discount)
            forecast[:, mask] += weight * (
                np.array([next_year, discounted]) @ dropout_weights
            )
    return forecast


def _log_gamma(values: np.ndarray) -> np.ndarray:
    unique_values, inverse_indices = np.unique(values, return_inverse=True)
    return np.array([lgamma(value) for value in unique_values])[inverse_indices]


def _gamma_quadrature(shape: float) -> tuple[np.ndarray, np.ndarray]:
    k = np.arange(1, _RATE_NODES)
    return _quadrature(np.append(shape, shape + k), k)


def _beta_quadrature(a: float, b: float) -> tuple[np.ndarray, np.ndarray]:
    k = np.arange(1, _DROPOUT_NODES)
    common_factor = a + b + 2 * k - 1
    odd_terms = (a + k) * (a + b + k - 1) / (common_factor * (common_factor + 1))
    return _quadrature(
        np.append(a / (a + b), odd_terms),
        k * (b + k - 1) / (common_factor * (common_factor - 1)),
    )


def _quadrature(
    odd_terms: np.ndarray, even_terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute quadrature nodes and weights from a distribution's continued fraction (Golub and Welsch 1969)."""
    singular_vectors, singular_values, _ = np.linalg.svd(
        np.diag(np.sqrt(odd_terms)) + np.diag(np.sqrt(even_terms), -1)
    )
    return singular_values**2, singular_vectors[0] ** 2
