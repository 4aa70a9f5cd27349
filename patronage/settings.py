"""Business parameters, passed explicitly to every transformation and job."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from types import MappingProxyType

# Sentinel value for a missing currency or category in cleaned transactions.
MISSING = "NA"

# Supported countries, mapped to their home currencies.
HOME_CURRENCIES = {"DK": "DKK", "FI": "EUR", "NO": "NOK", "SE": "SEK"}

# Fixed exchange rates, in EUR per unit of the currency.
RATES_TO_EUR = {"DKK": 0.134, "EUR": 1.0, "NOK": 0.087, "SEK": 0.094}


@dataclass(frozen=True)
class Settings:
    """Immutable parameters; derive variants with ``dataclasses.replace``.

    Attributes:
        valid_countries: Upper-case country codes accepted by customer validation.
        home_currencies: Default currency per country, used when a transaction has none.
        rates_to_eur: Fixed exchange rates. Other currencies stay unconverted.
        infer_missing_currency: Whether to fill missing currencies from the customer's country.
        high_value_percentile: Spend quantile at or above which a customer is high-value.
        churn_days: Minimum days without a purchase for a customer to be flagged as churning.
        churn_z_score: Standard deviations above a customer's mean inter-purchase interval that make them overdue.
        reference_date: As-of date for recency; defaults to the date of the latest purchase.
    """

    valid_countries: Sequence[str] = tuple(HOME_CURRENCIES)
    home_currencies: Mapping[str, str] = field(default_factory=HOME_CURRENCIES.copy)
    rates_to_eur: Mapping[str, float] = field(default_factory=RATES_TO_EUR.copy)
    infer_missing_currency: bool = True
    high_value_percentile: float = 0.8
    churn_days: int = 50
    churn_z_score: float = 2.0
    reference_date: date | None = None

    def __post_init__(self) -> None:
        if not 0 <= self.high_value_percentile <= 1:
            raise ValueError(
                f"high_value_percentile must lie in [0, 1], not {self.high_value_percentile}"
            )
        if self.churn_days < 0:
            raise ValueError(
                f"churn_days must not be negative, but is {self.churn_days}"
            )
        if not all(rate > 0 for rate in self.rates_to_eur.values()):
            raise ValueError(f"every rate must be above 0: {dict(self.rates_to_eur)}")
        object.__setattr__(self, "valid_countries", tuple(self.valid_countries))
        object.__setattr__(
            self, "home_currencies", MappingProxyType(dict(self.home_currencies))
        )
        object.__setattr__(
            self, "rates_to_eur", MappingProxyType(dict(self.rates_to_eur))
        )

    @classmethod
    def from_toml(cls, text: str) -> Settings:
        """Parse settings from TOML whose keys are attribute names; missing keys keep their defaults."""
        return cls(**tomllib.loads(text))


DEFAULTS = Settings()
