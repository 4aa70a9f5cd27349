"""The per-customer feature table: recency, frequency, spend, purchase intervals, preferences and flags."""
