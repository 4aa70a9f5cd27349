"""Data quality: audits, profiles, rejected rows, anomalies and drift."""
