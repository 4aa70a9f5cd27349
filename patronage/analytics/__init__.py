"""Reports on the final transactions: churn, spend, cohorts, categories and linked accounts.

Functions that report by country expect transactions with ``customer_country``, as returned by
``final_transactions``.
"""
