SELECT DATE '2024-09-30' AS reference_date, 0.9::DOUBLE AS high_value_percentile, 90 AS churn_days
