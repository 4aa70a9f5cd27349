-- The default parameters of the feature job.
SELECT max(day) AS reference_date, 0.8::DOUBLE AS high_value_percentile, 50 AS churn_days FROM sales
