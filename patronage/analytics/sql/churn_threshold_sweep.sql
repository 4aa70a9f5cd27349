SELECT country, churn_days::INT AS churn_days, count(*) AS customers,
    count(*) FILTER (days_since_last_transaction >= churn_days) AS churning_customers,
    count(*) FILTER (days_since_last_transaction >= churn_days AND is_high_value) AS churning_high_value,
    coalesce(sum(round(total_spend * 100)) FILTER (days_since_last_transaction >= churn_days), 0) / 100
        AS churning_spend_eur
FROM (SELECT *, unnest(range(10, 181, 10)) AS churn_days FROM customer_features)
GROUP BY country, churn_days
