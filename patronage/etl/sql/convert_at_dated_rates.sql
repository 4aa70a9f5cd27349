WITH rates AS (
    SELECT upper(currency) AS currency, rate_date, arg_max(rate_to_eur, rate_no) AS rate
    FROM exchange_rates
    WHERE upper(currency) <> 'EUR' AND rate_date IS NOT NULL AND rate_to_eur > 0 AND isfinite(rate_to_eur)
    GROUP BY ALL
)
SELECT transaction_id, customer_id, amount, t.currency, timestamp, rate_date,
    if(t.currency = 'EUR', 1, rate) AS rate_to_eur,
    round_even(amount * rate_to_eur * 100, 0) / 100 AS dated_amount_in_eur
FROM sales AS t
ASOF LEFT JOIN rates ON t.currency = rates.currency AND t.day >= rates.rate_date
