WITH located AS (
    SELECT transaction_id, t.customer_id, timestamp, version, country, amount,
        if(t.currency = 'NA', home.currency, t.currency) AS currency
    FROM all_clean_transactions AS t
    JOIN customer_version_history USING (customer_id)
    JOIN home_currencies AS home USING (country)
    WHERE (version = 1 OR valid_from <= timestamp) AND coalesce(timestamp < valid_to, true)
)
SELECT located.*, round_even(amount * rate * 100, 0) / 100 AS amount_in_eur
FROM located LEFT JOIN home_currencies USING (currency)
