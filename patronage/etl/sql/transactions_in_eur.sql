SELECT t.* EXCLUDE (currency_inferred), round_even(amount * rate * 100, 0) / 100 AS amount_in_eur
FROM infer_currency AS t
LEFT JOIN home_currencies USING (currency)
WHERE customer_id IN (SELECT customer_id FROM clean_customers)
