SELECT t.*, round_even(amount * rate * 100, 0) / 100 AS amount_in_eur
FROM remove_orphans AS t LEFT JOIN home_currencies USING (currency)
