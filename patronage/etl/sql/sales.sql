-- The final transactions with their day and their EUR amount in whole cents.
SELECT *, timestamp::DATE AS day, round(amount_in_eur * 100) AS cents FROM transactions_in_eur
