SELECT * FROM transactions_in_eur
