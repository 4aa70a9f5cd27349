-- Each country's home currency and its fixed rate to EUR.
SELECT country, currency, rate::DOUBLE AS rate
FROM (VALUES ('DK', 'DKK', 0.134), ('FI', 'EUR', 1.0), ('NO', 'NOK', 0.087), ('SE', 'SEK', 0.094))
    AS homes(country, currency, rate)
