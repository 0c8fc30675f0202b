-- Raw hourly prices of every zip code (DuckDB dialect).
SELECT zcode, datehour, price FROM hourly_prices WHERE zcode IS NOT NULL
