-- Zip-code hours carrying more than one price, NULL counted as a value (DuckDB dialect).
SELECT zcode, datehour, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT price) AS BIGINT) AS n_prices, min(price) AS min_price, max(price) AS max_price
FROM hourly_prices
GROUP BY zcode, datehour
HAVING count(DISTINCT price) + max(CASE WHEN price IS NULL THEN 1 ELSE 0 END) > 1
