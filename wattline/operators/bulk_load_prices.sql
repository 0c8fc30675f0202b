-- Price rows accepted into a table keyed by (datehour, zcode) (DuckDB dialect).
SELECT datehour, zcode, min(price) AS price
FROM hourly_prices
WHERE zcode IS NOT NULL AND datehour = date_trunc('hour', datehour)
GROUP BY datehour, zcode
HAVING count(*) = 1
