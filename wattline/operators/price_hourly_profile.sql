-- Price by hour of day per zip code (DuckDB dialect).
WITH rows_once AS (
    SELECT DISTINCT datehour, zcode, price
    FROM hourly_prices
    WHERE zcode IS NOT NULL AND price IS NOT NULL
)
SELECT zcode, CAST(hour(datehour) AS INTEGER) AS hour_of_day, min(price) AS min_price,
       max(price) AS max_price, CAST(SUM(price) AS DOUBLE) / count(*) AS avg_price,
       CAST(count(*) AS BIGINT) AS n_rows
FROM rows_once
GROUP BY zcode, hour(datehour)
