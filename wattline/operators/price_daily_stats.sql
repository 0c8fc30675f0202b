-- Daily price extremes and mean per zip code (DuckDB dialect).
WITH rows_once AS (
    SELECT DISTINCT datehour, zcode, price
    FROM hourly_prices
    WHERE zcode IS NOT NULL AND price IS NOT NULL
)
SELECT zcode, CAST(datehour AS DATE) AS day, min(price) AS min_price, max(price) AS max_price,
       CAST(SUM(price) AS DOUBLE) / count(*) AS avg_price,
       CAST(count(DISTINCT datehour) AS BIGINT) AS n_hours
FROM rows_once
GROUP BY zcode, CAST(datehour AS DATE)
