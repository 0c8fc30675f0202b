-- Runs of hours without a price row per zip code (DuckDB dialect).
WITH present AS (
    SELECT DISTINCT zcode, datehour
    FROM hourly_prices
    WHERE zcode IS NOT NULL AND datehour IS NOT NULL AND datehour = date_trunc('hour', datehour)
), steps AS (
    SELECT zcode, datehour, lag(datehour) OVER (PARTITION BY zcode ORDER BY datehour) AS prev
    FROM present
)
SELECT zcode, prev + INTERVAL 1 HOUR AS gap_start, datehour - INTERVAL 1 HOUR AS gap_end,
       CAST((epoch(datehour) - epoch(prev)) / 3600 - 1 AS BIGINT) AS missing_hours
FROM steps
WHERE datehour - prev > INTERVAL 1 HOUR
