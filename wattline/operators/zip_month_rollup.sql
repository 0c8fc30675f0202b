-- Energy per zip code and month with zip-code subtotals and a grand total (DuckDB dialect).
WITH readings AS (
    SELECT l.zcode, strftime(e.created_at, '%Y-%m') AS month_year, e.value
    FROM device_events e
    JOIN devices d ON e.dev_id = d.dev_id
    JOIN service_locations l ON d.lid = l.lid
    JOIN customers c ON l.cid = c.cid
    WHERE lower(strip_accents(e.label)) = 'energy use'
)
SELECT CAST(CASE GROUPING(zcode, month_year) WHEN 3 THEN 2 ELSE GROUPING(zcode, month_year) END AS INT) AS level,
       zcode, month_year,
       CAST(SUM(value) AS DECIMAL(20, 0)) AS energy
FROM readings
GROUP BY ROLLUP (zcode, month_year)
