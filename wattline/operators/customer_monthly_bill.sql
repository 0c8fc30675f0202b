-- Monthly bill per customer (DuckDB dialect).
WITH readings AS (
    SELECT c.cid, l.lid, l.zcode, e.value, e.created_at
    FROM device_events e
JOIN devices d ON e.dev_id = d.dev_id
JOIN service_locations l ON d.lid = l.lid
JOIN customers c ON l.cid = c.cid
    WHERE lower(strip_accents(e.label)) = 'energy use'
), prices AS (
    SELECT zcode, datehour, min(price) AS price
    FROM hourly_prices
    WHERE zcode IS NOT NULL AND price IS NOT NULL
    GROUP BY zcode, datehour
    HAVING count(DISTINCT price) = 1
), monthly AS (
    SELECT r.cid, r.lid, strftime(r.created_at, '%Y-%m') AS month_year,
           CAST(SUM(r.value) AS DECIMAL(20, 0)) AS energy,
           CAST(SUM(CASE WHEN p.price IS NOT NULL THEN r.value END) AS DECIMAL(20, 0)) AS priced_energy,
           CAST(SUM(r.value * p.price) AS DECIMAL(29, 4)) AS cost
    FROM readings r
    LEFT JOIN prices p ON p.zcode = r.zcode AND p.datehour = date_trunc('hour', r.created_at)
    GROUP BY r.cid, r.lid, strftime(r.created_at, '%Y-%m')
), bill AS (
    SELECT cid, month_year, CAST(SUM(energy) AS DECIMAL(20, 0)) AS energy,
           CAST(SUM(cost) AS DECIMAL(29, 4)) AS cost,
           CAST(SUM(priced_energy) AS DECIMAL(20, 0)) AS priced_energy
    FROM monthly
    GROUP BY cid, month_year
)
SELECT cid, month_year, energy, cost,
       CAST(energy - coalesce(priced_energy, 0) AS DECIMAL(21, 0)) AS unpriced_energy,
       CASE WHEN priced_energy IS NULL OR priced_energy = 0 THEN NULL
            ELSE CAST(cost AS DOUBLE) / CAST(priced_energy AS DOUBLE) END AS avg_price
FROM bill
