-- Each location's monthly energy against the month before (DuckDB dialect).
WITH monthly AS (
    SELECT c.cid, l.lid, strftime(e.created_at, '%Y-%m') AS month_year,
           CAST(SUM(e.value) AS DECIMAL(20, 0)) AS monthly_energy
    FROM device_events e
JOIN devices d ON e.dev_id = d.dev_id
JOIN service_locations l ON d.lid = l.lid
JOIN customers c ON l.cid = c.cid
    WHERE lower(strip_accents(e.label)) = 'energy use' AND e.created_at IS NOT NULL
    GROUP BY c.cid, l.lid, strftime(e.created_at, '%Y-%m')
)
SELECT a.cid, a.lid, a.month_year, a.monthly_energy, b.monthly_energy AS previous_energy,
       CAST(a.monthly_energy - b.monthly_energy AS DECIMAL(21, 0)) AS change
FROM monthly a
LEFT JOIN monthly b
  ON a.cid = b.cid AND a.lid = b.lid
 AND b.month_year = strftime(CAST(a.month_year || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
