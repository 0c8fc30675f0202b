-- Running total of each device's monthly energy (DuckDB dialect).
WITH monthly AS (
    SELECT c.cid, l.lid, d.dev_id, strftime(e.created_at, '%Y-%m') AS month_year,
           CAST(SUM(e.value) AS DECIMAL(20, 0)) AS monthly_energy
    FROM device_events e
JOIN devices d ON e.dev_id = d.dev_id
JOIN service_locations l ON d.lid = l.lid
JOIN customers c ON l.cid = c.cid
    WHERE lower(strip_accents(e.label)) = 'energy use' AND e.created_at IS NOT NULL
    GROUP BY c.cid, l.lid, d.dev_id, strftime(e.created_at, '%Y-%m')
)
SELECT cid, lid, dev_id, month_year, monthly_energy,
       CAST(SUM(monthly_energy) OVER (PARTITION BY dev_id ORDER BY month_year
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(30, 0)) AS cumulative_energy
FROM monthly
