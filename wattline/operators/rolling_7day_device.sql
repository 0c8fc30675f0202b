-- Per device and day, energy over the seven days ending that day (DuckDB dialect).
WITH daily AS (
    SELECT c.cid, d.dev_id, CAST(e.created_at AS DATE) AS day, SUM(e.value) AS day_energy
    FROM device_events e
JOIN devices d ON e.dev_id = d.dev_id
JOIN service_locations l ON d.lid = l.lid
JOIN customers c ON l.cid = c.cid
    WHERE lower(strip_accents(e.label)) = 'energy use' AND e.created_at IS NOT NULL
    GROUP BY c.cid, d.dev_id, CAST(e.created_at AS DATE)
)
SELECT cid, dev_id, day, CAST(day_energy AS DECIMAL(20, 0)) AS day_energy,
       CAST(SUM(day_energy) OVER (PARTITION BY dev_id ORDER BY day
            RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS DECIMAL(20, 0)) AS energy_7d
FROM daily
