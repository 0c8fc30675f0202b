-- Energy per device since one day before 2024-06-30 00:00, no upper bound (DuckDB dialect).
SELECT c.cid, d.dev_id, CAST(SUM(e.value) AS DECIMAL(20, 0)) AS total_energy
FROM device_events e
JOIN devices d ON e.dev_id = d.dev_id
JOIN service_locations l ON d.lid = l.lid
JOIN customers c ON l.cid = c.cid
WHERE lower(strip_accents(e.label)) = 'energy use' AND e.created_at >= TIMESTAMP '2024-06-29 00:00:00'
GROUP BY c.cid, d.dev_id
