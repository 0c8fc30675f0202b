-- Energy per device and calendar month (DuckDB dialect).
SELECT c.cid, l.lid, d.dev_id, strftime(e.created_at, '%Y-%m') AS month_year,
       CAST(SUM(e.value) AS DECIMAL(20, 0)) AS monthly_energy
FROM device_events e
JOIN devices d ON e.dev_id = d.dev_id
JOIN service_locations l ON d.lid = l.lid
JOIN customers c ON l.cid = c.cid
WHERE lower(strip_accents(e.label)) = 'energy use'
GROUP BY c.cid, l.lid, d.dev_id, strftime(e.created_at, '%Y-%m')
