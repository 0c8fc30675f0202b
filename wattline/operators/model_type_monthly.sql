-- Fleet energy per appliance type and month (DuckDB dialect).
SELECT lower(trim(m.type)) AS appliance_type, strftime(e.created_at, '%Y-%m') AS month_year,
       CAST(SUM(e.value) AS DECIMAL(20, 0)) AS energy, CAST(count(DISTINCT d.dev_id) AS BIGINT) AS n_devices
FROM device_events e
JOIN devices d ON e.dev_id = d.dev_id
JOIN service_locations l ON d.lid = l.lid
JOIN customers c ON l.cid = c.cid
JOIN appliance_models m ON d.mid = m.mid
WHERE lower(strip_accents(e.label)) = 'energy use'
GROUP BY lower(trim(m.type)), strftime(e.created_at, '%Y-%m')
