-- All-time energy per customer and appliance model (DuckDB dialect).
SELECT c.cid,
       m.mid,
       m.type || ' ' || m.model_num AS model_name,
       CAST(SUM(e.value) AS DECIMAL(20, 0)) AS total_energy
FROM device_events e
JOIN devices d ON e.dev_id = d.dev_id
JOIN service_locations l ON d.lid = l.lid
JOIN customers c ON l.cid = c.cid
JOIN appliance_models m ON d.mid = m.mid
WHERE lower(strip_accents(e.label)) = 'energy use'
GROUP BY c.cid, m.mid, m.type, m.model_num
