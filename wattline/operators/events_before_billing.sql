-- Energy recorded before a location's billing began (DuckDB dialect).
SELECT c.cid, l.lid, CAST(count(*) AS BIGINT) AS n_events,
       CAST(SUM(e.value) AS DECIMAL(20, 0)) AS energy, min(e.created_at) AS first_at
FROM device_events e
JOIN devices d ON e.dev_id = d.dev_id
JOIN service_locations l ON d.lid = l.lid
JOIN customers c ON l.cid = c.cid
WHERE lower(strip_accents(e.label)) = 'energy use' AND e.created_at < CAST(l.billing_begin_date AS TIMESTAMP)
GROUP BY c.cid, l.lid
