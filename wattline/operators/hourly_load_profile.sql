-- Energy by hour of day per location (DuckDB dialect).
SELECT c.cid, l.lid, CAST(hour(e.created_at) AS INTEGER) AS hour_of_day,
           CAST(SUM(e.value) AS DECIMAL(20, 0)) AS energy, CAST(count(*) AS BIGINT) AS n_events
    FROM device_events e
JOIN devices d ON e.dev_id = d.dev_id
JOIN service_locations l ON d.lid = l.lid
JOIN customers c ON l.cid = c.cid
    WHERE lower(strip_accents(e.label)) = 'energy use' AND e.created_at IS NOT NULL
    GROUP BY c.cid, l.lid, hour(e.created_at)
