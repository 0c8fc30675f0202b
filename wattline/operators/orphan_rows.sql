-- Rows whose non-NULL foreign key names no parent row (DuckDB dialect).
SELECT 'service_locations' AS table_name, CAST(s.lid AS VARCHAR) AS row_key, 'cid' AS fk_column,
       s.cid AS fk_value
FROM service_locations s
WHERE s.cid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.cid = s.cid)
UNION
SELECT 'devices', CAST(d.dev_id AS VARCHAR), 'mid', d.mid
FROM devices d
WHERE d.mid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM appliance_models m WHERE m.mid = d.mid)
UNION
SELECT 'devices', CAST(d.dev_id AS VARCHAR), 'lid', d.lid
FROM devices d
WHERE d.lid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM service_locations l WHERE l.lid = d.lid)
UNION
SELECT 'device_events', CAST(e.eid AS VARCHAR), 'dev_id', e.dev_id
FROM device_events e
WHERE e.dev_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM devices d WHERE d.dev_id = e.dev_id)
