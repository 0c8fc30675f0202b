-- Every event with its device, location and owning customer (DuckDB dialect).
SELECT c.cid, l.lid, d.dev_id, d.mid, e.eid, e.label, e.value, e.created_at
FROM device_events e
JOIN devices d ON e.dev_id = d.dev_id
JOIN service_locations l ON d.lid = l.lid
JOIN customers c ON l.cid = c.cid
