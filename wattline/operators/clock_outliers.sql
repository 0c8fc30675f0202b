-- Events stamped before 2000 or after 2024-07-01 00:00 (DuckDB dialect).
SELECT DISTINCT eid, dev_id, created_at
FROM device_events
WHERE created_at < TIMESTAMP '2000-01-01 00:00:00' OR created_at > TIMESTAMP '2024-07-01 00:00:00'
