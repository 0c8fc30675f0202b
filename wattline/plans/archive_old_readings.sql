-- All events, with readings before 2024 combined by device and hour (DuckDB dialect).
WITH marked AS (
    SELECT *, date_trunc('hour', created_at) AS hour,
           coalesce(dev_id IS NOT NULL AND created_at < TIMESTAMP '2024-01-01'
                    AND lower(strip_accents(label)) = 'energy use', FALSE) AS old
    FROM device_events
), hours AS (
    SELECT dev_id, hour, min(eid) AS eid, sum(value) AS value
    FROM marked WHERE old GROUP BY dev_id, hour
)
SELECT eid, dev_id, label, value, created_at FROM marked WHERE NOT old
UNION ALL
SELECT m.eid, m.dev_id, m.label, m.value, m.created_at
FROM marked m JOIN hours h ON m.dev_id = h.dev_id AND m.hour = h.hour
WHERE m.old AND abs(h.value) >= 10000000000
UNION ALL
SELECT eid, dev_id, 'energy use', TRY_CAST(value AS DECIMAL(10, 0)), hour
FROM hours WHERE value IS NULL OR abs(value) < 10000000000
