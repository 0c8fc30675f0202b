-- Devices silent in the thirty days before 2024-07-01 00:00 (DuckDB dialect).
WITH last AS (
    SELECT dev_id, max(created_at) AS last_event_at
    FROM device_events
    WHERE dev_id IS NOT NULL AND created_at < TIMESTAMP '2024-07-01 00:00:00'
    GROUP BY dev_id
)
SELECT d.dev_id, d.lid, last.last_event_at
FROM devices d LEFT JOIN last ON d.dev_id = last.dev_id
WHERE last.last_event_at IS NULL OR last.last_event_at < TIMESTAMP '2024-06-01 00:00:00'
