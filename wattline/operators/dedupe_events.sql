-- One row per event id whose rows all agree (DuckDB dialect).
WITH distinct_rows AS (
    SELECT DISTINCT eid, dev_id, label, value, created_at FROM device_events
)
SELECT eid, min(dev_id) AS dev_id, min(label) AS label, min(value) AS value, min(created_at) AS created_at
FROM distinct_rows
GROUP BY eid
HAVING count(*) = 1
