-- Events stamped over an hour before the device's earlier high-water mark (DuckDB dialect).
WITH rows_once AS (
    SELECT DISTINCT eid, dev_id, created_at
    FROM device_events
    WHERE dev_id IS NOT NULL AND created_at IS NOT NULL
), marked AS (
    SELECT eid, dev_id, created_at,
           max(CASE WHEN created_at <= TIMESTAMP '2024-07-01 00:00:00' THEN created_at END)
               OVER (PARTITION BY dev_id ORDER BY eid RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hwm
    FROM rows_once
)
SELECT eid, dev_id, created_at, date_sub('second', created_at, hwm) AS lateness_seconds,
       strftime(created_at, '%Y-%m') AS month_year
FROM marked
WHERE hwm > created_at + INTERVAL 1 HOUR
