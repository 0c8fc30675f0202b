-- On-periods per device from switch messages (DuckDB dialect).
WITH rows_once AS (
    SELECT DISTINCT eid, dev_id, lower(strip_accents(label)) AS kind, created_at
    FROM device_events
    WHERE dev_id IS NOT NULL AND created_at IS NOT NULL
      AND lower(strip_accents(label)) IN ('switched on', 'switched off')
), ordered AS (
    SELECT eid, dev_id, created_at, kind,
           lead(kind) OVER w AS next_kind,
           lead(created_at) OVER w AS next_at
    FROM rows_once
    WINDOW w AS (PARTITION BY dev_id ORDER BY created_at, eid, kind)
), periods AS (
    SELECT dev_id, eid AS on_eid, created_at AS on_at,
           CASE WHEN next_kind = 'switched off' THEN next_at END AS off_at
    FROM ordered
    WHERE kind = 'switched on'
)
SELECT dev_id, on_eid, on_at, off_at, date_sub('second', on_at, off_at) AS duration_seconds
FROM periods
