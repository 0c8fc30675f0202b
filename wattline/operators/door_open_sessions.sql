-- Door-open periods per appliance (DuckDB dialect).
WITH rows_once AS (
    SELECT DISTINCT eid, dev_id, lower(strip_accents(label)) AS kind, created_at
    FROM device_events
    WHERE dev_id IS NOT NULL AND created_at IS NOT NULL
      AND lower(strip_accents(label)) IN ('door opened', 'door closed')
), ordered AS (
    SELECT eid, dev_id, created_at, kind,
           lead(kind) OVER w AS next_kind,
           lead(created_at) OVER w AS next_at
    FROM rows_once
    WINDOW w AS (PARTITION BY dev_id ORDER BY created_at, eid, kind)
), periods AS (
    SELECT dev_id, eid AS open_eid, created_at AS opened_at,
           CASE WHEN next_kind = 'door closed' THEN next_at END AS closed_at
    FROM ordered
    WHERE kind = 'door opened'
)
SELECT dev_id, open_eid, opened_at, closed_at,
       date_sub('second', opened_at, closed_at) AS duration_seconds
FROM periods
