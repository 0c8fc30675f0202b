-- The most devices running at once in each home (DuckDB dialect).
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
), runs AS (
    SELECT DISTINCT d.lid, p.dev_id, p.on_eid, p.on_at, p.off_at
    FROM periods p JOIN devices d USING (dev_id)
    WHERE p.off_at > p.on_at AND d.lid IN (SELECT lid FROM service_locations)
), changes AS (
    SELECT lid, moment, sum(change) AS change
    FROM (SELECT lid, on_at AS moment, 1 AS change FROM runs
          UNION ALL SELECT lid, off_at, -1 FROM runs)
    GROUP BY lid, moment
), levels AS (
    SELECT lid, moment, sum(change) OVER (PARTITION BY lid ORDER BY moment) AS n,
           lead(moment) OVER (PARTITION BY lid ORDER BY moment) AS next_moment
    FROM changes
), peaks AS (
    SELECT *, max(n) OVER (PARTITION BY lid) AS peak FROM levels
)
SELECT lid, CAST(peak AS BIGINT) AS peak_devices, min(moment) AS peak_start,
       CAST(floor(sum(epoch(next_moment) - epoch(moment))) AS BIGINT) AS peak_seconds
FROM peaks
WHERE n = peak
GROUP BY lid, peak
