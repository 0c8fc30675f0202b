-- Energy read while each device was on, off, or before any switch message, by month (DuckDB dialect).
WITH switches AS (
    SELECT dev_id, created_at,
           max(eid * 2 + CAST(lower(strip_accents(label)) = 'switched on' AS BIGINT)) % 2 = 1 AS is_on
    FROM device_events
    WHERE dev_id IS NOT NULL AND created_at IS NOT NULL
      AND lower(strip_accents(label)) IN ('switched on', 'switched off')
    GROUP BY dev_id, created_at
), readings AS (
    SELECT dev_id, created_at, value
    FROM device_events
    WHERE lower(strip_accents(label)) = 'energy use' AND dev_id IS NOT NULL AND created_at IS NOT NULL
), classified AS (
    SELECT r.dev_id, r.created_at, r.value, s.is_on
    FROM readings r
    ASOF LEFT JOIN switches s ON r.dev_id = s.dev_id AND r.created_at >= s.created_at
)
SELECT dev_id, strftime(created_at, '%Y-%m') AS month_year,
       CAST(SUM(CASE WHEN is_on THEN value END) AS DECIMAL(20, 0)) AS on_energy,
       CAST(SUM(CASE WHEN NOT is_on THEN value END) AS DECIMAL(20, 0)) AS off_energy,
       CAST(SUM(CASE WHEN is_on IS NULL THEN value END) AS DECIMAL(20, 0)) AS unknown_energy
FROM classified
GROUP BY dev_id, strftime(created_at, '%Y-%m')
