-- Each customer's hour of peak energy use (DuckDB dialect).
WITH profile AS (
    SELECT c.cid, l.lid, CAST(hour(e.created_at) AS INTEGER) AS hour_of_day,
           CAST(SUM(e.value) AS DECIMAL(20, 0)) AS energy, CAST(count(*) AS BIGINT) AS n_events
    FROM device_events e
JOIN devices d ON e.dev_id = d.dev_id
JOIN service_locations l ON d.lid = l.lid
JOIN customers c ON l.cid = c.cid
    WHERE lower(strip_accents(e.label)) = 'energy use' AND e.created_at IS NOT NULL
    GROUP BY c.cid, l.lid, hour(e.created_at)
), hourly AS (
    SELECT cid, hour_of_day, SUM(energy) AS energy
    FROM profile GROUP BY cid, hour_of_day HAVING SUM(energy) IS NOT NULL
), ranked AS (
    SELECT cid, hour_of_day, energy,
           row_number() OVER (PARTITION BY cid ORDER BY energy DESC, hour_of_day ASC) AS rn,
           SUM(energy) OVER (PARTITION BY cid) AS total
    FROM hourly
)
SELECT cid, hour_of_day AS peak_hour, CAST(energy AS DECIMAL(20, 0)) AS peak_energy,
       CASE WHEN total = 0 THEN NULL ELSE CAST(energy AS DOUBLE) / CAST(total AS DOUBLE) END AS share
FROM ranked WHERE rn = 1
