-- Device-days more than three population standard deviations from the device's mean day, decided in exact integers (DuckDB dialect).
WITH daily AS (
    SELECT c.cid, d.dev_id, CAST(e.created_at AS DATE) AS day,
           CAST(SUM(e.value) AS DECIMAL(20, 0)) AS day_energy
    FROM device_events e
    JOIN devices d ON e.dev_id = d.dev_id
    JOIN service_locations l ON d.lid = l.lid
    JOIN customers c ON l.cid = c.cid
    WHERE lower(strip_accents(e.label)) = 'energy use' AND e.created_at IS NOT NULL
    GROUP BY c.cid, d.dev_id, CAST(e.created_at AS DATE)
    HAVING SUM(e.value) IS NOT NULL
), stats AS (
    SELECT dev_id, CAST(count(*) AS HUGEINT) AS n, CAST(SUM(day_energy) AS HUGEINT) AS s,
           CAST(SUM(CAST(day_energy AS HUGEINT) * CAST(day_energy AS HUGEINT)) AS HUGEINT) AS q,
           avg(CAST(day_energy AS DOUBLE)) AS mean,
           stddev_pop(CAST(day_energy AS DOUBLE)) AS stddev
    FROM daily GROUP BY dev_id
)
SELECT d.dev_id, d.day, d.day_energy, s.mean, s.stddev,
       (CAST(d.day_energy AS DOUBLE) - s.mean) / s.stddev AS z
FROM daily d JOIN stats s ON d.dev_id = s.dev_id
WHERE s.n >= 7 AND s.n * s.q - s.s * s.s > 0
  AND (s.n * CAST(d.day_energy AS HUGEINT) - s.s) * (s.n * CAST(d.day_energy AS HUGEINT) - s.s)
      > 9 * (s.n * s.q - s.s * s.s)
