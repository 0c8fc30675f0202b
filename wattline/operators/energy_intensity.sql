-- Energy per square foot and per occupant for each location (DuckDB dialect).
WITH totals AS (
    SELECT c.cid, l.lid, SUM(e.value) AS total
    FROM device_events e
JOIN devices d ON e.dev_id = d.dev_id
JOIN service_locations l ON d.lid = l.lid
JOIN customers c ON l.cid = c.cid
    WHERE lower(strip_accents(e.label)) = 'energy use'
    GROUP BY c.cid, l.lid
), intensity AS (
    SELECT t.cid, t.lid, l.zcode, CAST(t.total AS DECIMAL(20, 0)) AS total_energy,
           CASE WHEN l.sq_footage IS NULL OR l.sq_footage = 0 OR t.total IS NULL THEN NULL
                ELSE CAST(t.total AS DOUBLE) / CAST(l.sq_footage AS DOUBLE) END AS kwh_per_sqft,
           CASE WHEN l.num_occupants IS NULL OR l.num_occupants = 0 OR t.total IS NULL THEN NULL
                ELSE CAST(t.total AS DOUBLE) / CAST(l.num_occupants AS DOUBLE) END AS kwh_per_occupant
    FROM totals t JOIN service_locations l ON t.lid = l.lid
)
SELECT * FROM intensity
