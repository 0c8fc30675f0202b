-- Locations, devices and all-time energy per customer (DuckDB dialect).
WITH n_loc AS (
    SELECT cid, count(*) AS n FROM service_locations WHERE cid IS NOT NULL GROUP BY cid
), dev AS (
    SELECT l.cid, d.dev_id FROM devices d JOIN service_locations l ON d.lid = l.lid
), n_dev AS (
    SELECT cid, count(*) AS n FROM dev GROUP BY cid
), energy AS (
    SELECT dv.cid, SUM(e.value) AS s
    FROM device_events e JOIN dev dv ON e.dev_id = dv.dev_id
    WHERE lower(strip_accents(e.label)) = 'energy use'
    GROUP BY dv.cid
)
SELECT c.cid, CAST(coalesce(n_loc.n, 0) AS BIGINT) AS n_locations,
       CAST(coalesce(n_dev.n, 0) AS BIGINT) AS n_devices,
       CAST(coalesce(energy.s, 0) AS DECIMAL(20, 0)) AS total_energy
FROM customers c
LEFT JOIN n_loc ON c.cid = n_loc.cid
LEFT JOIN n_dev ON c.cid = n_dev.cid
LEFT JOIN energy ON c.cid = energy.cid
