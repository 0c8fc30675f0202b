-- The ten models with the most energy across customers (DuckDB dialect).
WITH by_model AS (
    SELECT c.cid, m.mid, m.type || ' ' || m.model_num AS model_name, SUM(e.value) AS total_energy
    FROM device_events e
JOIN devices d ON e.dev_id = d.dev_id
JOIN service_locations l ON d.lid = l.lid
JOIN customers c ON l.cid = c.cid
    JOIN appliance_models m ON d.mid = m.mid
    WHERE lower(strip_accents(e.label)) = 'energy use'
    GROUP BY c.cid, m.mid, m.type, m.model_num
), per_model AS (
    SELECT mid, model_name, SUM(total_energy) AS total
    FROM by_model GROUP BY mid, model_name HAVING SUM(total_energy) IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY total DESC, mid ASC) AS INTEGER) AS rank, mid, model_name,
       CAST(total AS DECIMAL(20, 0)) AS total_energy
FROM per_model
ORDER BY total DESC, mid ASC
LIMIT 10
