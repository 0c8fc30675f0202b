-- Each model's share of a customer's absolute consumption (DuckDB dialect).
WITH by_model AS (
    SELECT c.cid, m.mid, m.type || ' ' || m.model_num AS model_name,
           CAST(SUM(e.value) AS DECIMAL(20, 0)) AS total_energy
    FROM device_events e
JOIN devices d ON e.dev_id = d.dev_id
JOIN service_locations l ON d.lid = l.lid
JOIN customers c ON l.cid = c.cid
    JOIN appliance_models m ON d.mid = m.mid
    WHERE lower(strip_accents(e.label)) = 'energy use'
    GROUP BY c.cid, m.mid, m.type, m.model_num
)
SELECT cid, mid, model_name, total_energy,
       CASE WHEN total_energy IS NULL
                 OR SUM(abs(coalesce(total_energy, 0))) OVER (PARTITION BY cid) = 0 THEN 0.0
            ELSE CAST(abs(total_energy) AS DOUBLE)
                 / CAST(SUM(abs(coalesce(total_energy, 0))) OVER (PARTITION BY cid) AS DOUBLE)
       END AS share
FROM by_model
