-- Each customer's consumption by model as a JSON chart series (DuckDB dialect).
WITH by_model AS (
    SELECT c.cid, m.type || ' ' || m.model_num AS model_name,
           CAST(SUM(e.value) AS DECIMAL(20, 0)) AS total_energy
    FROM device_events e
JOIN devices d ON e.dev_id = d.dev_id
JOIN service_locations l ON d.lid = l.lid
JOIN customers c ON l.cid = c.cid
    JOIN appliance_models m ON d.mid = m.mid
    WHERE lower(strip_accents(e.label)) = 'energy use'
    GROUP BY c.cid, m.mid, m.type, m.model_num
)
SELECT cid,
       '{"labels":[' || string_agg(CASE WHEN model_name IS NULL THEN 'null' ELSE '"' || model_name || '"' END, ','
                            ORDER BY model_name ASC NULLS FIRST, total_energy ASC NULLS FIRST)
       || '],"data":[' || string_agg(coalesce(CAST(total_energy AS VARCHAR), 'null'), ','
                            ORDER BY model_name ASC NULLS FIRST, total_energy ASC NULLS FIRST)
       || ']}' AS json
FROM by_model
GROUP BY cid
