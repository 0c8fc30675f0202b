-- Each device's monthly consumption as a JSON chart series (DuckDB dialect).
WITH monthly AS (
    SELECT c.cid, l.lid, d.dev_id, strftime(e.created_at, '%Y-%m') AS month_year,
           CAST(SUM(e.value) AS DECIMAL(20, 0)) AS monthly_energy
    FROM device_events e
JOIN devices d ON e.dev_id = d.dev_id
JOIN service_locations l ON d.lid = l.lid
JOIN customers c ON l.cid = c.cid
    WHERE lower(strip_accents(e.label)) = 'energy use'
    GROUP BY c.cid, l.lid, d.dev_id, strftime(e.created_at, '%Y-%m')
)
SELECT cid, lid, dev_id,
       '{"labels":[' || string_agg(CASE WHEN month_year IS NULL THEN 'null' ELSE '"' || month_year || '"' END, ','
                            ORDER BY month_year ASC NULLS FIRST)
       || '],"data":[' || string_agg(coalesce(CAST(monthly_energy AS VARCHAR), 'null'), ','
                            ORDER BY month_year ASC NULLS FIRST)
       || ']}' AS json
FROM monthly
GROUP BY cid, lid, dev_id
